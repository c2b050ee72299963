-- Failed shares against the traded volume of the failing securities.
-- uses: fails
with days as (
    select
        settlement_date,
        if(count() filter (sector in ('ETF', 'Bond ETF')) > 0, 'fund', 'equity') as segment,
        sum(quantity_failed) as failed,
        max(daily_volume_shares) as traded
    from fails
    where settlement_date is not null and ticker is not null
    group by settlement_date, ticker
)
select
    settlement_date, segment,
    count() as tickers,
    sum(failed)::bigint as shares_failed,
    sum(traded)::bigint as shares_traded,
    100 * shares_failed / shares_traded as fail_rate_pct,
    fail_rate_pct > if(segment = 'fund', 6, 2) as above_usual
from days
where traded > 0
group by settlement_date, segment
