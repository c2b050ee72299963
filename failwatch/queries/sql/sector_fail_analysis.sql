-- Sector concentration within each settlement cycle.
-- uses: fails
with sectors as (
    select
        sector, asset_class, is_post_t1,
        count(distinct ticker) as tickers,
        count() as fail_records,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as fail_value_m,
        round(avg(rate)::decimal(38, 10), 4)::double as avg_fail_rate,
        round((100 * sum(slo_breach) / count())::decimal(38, 10), 2)::double as slo_breach_pct,
        sum(usd) as amount
    from fails
    group by all
)
select
    * exclude (amount),
    round((100 * amount / nullif(sum(amount) over cycle, 0))::decimal(38, 10), 2)::double as pct_of_total_fails,
    rank() over (cycle order by amount desc) as sector_rank
from sectors
window cycle as (partition by is_post_t1)
