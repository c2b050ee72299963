-- Valid notices per market regime.
-- uses: current_notices
select
    valid_from, valid_to, base_mult,
    count(notice_id) as notices,
    count(distinct ticker) as tickers,
    coalesce(sum(usd), 0)::double as fail_value,
    avg(settlement_lag_days) as avg_lag,
    100 * avg((settlement_lag_days >= 4)::int) as breach_pct
from market_regimes
left join (
    from current_notices where quantity_failed > 0 and price_usd > 0 and settlement_lag_days between 1 and 10
) on valid_from <= settlement_date and settlement_date < valid_to
group by all
