-- The daily monitor of whichever rows have been named "book".
with days as (
    select
        settlement_date, is_post_t1, regime_base_mult,
        count() as total_fail_records,
        count(distinct ticker) as tickers_with_fails,
        count(distinct counterparty_id) as counterparties_with_fails,
        sum(quantity_failed)::bigint as total_shares_failed,
        sum(usd)::double as total_fail_value,
        avg(rate) as avg_fail_rate_pct,
        quantile_cont(fail_rate_pct, 0.5) as median_fail_rate_pct,
        sum(slo_breach)::bigint as slo_breaches,
        sum(threshold_flag)::bigint as threshold_securities,
        round((100 * avg((settlement_lag_days < 4)::int))::decimal(38, 10), 2)::double as slo_compliance_pct,
        count() filter (usd >= 1e7) as critical_fails,
        count() filter (usd >= 1e6 and usd < 1e7) as high_fails
    from book
    group by all
)
select
    days.*,
    round((avg(avg_fail_rate_pct) over recent)::decimal(38, 10), 4)::double as rolling_7d_avg_fail_rate,
    round((avg(slo_compliance_pct) over recent)::decimal(38, 10), 2)::double as rolling_7d_slo_pct,
    round((avg_fail_rate_pct - lag(avg_fail_rate_pct) over history)::decimal(38, 10), 4)::double
        as fail_rate_dod_change,
    fsum(total_fail_value) over history as ytd_fail_value,
    round((avg_fail_rate_pct - centre) / spread, 3) as fail_rate_zscore
from days, (select avg(avg_fail_rate_pct) as centre, nullif(stddev_samp(avg_fail_rate_pct), 0) as spread from days)
window
    history as (order by settlement_date, is_post_t1, regime_base_mult),
    recent as (order by settlement_date, is_post_t1, regime_base_mult rows 6 preceding)
