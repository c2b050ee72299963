-- The two settlement cycles side by side.
-- uses: fails
select
    is_post_t1,
    if(is_post_t1 = 1, 'T+1 Regime (post May 28 2024)', 'T+2 Regime (pre May 28 2024)') as regime,
    count(distinct settlement_date) as trading_days,
    count() as total_fail_records,
    round(avg(rate)::decimal(38, 10), 4)::double as avg_fail_rate_pct,
    round(quantile_cont(fail_rate_pct, 0.5)::decimal(38, 10), 4)::double as median_fail_rate_pct,
    round(avg(settlement_lag_days)::decimal(38, 10), 3)::double as avg_settlement_lag,
    round((100 * sum(slo_breach) / count())::decimal(38, 10), 2)::double as slo_breach_rate_pct,
    round((sum(usd) / 1e9)::decimal(38, 10), 2)::double as total_fail_value_b
from fails
group by all
