-- The headline figures.
-- uses: fails
select
    count() as records,
    min(settlement_date) as earliest_date,
    max(settlement_date) as latest_date,
    count(distinct ticker) as tickers,
    count(distinct counterparty_id) as counterparties,
    sum(usd) / 1e9 as total_fail_value_b,
    sum(threshold_flag)::bigint as threshold_flags,
    sum(slo_breach)::bigint as slo_breaches,
    100 * avg(slo_breach) as slo_breach_pct,
    100 * avg(is_post_t1) as post_t1_records_pct,
    avg(rate) as avg_fail_rate,
    avg(rate) filter (is_post_t1 = 0) as pre_t1_avg_fail_rate,
    avg(rate) filter (is_post_t1 = 1) as post_t1_avg_fail_rate,
    '$' || round(total_fail_value_b::decimal(38, 11), 1) || 'B' as value_tile,
    round(slo_breach_pct::decimal(38, 11), 1) || '%' as breach_tile,
    round(post_t1_avg_fail_rate::decimal(38, 11), 2) || '%' as rate_tile
from fails
