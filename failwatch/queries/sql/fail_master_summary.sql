-- The control totals of the master file that the notices make.
-- uses: build_fail_master
select
    count() as records, min(settlement_date) as earliest_date, max(settlement_date) as latest_date,
    count(distinct ticker) as tickers, count(distinct counterparty_id) as counterparties,
    sum(fail_value_usd::decimal(30, 2))::double / 1e9 as total_fail_value_b,
    count() filter (threshold_flag = 1) as threshold_flags, count() filter (slo_breach = 1) as slo_breaches,
    100 * avg(slo_breach) as slo_breach_pct, avg(fail_rate_pct::decimal(30, 4)) as avg_fail_rate
from build_fail_master
