-- The daily monitor of each security.
-- uses: fails
with days as (
    select ticker, settlement_date, count() as records, avg(rate) as mean, coalesce(sum(usd), 0) as usd
    from fails
    where ticker is not null and settlement_date is not null and rate is not null
    group by all
)
select
    ticker, settlement_date, records, mean as avg_fail_rate_pct,
    lag(mean) over history as previous_avg_fail_rate,
    avg(mean) over (history rows 6 preceding) as rolling_7d_avg_fail_rate,
    (sum(usd) over history)::double as running_fail_value,
    (mean - avg(mean) over security) / nullif(stddev_samp(mean) over security, 0) as fail_rate_zscore,
    coalesce(abs(fail_rate_zscore) > 2, false) as is_anomaly
from days
window security as (partition by ticker), history as (partition by ticker order by settlement_date)
