-- The z-score of the portfolio's seven-day mean fail rate.
-- uses: fail_rate_series
with smoothed as (
    select
        settlement_date, avg_fail_rate_pct,
        avg(avg_fail_rate_pct) over (order by position rows 6 preceding) as rolling
    from fail_rate_series
    where level = 'portfolio'
)
select
    settlement_date, avg_fail_rate_pct, rolling as rolling_7d_avg_fail_rate,
    (rolling - avg(rolling) over ()) / nullif(stddev_samp(rolling) over (), 0) as rolling_zscore,
    coalesce(rolling_zscore > 2, false) as is_anomaly
from smoothed
