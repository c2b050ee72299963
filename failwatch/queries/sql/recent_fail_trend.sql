-- The latest 60 dated days.
-- uses: daily_portfolio_health
select
    row_number() over (order by settlement_date, is_post_t1, regime_base_mult) - greatest(count() over () - 60, 0)
        as position,
    settlement_date, is_post_t1, regime_base_mult, avg_fail_rate_pct, rolling_7d_avg_fail_rate, fail_rate_zscore,
    coalesce(abs(fail_rate_zscore) > 2, false) as is_anomaly,
    2.12::double as benchmark_pct
from daily_portfolio_health
where settlement_date is not null
qualify position >= 1
