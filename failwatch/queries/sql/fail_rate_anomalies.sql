-- Days more than two deviations from the usual fail rate.
-- uses: daily_portfolio_health
select
    settlement_date, is_post_t1, regime_base_mult, total_fail_records, avg_fail_rate_pct, fail_rate_zscore,
    if(fail_rate_zscore > 0, 'high', 'low') as direction
from daily_portfolio_health
where abs(fail_rate_zscore) > 2
