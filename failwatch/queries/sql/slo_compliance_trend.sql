-- Rolling compliance against its target and alert level.
-- uses: daily_portfolio_health
select
    settlement_date, is_post_t1, regime_base_mult, slo_compliance_pct, rolling_7d_slo_pct,
    rolling_7d_slo_pct < 95 as below_target, rolling_7d_slo_pct < 90 as below_alert
from daily_portfolio_health
