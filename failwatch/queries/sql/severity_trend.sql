-- Severe fails per day.
-- uses: daily_portfolio_health
select
    settlement_date, is_post_t1, regime_base_mult, critical_fails, high_fails,
    critical_fails + high_fails as severe_fails
from daily_portfolio_health
