-- The current notices in the master's layout.
-- uses: fail_streaks
select
    notice_id, settlement_date, ticker, sector, market_cap_tier,
    sector || if(sector in ('ETF', 'Bond ETF'), '', ' Equity') as asset_class,
    counterparty_id, counterparty_type, counterparty_size, quantity_failed, price_usd,
    usd::double as fail_value_usd,
    daily_volume_shares,
    round((100 * quantity_failed / if(daily_volume_shares < 1, 1, daily_volume_shares))::decimal(38, 10), 4)::double
        as fail_rate_pct,
    ticker_reset_streak as days_failed_consecutive,
    settlement_lag_days,
    (settlement_lag_days >= 4)::int as slo_breach,
    if(ticker_reset_streak >= 5 and quantity_failed >= 10000, 1, 0) as threshold_flag,
    fail_reason,
    base_mult as regime_base_mult,
    (settlement_date >= date '2024-05-28')::int as is_post_t1
from current_notices
left join fail_streaks using (ticker, counterparty_id, settlement_date)
left join securities using (ticker)
left join counterparties using (counterparty_id)
left join market_regimes on valid_from <= settlement_date and settlement_date < valid_to
