-- The label and the twelve features.
-- uses: fails
select
    settlement_date, ticker, counterparty_id, quantity_failed, slo_breach,
    fail_rate_pct,
    ln(1 + if(fail_value_usd > -1, fail_value_usd, null)) as log_fail_value,
    ln(1 + quantity_failed) as log_quantity,
    days_failed_consecutive,
    price_usd,
    (dense_rank() over (order by fail_reason) - 1)::int as fail_reason_enc,
    (dense_rank() over (order by counterparty_id) - 1)::int as counterparty_enc,
    (dense_rank() over (order by counterparty_type) - 1)::int as cp_type_enc,
    (dense_rank() over (order by sector) - 1)::int as sector_enc,
    if(market_cap_tier = 'large', 1, 0) as is_large_cap,
    is_post_t1,
    regime_base_mult
from fails
