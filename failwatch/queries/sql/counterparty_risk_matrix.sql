-- Triage bands and call order.
-- uses: counterparty_risk_ranking
select
    counterparty_id, counterparty_type, counterparty_size,
    fail_value_millions, slo_breach_rate_pct, avg_settlement_lag, composite_risk_score,
    ['Highest risk', 'Elevated risk', 'Managed risk', 'Managed risk'][risk_quartile] as risk_band,
    row_number() over (order by composite_risk_score desc, counterparty_id, counterparty_type, counterparty_size)
        as position,
    position <= 6 as is_top_six
from counterparty_risk_ranking
