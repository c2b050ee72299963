-- Labelled fails scored by the benchmark rule.
-- uses: fails
select
    counterparty_type, slo_breach as actual,
    fail_rate_pct / (fail_rate_pct + 2.12) as score,
    (rate > 2.12)::int as predicted
from fails
where slo_breach in (0, 1) and rate >= 0
