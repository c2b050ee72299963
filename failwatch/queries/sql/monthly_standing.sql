-- Each counterparty's monthly figures and risk rank.
select
    month_start, counterparty_id, count() as records, count() filter (slo_breach = 1) as breaches,
    sum(usd)::double as fail_value, risk_rank
from fails join ({monthly_counterparty_review}) using (month_start, counterparty_id)
group by all
