-- The 25 segments that breach most often.
-- uses: fails
with segments as (
    select
        counterparty_type, fail_reason, sector,
        count() as total_records,
        sum(slo_breach)::bigint as slo_breaches,
        100 * sum(slo_breach) / count() as pct,
        sum(if(slo_breach = 1, usd, 0)) as amount
    from fails
    group by all
)
select
    * exclude (pct, amount),
    round(pct::decimal(38, 10), 2)::double as breach_rate_pct,
    round((amount / 1e6)::decimal(38, 10), 2)::double as breach_value_m,
    if(pct >= 20, 'High Risk', if(pct >= 10, 'Medium Risk', 'Low Risk')) as risk_tier,
    rank() over (order by pct desc) as breach_rate_rank
from segments
where total_records >= 10
order by breach_rate_pct desc, counterparty_type, fail_reason, sector
limit 25
