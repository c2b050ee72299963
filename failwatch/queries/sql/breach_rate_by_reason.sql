-- Each reason's breach rate.
-- uses: fails
select
    fail_reason,
    count(slo_breach) as labelled_records,
    coalesce(sum(slo_breach), 0)::bigint as breaches,
    100 * breaches / nullif(labelled_records, 0) as breach_pct,
    if(breach_pct > 8, 'high', if(breach_pct > 5, 'elevated', 'low')) as band,
    (select 100 * avg(slo_breach) from fails) as overall_breach_pct,
    row_number() over (order by breach_pct, fail_reason) as position
from fails
where fail_reason is not null
group by fail_reason
