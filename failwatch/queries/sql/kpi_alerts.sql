-- Four daily indicators against their limits. Direction is -1 for the one where higher is better.
-- uses: fails
with indicators as (
    select
        settlement_date,
        unnest(['fail_rate_pct', 'slo_compliance_pct', 'critical_fails', 'threshold_securities']) as kpi,
        unnest([
            avg(rate),
            100 * count() filter (settlement_lag_days < 4) / count(),
            count() filter (usd >= 1e7),
            count() filter (threshold_flag = 1)
        ]) as value,
        unnest([2.12, 95, 2, 0]) as target,
        unnest([5, 90, 5, 0]) as alert,
        unnest([1, -1, 1, 1]) as direction
    from fails
    where settlement_date is not null
    group by settlement_date
)
select
    settlement_date, kpi, value,
    case
        when value is null then 'no_data'
        when (value - alert) * direction > 0 then 'alert'
        when (value - target) * direction > 0 then 'off_target'
        else 'ok'
    end as status
from indicators
