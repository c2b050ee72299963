-- Reasons month by month.
-- uses: fails
with months as (
    select
        month_start, fail_reason,
        count() as occurrences,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as v,
        round(avg(settlement_lag_days)::decimal(38, 10), 2)::double as avg_lag
    from fails
    group by all
)
select
    * rename (v as fail_value_m),
    round(v - lag(v) over history, 2) as mom_change_m,
    sum(v) over history as cumulative_fail_value_m,
    rank() over (partition by month_start order by v desc) as monthly_rank
from months
window history as (partition by fail_reason order by month_start)
