-- Counterparty risk within each month.
-- uses: fails
with parties as (
    select
        month_start, counterparty_id, count() as total_fail_events,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as v,
        round((100 * sum(slo_breach) / count())::decimal(38, 10), 2)::double as b,
        round(avg(rate)::decimal(38, 10), 4)::double as r
    from fails
    where month_start is not null and counterparty_id is not null
    group by all
),
placed as (
    select
        *,
        0.4 * percent_rank() over (partition by month_start order by v)
            + 0.4 * percent_rank() over (partition by month_start order by b)
            + 0.2 * percent_rank() over (partition by month_start order by r) as score
    from parties
),
ranked as (
    select
        * exclude (score) rename (v as fail_value_millions, b as slo_breach_rate_pct, r as avg_fail_rate_pct),
        round(score::decimal(38, 10), 4)::double as composite_risk_score,
        rank() over (partition by month_start order by composite_risk_score desc) as risk_rank
    from placed
)
select this.*, earlier.risk_rank as previous_rank
from ranked as this
left join ranked as earlier
    on this.counterparty_id = earlier.counterparty_id and this.month_start = earlier.month_start + interval 1 month
