-- How well each counterparty settles, from rounded lag (l), fail rate (r) and breach rate (b).
-- uses: fails
with parties as (
    select
        counterparty_id, counterparty_type,
        round(avg(settlement_lag_days)::decimal(38, 10), 3)::double as l,
        round(avg(rate)::decimal(38, 10), 4)::double as r,
        round((100 * avg(slo_breach))::decimal(38, 10), 2)::double as b
    from fails
    group by all
),
placed as (
    select
        *,
        percent_rank() over (order by l) as pl,
        percent_rank() over (order by r) as pr,
        percent_rank() over (order by b) as pb
    from parties
),
rated as (
    select
        * exclude (pl, pr, pb) rename (l as avg_lag, r as avg_fail_rate, b as slo_breach_pct),
        round((1 - 0.35 * pl - 0.35 * pr - 0.3 * pb)::decimal(38, 10), 4)::double as efficiency_score
    from placed
)
select
    *, 1 + (select count() from rated as other where other.efficiency_score > rated.efficiency_score) as efficiency_rank
from rated
