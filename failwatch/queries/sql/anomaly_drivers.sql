-- What each security, counterparty and reason adds to an anomalous day's distance from the ordinary fail rate.
-- uses: fails fail_rate_anomalies
with marked as (
    select f.*, a.direction is not null as is_anomalous
    from fails as f
    left join fail_rate_anomalies as a
        on f.settlement_date is not distinct from a.settlement_date
        and f.is_post_t1 is not distinct from a.is_post_t1
        and f.regime_base_mult is not distinct from a.regime_base_mult
    where f.rate is not null
),
members as (
    select
        settlement_date, is_post_t1, regime_base_mult, is_anomalous, rate,
        unnest(['ticker', 'counterparty_id', 'fail_reason']) as dimension,
        unnest([ticker, counterparty_id, fail_reason]) as member
    from marked
),
habits as (select dimension, member, avg(rate) as usual from members where not is_anomalous group by all),
days as (
    select settlement_date, is_post_t1, regime_base_mult, dimension, member, count() as records, avg(rate) as avg_rate
    from members
    where is_anomalous
    group by all
),
compared as (
    select
        d.*, coalesce(usual, baseline_rate) as usual_rate, baseline_rate,
        records / sum(records) over (partition by settlement_date, is_post_t1, regime_base_mult, d.dimension) as part
    from days as d
    left join habits as h on d.dimension = h.dimension and d.member is not distinct from h.member,
    (select avg(rate) as baseline_rate from marked where not is_anomalous)
)
select * exclude (part), part * (avg_rate - usual_rate) as rate_effect, part * (usual_rate - baseline_rate) as mix_effect
from compared
