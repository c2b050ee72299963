-- The highest cutoffs that reach each recall target.
-- uses: benchmark_scores
with cutoffs as (
    select distinct
        counterparty_type, score as threshold,
        count() over down as alerts,
        (sum(actual) over down)::bigint as caught,
        sum(actual) over (partition by counterparty_type) as breaches
    from benchmark_scores
    where counterparty_type is not null
    window down as (partition by counterparty_type order by score desc)
)
select distinct on (counterparty_type, target_recall_pct)
    counterparty_type, target_recall_pct, threshold, alerts, caught,
    caught / alerts as precision, caught / breaches as recall
from (select unnest([70, 80, 90, 95]) as target_recall_pct, * from cutoffs)
where breaches > 0 and caught * 100 >= breaches * target_recall_pct
order by threshold desc
