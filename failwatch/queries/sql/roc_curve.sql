-- The ROC curve of the benchmark rule.
-- uses: benchmark_scores
with steps as (
    select score as threshold, sum(actual) as hits, sum(1 - actual) as misses from benchmark_scores group by all
    union all
    select null, 0, 0
)
select
    row_number() over down - 1 as position,
    threshold,
    (sum(hits) over down)::bigint as true_positives,
    (sum(misses) over down)::bigint as false_positives,
    true_positives / nullif(sum(hits) over (), 0) as tpr,
    false_positives / nullif(sum(misses) over (), 0) as fpr
from steps
window down as (order by threshold desc nulls first)
