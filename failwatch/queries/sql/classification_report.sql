-- Precision, recall and F1 of the benchmark rule.
-- uses: confusion_matrix
with sizes as (
    select
        *,
        sum(records) over (partition by actual) as members,
        sum(records) over (partition by predicted) as claimed
    from confusion_matrix
),
classes as (
    select
        actual, records, members,
        coalesce(records / nullif(claimed, 0), 0) as p,
        coalesce(records / nullif(members, 0), 0) as r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) as f
    from sizes
    where actual = predicted
),
weighted as (
    select unnest([actual::text, 'macro avg', 'weighted avg']) as class_label, unnest([1, 1, members]) as w, *
    from classes
)
select
    class_label,
    coalesce(sum(p * w) / nullif(sum(w), 0), 0) as precision,
    coalesce(sum(r * w) / nullif(sum(w), 0), 0) as recall,
    coalesce(sum(f * w) / nullif(sum(w), 0), 0) as f1,
    sum(members)::bigint as support,
    (select coalesce(sum(records) / nullif(sum(members), 0), 0) from classes) as accuracy
from weighted
group by class_label
