-- ROC areas from the positives' mean rank (Mann and Whitney).
-- uses: fails
with names as (
    select unnest([
        'fail_rate_pct', 'fail_value_usd', 'quantity_failed', 'days_failed_consecutive', 'price_usd', 'is_post_t1',
        'regime_base_mult'
    ]) as score_column
),
scores as (
    unpivot (from fails where slo_breach in (0, 1))
    on fail_rate_pct, fail_value_usd, quantity_failed, days_failed_consecutive, price_usd, is_post_t1, regime_base_mult
    into name score_column value score
),
ranked as (
    select score_column, slo_breach, (rank() over by_score + count() over by_score) / 2 as midrank
    from scores
    window by_score as (partition by score_column order by score)
)
select
    score_column,
    count() filter (slo_breach = 1) as positives,
    count() filter (slo_breach = 0) as negatives,
    (avg(midrank) filter (slo_breach = 1) - (positives + 1) / 2) / nullif(negatives, 0) as auc
from names left join ranked using (score_column)
group by score_column
