-- Each counterparty's most frequent reasons.
-- uses: fails
with counts as (
    select counterparty_id, fail_reason, count() as occurrences
    from fails
    where counterparty_id is not null and fail_reason is not null
    group by all
)
select
    *,
    dense_rank() over (party order by occurrences desc) as reason_rank,
    100 * occurrences / sum(occurrences) over party as share_pct,
    first(fail_reason) over (party order by occurrences desc, fail_reason) as leading_reason
from counts
window party as (partition by counterparty_id)
qualify reason_rank <= 3
