-- The code of each label.
-- uses: fails
with labels as (
    select
        unnest(['fail_reason', 'counterparty_id', 'sector', 'counterparty_type']) as column_name,
        unnest([fail_reason, counterparty_id, sector, counterparty_type]) as label
    from fails
)
select
    column_name, (rank() over (partition by column_name order by label) - 1)::int as code, label, count() as records
from labels
group by column_name, label
