-- The clean rows of the master table.
with records as (from fail_events)
from ({clean_rows_of_records})
