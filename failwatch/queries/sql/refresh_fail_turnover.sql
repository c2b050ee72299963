-- The turnover after the delivered files have been merged.
-- uses: merge_master_deliveries
with book as (from merge_master_deliveries)
from ({turnover_of_book})
