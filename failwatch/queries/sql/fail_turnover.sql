-- The turnover among the failing securities and counterparties.
-- uses: ftd_clean
with book as (from ftd_clean)
from ({turnover_of_book})
