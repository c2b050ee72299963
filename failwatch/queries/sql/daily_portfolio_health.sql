-- The daily monitor of the clean fails.
-- uses: fails
with book as (from fails)
from ({daily_health_of_book})
