-- The daily monitor of the clean fails and the delivered ones together.
-- uses: ftd_clean load_and_validate_master
with book as (
    select *, fail_value_usd::decimal(18, 2) as usd, fail_rate_pct::decimal(18, 4) as rate
    from (from ftd_clean union all by name from load_and_validate_master)
)
from ({daily_health_of_book})
