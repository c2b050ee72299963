-- The clean fails, with value and rate as exact decimals.
-- uses: ftd_clean
select *, fail_value_usd::decimal(18, 2) as usd, fail_rate_pct::decimal(18, 4) as rate from ftd_clean
