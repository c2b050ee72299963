-- The valid records of the accepted files, with the derived columns of the clean table.
-- uses: delivered_lines accepted_files
with records as (
    select
        file_name, line_no,
        try_cast(f[1] as date) as settlement_date,
        f[2] as ticker, f[3] as sector, f[4] as market_cap_tier, f[5] as asset_class,
        f[6] as counterparty_id, f[7] as counterparty_type, f[8] as counterparty_size,
        try_cast(f[9] as bigint) as quantity_failed, try_cast(f[10] as double) as price_usd,
        try_cast(f[11] as double) as fail_value_usd, try_cast(f[12] as bigint) as daily_volume_shares,
        try_cast(f[13] as double) as fail_rate_pct, try_cast(f[14] as int) as days_failed_consecutive,
        try_cast(f[15] as int) as settlement_lag_days, try_cast(f[16] as int) as slo_breach,
        try_cast(f[17] as int) as threshold_flag, f[18] as fail_reason,
        try_cast(f[19] as double) as regime_base_mult, try_cast(f[20] as int) as is_post_t1
    from delivered_lines semi join accepted_files using (file_name)
    where is_well_formed
)
from ({clean_rows_of_records})
