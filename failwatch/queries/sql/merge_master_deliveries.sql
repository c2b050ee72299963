-- The clean table after the last delivery of each key has replaced its stored rows.
-- uses: ftd_clean load_and_validate_master
with winners as (
    select distinct on (settlement_date, ticker, counterparty_id)
        * exclude (file_name, line_no), file_name as source_file
    from load_and_validate_master
    where settlement_date is not null and ticker is not null and counterparty_id is not null
    order by file_name desc, line_no desc
)
select * from winners
union all by name
select * from ftd_clean anti join winners using (settlement_date, ticker, counterparty_id)
