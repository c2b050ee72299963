-- What became of the lines of each delivered file.
-- uses: load_and_validate_master
select
    file_name,
    count(accepted) > 0 as header_ok,
    count(is_well_formed) as data_lines,
    data_lines - if(header_ok, count() filter (is_well_formed), 0) as malformed_lines,
    data_lines - malformed_lines - count(slo_status) as invalid_rows,
    count(slo_status) as clean_rows,
    min(settlement_date) as earliest_date,
    max(settlement_date) as latest_date
from master_csv_lines
left join (select file_name, true as accepted from accepted_files) using (file_name)
left join delivered_lines using (file_name, line_no)
left join load_and_validate_master using (file_name, line_no)
group by file_name
