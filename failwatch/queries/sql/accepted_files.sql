-- The delivered files whose first line names the master's columns.
select file_name
from master_csv_lines
where line_no = 1 and line = (select string_agg(column_name, ',') from (describe fail_events))
