-- Every data line of the delivered master files, with its fields and whether it is well formed.
with split as (
    select
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){20}') as has_twenty_fields,
        [
            nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
            for field in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] as f
    from master_csv_lines
    where line_no > 1 and line <> ''
)
select
    file_name, line_no, f,
    has_twenty_fields
        and (f[1] is null or regexp_full_match(f[1], '\d{4}-\d\d-\d\d') and try_cast(f[1] as date) is not null)
        and len([i for i in [9, 12, 14, 15, 16, 17, 20] if not regexp_full_match(f[i], '[+-]?\d+(\.0*)?')]) = 0
        and len([i for i in [10, 11, 13, 19] if not regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)')]) = 0
        as is_well_formed
from split
