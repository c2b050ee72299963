-- Subtotals at four levels. Each bit of the level hides one key.
-- uses: fails
with leveled as (select unnest([0, 1, 3, 7])::bigint as grouping_level, * from fails),
totals as (
    select
        if(grouping_level < 7, fail_reason, null) as reason_key,
        if(grouping_level < 3, sector, null) as sector_key,
        if(grouping_level < 1, counterparty_type, null) as type_key,
        count() as records,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as fail_value_m,
        round((100 * avg(slo_breach))::decimal(38, 10), 2)::double as slo_breach_pct,
        grouping_level
    from leveled
    group by all
)
select
    ifnull(reason_key, 'ALL REASONS') as fail_reason,
    ifnull(sector_key, 'ALL SECTORS') as sector,
    ifnull(type_key, 'ALL COUNTERPARTIES') as counterparty_type,
    records, fail_value_m, slo_breach_pct, grouping_level
from totals
