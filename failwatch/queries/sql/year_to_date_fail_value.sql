-- Fail value since the start of the year.
-- uses: fails
with keyed as (
    select unnest(['portfolio', 'counterparty']) as level, unnest(['ALL', counterparty_id]) as series_key, * from fails
)
select
    level, series_key, settlement_date, year,
    coalesce(sum(usd), 0)::double as fail_value,
    coalesce(sum(sum(usd)) over (partition by level, series_key, year order by settlement_date), 0)::double
        as ytd_fail_value
from keyed
where series_key is not null and settlement_date is not null
group by level, series_key, settlement_date, year
