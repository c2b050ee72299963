-- Records and value per service-level status.
-- uses: fails
select
    slo_status,
    count() as records,
    round((100 * records / (select count() from fails))::decimal(38, 10), 2)::double as pct_of_total,
    round((sum(usd) / 1e9)::decimal(38, 10), 2)::double as fail_value_billions
from fails
group by slo_status
