-- Sectors by day and by week.
-- uses: fails
select
    period, period_start, sector, asset_class,
    count() as records,
    count(distinct ticker) as tickers,
    sum(usd)::double as fail_value,
    avg(rate) as avg_fail_rate,
    lag(avg(rate)) over (partition by period, sector, asset_class order by period_start) as previous_avg_fail_rate
from (select unnest(['day', 'week']) as period, unnest([settlement_date, week_start]) as period_start, * from fails)
where settlement_date is not null
group by period, period_start, sector, asset_class
