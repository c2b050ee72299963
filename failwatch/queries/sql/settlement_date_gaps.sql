-- Trading days without rows and closed days with rows.
with seen as (
    select 'fail_events' as source, settlement_date, count() as found from fail_events group by all
    union all
    select 'feed_fails', settlement_date, count() from feed_fails group by all
),
span as (
    select source, unnest(generate_series(min(settlement_date), max(settlement_date), interval 1 day))::date
        as settlement_date
    from seen
    group by source
),
judged as (
    select
        source, settlement_date,
        case
            when isodow(settlement_date) > 5 then 'weekend'
            when settlement_date in (select holiday_date from market_holidays) then 'holiday'
            else 'missing'
        end as problem,
        coalesce(found, 0) as records
    from span left join seen using (source, settlement_date)
)
select * from judged where (problem = 'missing') = (records = 0)
