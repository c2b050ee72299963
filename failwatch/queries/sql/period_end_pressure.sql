-- Daily fails per counterparty type on the last three trading days of months and quarters, and on other days.
-- uses: fails trading_days
with counted as (
    select counterparty_type, day, count() as found
    from fails join trading_days on day = settlement_date
    where counterparty_type is not null
    group by all
),
kinds as (
    select
        day,
        case
            when row_number() over (partition by last_day(day) order by day desc) > 3 then 'ordinary'
            when month(day) % 3 = 0 then 'quarter end'
            else 'month end'
        end as day_kind
    from trading_days
),
grid as (
    select *, unnest((select list(distinct counterparty_type) from counted)) as counterparty_type
    from kinds
    where day between (select min(day) from counted) and (select max(day) from counted)
),
means as (
    select
        counterparty_type, day_kind,
        count() as days,
        avg(coalesce(found, 0)) as daily_mean,
        max(coalesce(found, 0))::double as daily_peak
    from grid left join counted using (counterparty_type, day)
    group by all
)
select
    *,
    100 * daily_mean / nullif(max(daily_mean) filter (day_kind = 'ordinary') over peers, 0) - 100 as uplift_pct
from means
window peers as (partition by counterparty_type)
