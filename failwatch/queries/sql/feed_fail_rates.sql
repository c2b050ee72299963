-- The feed's value, severity and rate per security and day.
with days as (
    select
        ticker, settlement_date,
        sum(quantity_failed)::bigint as shares_failed,
        sum(quantity_failed::decimal(19, 0) * price_usd::decimal(18, 2)) as usd
    from feed_fails
    where ticker is not null and settlement_date is not null and quantity_failed > 0 and price_usd > 0
    group by all
)
select
    ticker, settlement_date, sector, shares_failed,
    usd::double as fail_value_usd,
    {severity_of_value} as fail_severity,
    daily_volume_shares,
    round((100 * shares_failed / if(daily_volume_shares < 1, 1, daily_volume_shares))::decimal(38, 10), 4)::double
        as fail_rate_pct
from days
left join securities using (ticker)
left join (select distinct * rename (market_date as settlement_date) from daily_volumes) using (ticker, settlement_date)
