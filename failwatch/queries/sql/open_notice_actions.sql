-- Undelivered trades on the latest credible settlement date, with what to do about each.
-- uses: current_notices trading_days
with credible as (
    select max(settlement_date) as as_of
    from current_notices
    where quantity_failed > 0 and price_usd > 0 and epoch(settlement_date) <= epoch(reported_at)
),
aged as (
    select notices.*, today.number - traded.number as age_days
    from (select *, (select as_of from credible) as as_of from current_notices) as notices
    asof left join trading_days as today on as_of >= today.day
    asof left join trading_days as traded on trade_date >= traded.day
)
select
    notice_id, ticker, counterparty_id, usd::double as fail_value_usd, trade_date, as_of, age_days,
    case lower(trim(side, ' ')) when 'short' then 4 when 'long' then 6 end - age_days as days_left,
    case
        when days_left is null then 'complete the notice'
        when days_left <= 0 then 'close out'
        when age_days >= 3 then 'escalate'
        when age_days = 2 then 'monitor'
        else 'wait'
    end as action
from aged
where quantity_failed > 0 and price_usd > 0 and settlement_lag_days is null
