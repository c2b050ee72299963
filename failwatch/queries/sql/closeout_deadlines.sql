-- Close-out and delivery dates, counted from the latest trading day on or before the trade.
-- uses: current_notices trading_days
with trades as (
    select *, case lower(trim(side, ' ')) when 'short' then 4 when 'long' then 6 end as allowed_days
    from current_notices asof left join trading_days on trade_date >= day
)
select
    notice_id, trade_date, allowed_days,
    deadline.day as deadline_date,
    delivery.day as delivery_date,
    case when delivery.day >= deadline.day then 'missed' when delivery.day < deadline.day then 'met' else 'unknown' end
        as status
from trades
left join trading_days as deadline on deadline.number = trades.number + allowed_days
left join trading_days as delivery
    on delivery.number = trades.number + if(settlement_lag_days between 1 and 10, settlement_lag_days, null)
