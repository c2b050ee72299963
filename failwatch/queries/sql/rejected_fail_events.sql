-- The rows that cleaning drops, with their faults.
select
    settlement_date, ticker, counterparty_id, quantity_failed, price_usd, settlement_lag_days,
    case when quantity_failed is null then 'missing' when quantity_failed <= 0 then 'not_positive' end
        as quantity_fault,
    case when price_usd is null then 'missing' when price_usd <= 0 then 'not_positive' end as price_fault,
    case
        when settlement_lag_days is null then 'missing'
        when settlement_lag_days not between 1 and 10 then 'out_of_range'
    end as lag_fault
from fail_events
where coalesce(quantity_fault, price_fault, lag_fault) is not null
