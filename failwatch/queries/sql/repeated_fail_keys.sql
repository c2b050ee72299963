-- Keys that occur more than once.
select
    settlement_date, ticker, counterparty_id,
    count() as records,
    count(distinct event) as versions,
    min(quantity_failed) as min_quantity,
    max(quantity_failed) as max_quantity
from fail_events as event
where settlement_date is not null and ticker is not null and counterparty_id is not null
group by all
having records > 1
