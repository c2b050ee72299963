-- A profile of the raw fails.
select
    count() as total_records,
    count(distinct ticker) as unique_tickers,
    count(distinct counterparty_id) as unique_counterparties,
    count(distinct settlement_date) as unique_dates,
    count() - count(quantity_failed) as null_quantity,
    count() filter (not price_usd > 0) as zero_or_neg_price,
    count() filter (settlement_lag_days not between 1 and 10) as invalid_lag,
    min(settlement_date) as earliest_date,
    max(settlement_date) as latest_date
from fail_events
