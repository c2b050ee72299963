-- Undelivered trades per trading day and counterparty.
-- uses: current_notices trading_days
with trades as (
    select * exclude (day, number), number as traded
    from current_notices asof join trading_days on trade_date >= day
    where quantity_failed > 0 and price_usd > 0 and settlement_lag_days <= 10 and counterparty_id is not null
)
select
    day as open_date, counterparty_id,
    count() as open_fails,
    sum(quantity_failed)::bigint as open_shares,
    sum(usd)::double as open_value,
    count() filter (number - traded >= 4) as aged_fails,
    max(number - traded)::int as max_age
from trades join trading_days on number > traded and number < traded + settlement_lag_days
where day >= settlement_date
group by all
