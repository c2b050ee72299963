-- The feed's shares per security and trading day.
-- uses: trading_days
select ticker, settlement_date, number, sum(quantity_failed)::bigint as shares
from feed_fails join trading_days on day = settlement_date
where ticker is not null and quantity_failed > 0
group by all
