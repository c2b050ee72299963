-- Runs of trading days with fails.
-- uses: feed_days
select
    ticker,
    min(settlement_date) as first_date,
    max(settlement_date) as last_date,
    count() as days,
    max(shares) as peak_shares,
    first(settlement_date order by shares desc, settlement_date) as peak_date,
    max(settlement_date) = (select max(settlement_date) from feed_days) as is_open
from (select *, number - row_number() over (partition by ticker order by number) as run from feed_days)
group by ticker, run
