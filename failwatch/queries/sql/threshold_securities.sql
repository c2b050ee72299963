-- Days on which a security has met the full threshold rule five times in a row.
-- uses: feed_days
with qualifying as (
    select *, number - row_number() over (partition by ticker order by number) as run
    from feed_days join securities using (ticker)
    where shares >= 10000 and shares_outstanding > 0 and shares::hugeint * 200 >= shares_outstanding
)
select
    ticker, settlement_date, shares as shares_failed,
    100 * shares / shares_outstanding as pct_of_outstanding,
    row_number() over in_run as qualifying_days,
    nth_value(settlement_date, 5) over in_run as listed_since
from qualifying
window in_run as (partition by ticker, run order by number)
qualify qualifying_days >= 5
