-- The first four days of every run that meets the threshold rule, and how earlier runs of that length ended.
-- uses: feed_days trading_days
with qualifying as (
    select *, number - row_number() over (partition by ticker order by number) as run
    from feed_days join securities using (ticker)
    where shares >= 10000 and shares_outstanding > 0 and shares::hugeint * 200 >= shares_outstanding
),
runs as (
    select
        *,
        row_number() over (partition by ticker, run order by number) as qualifying_days,
        count() over (partition by ticker, run) as run_days
    from qualifying
),
warnings as (
    select
        ticker, settlement_date, shares as shares_failed, qualifying_days, listing.day as listing_date,
        if(
            listing.day <= (select max(day) from feed_fails as f join trading_days on day = f.settlement_date),
            run_days >= 5,
            null
        ) as was_listed
    from runs join trading_days as listing on listing.number = runs.number + 5 - qualifying_days
    where qualifying_days < 5
)
select this.*, count(earlier.ticker) as precedents, avg(earlier.was_listed::int) as listing_chance
from warnings as this
left join warnings as earlier
    on earlier.qualifying_days = this.qualifying_days and earlier.listing_date <= this.settlement_date
group by all
