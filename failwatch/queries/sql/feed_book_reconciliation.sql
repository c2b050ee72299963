-- The book's shares against the feed's.
-- uses: fails
with market as (
    select ticker, settlement_date, sum(quantity_failed)::bigint as public
    from feed_fails
    where ticker is not null and settlement_date is not null and quantity_failed > 0
    group by all
),
book as (
    select ticker, settlement_date, sum(quantity_failed)::bigint as own
    from fails
    where ticker is not null
        and settlement_date >= (select min(settlement_date) from market)
        and settlement_date <= (select max(settlement_date) from market)
    group by all
)
select
    ticker, settlement_date,
    coalesce(own, 0) as book_shares,
    coalesce(public, 0) as feed_shares,
    case
        when public is null then 'book_only'
        when own is null then 'feed_only'
        when own > public then 'book_exceeds'
        else 'covered'
    end as status,
    100 * book_shares / public as book_share_pct
from book full join market using (ticker, settlement_date)
