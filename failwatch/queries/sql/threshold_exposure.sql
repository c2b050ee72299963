-- The firm's own fails on the days of each threshold listing, by counterparty.
-- uses: fails threshold_securities
with listed as (
    select
        ticker, settlement_date, listed_since,
        max(settlement_date) over listing as listed_until, sum(shares_failed) over listing as market_shares
    from threshold_securities
    window listing as (partition by ticker, listed_since)
)
select
    ticker, listed_since, counterparty_id, listed_until,
    count() as records, count(distinct settlement_date) as fail_days,
    sum(quantity_failed)::bigint as book_shares, sum(usd)::double as fail_value,
    count() filter (threshold_flag is distinct from 1) as unflagged_records,
    100 * sum(quantity_failed) / market_shares as market_share_pct,
    rank() over (partition by ticker, listed_since order by sum(quantity_failed) desc) as contributor_rank
from fails join listed using (ticker, settlement_date)
group by ticker, listed_since, counterparty_id, listed_until, market_shares
