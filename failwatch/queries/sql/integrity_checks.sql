-- Clean fails without an id or a positive value.
-- uses: fails
select
    unnest(['Records with missing ticker', 'Records with missing counterparty', 'Records with zero fail value'])
        as check_name,
    unnest([count() - count(ticker), count() - count(counterparty_id), count() filter (usd <= 0)]) as failures
from fails
