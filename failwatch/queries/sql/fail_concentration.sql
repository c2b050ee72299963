-- Each pair of security and counterparty on the cumulative curve of fail value.
-- uses: fails
with pairs as (
    select ticker, counterparty_id, count() as records, sum(usd) as usd
    from fails
    where usd > 0 and ticker is not null and counterparty_id is not null
    group by all
)
select
    ticker, counterparty_id, records, usd::double as fail_value,
    rank() over (order by usd desc) as value_rank,
    100 * percent_rank() over (order by usd) as value_percentile,
    ntile(4) over (order by usd desc, ticker, counterparty_id) as value_quartile,
    100 * (sum(usd) over (order by usd desc))::double / sum(usd) over () as cumulative_value_pct,
    100 * usd::double / sum(usd) over (partition by ticker) as ticker_share_pct,
    100 * usd::double / sum(usd) over (partition by counterparty_id) as counterparty_share_pct
from pairs
