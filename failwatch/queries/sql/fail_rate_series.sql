-- The daily mean fail rate of every series.
-- uses: fails
with keyed as (
    select
        unnest(['portfolio', 'ticker', 'sector', 'counterparty']) as level,
        unnest(['ALL', ticker, sector, counterparty_id]) as series_key,
        settlement_date, rate
    from fails
    where settlement_date is not null and rate is not null
)
select
    level, series_key, settlement_date,
    row_number() over (partition by level, series_key order by settlement_date) as position,
    count() as records,
    avg(rate) as avg_fail_rate_pct
from keyed
where series_key is not null
group by level, series_key, settlement_date
