-- Reported streaks against those counted from the master's own rows.
-- uses: trading_days
with runs as (
    select *, number - dense_rank() over (partition by ticker order by number) as run
    from fail_events join trading_days on day = settlement_date
    where ticker is not null and counterparty_id is not null
),
counted as (
    select
        counterparty_id, quantity_failed, days_failed_consecutive as reported,
        dense_rank() over (partition by ticker, counterparty_id, run order by number) as actual
    from runs
)
select
    counterparty_id,
    count() as checked,
    count() filter (reported > actual) as overstated,
    count() filter (reported < actual) as understated,
    count() filter (quantity_failed >= 10000 and reported < 5 and actual >= 5) as hidden_threshold_events
from counted
where reported is not null
group by counterparty_id
