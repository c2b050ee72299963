-- Streaks as islands: within a run, the day's number and its rank rise together.
-- uses: current_notices trading_days
with pair_days as (
    select ticker, counterparty_id, settlement_date, number, count() as notices
    from current_notices join trading_days on day = settlement_date
    where ticker is not null and counterparty_id is not null
    group by all
),
islands as (
    select
        *,
        number - dense_rank() over (partition by ticker order by number) as ticker_run,
        number - row_number() over (partition by ticker, counterparty_id order by number) as pair_run
    from pair_days
)
select
    ticker, counterparty_id, settlement_date, notices,
    min(settlement_date) over (partition by ticker, ticker_run) as run_start,
    (row_number() over (partition by ticker, counterparty_id, ticker_run order by number))::int as ticker_reset_streak,
    (row_number() over (partition by ticker, counterparty_id, pair_run order by number))::int as pair_streak
from islands
