-- The trading days of the reporting period.
-- uses: trading_days
select
    day as trading_date,
    number - min(number) over () as day_index,
    (day >= date '2024-05-28')::int as is_post_t1,
    (select base_mult from market_regimes where valid_from <= day and day < valid_to) as regime_base_mult
from trading_days
where day between date '2024-01-02' and date '2025-06-30'
