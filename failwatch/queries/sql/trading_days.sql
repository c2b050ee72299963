-- Numbered trading days, over a range that covers the tables.
select day, row_number() over (order by day) as number
from (select range::date as day from range(date '2020-01-01', date '2030-01-01', interval 1 day))
where isodow(day) <= 5 and day not in (select holiday_date from market_holidays)
