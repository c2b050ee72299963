-- Each settlement cycle against the two benchmarks.
-- uses: fails
with rated as (
    select *, avg(rate) over (partition by is_post_t1, settlement_date) as daily_mean
    from fails
    where is_post_t1 in (0, 1) and rate is not null
)
select
    is_post_t1, benchmark, benchmark_pct,
    round(avg(rate)::decimal(38, 10), 4)::double as avg_fail_rate_pct,
    avg_fail_rate_pct - benchmark_pct as gap_pct,
    count(distinct settlement_date) as days,
    count(distinct settlement_date) filter (daily_mean > benchmark_pct) as days_above
from (select unnest(['CNS', 'non-CNS']) as benchmark, unnest([2.12, 3.31])::double as benchmark_pct, * from rated)
group by is_post_t1, benchmark, benchmark_pct
