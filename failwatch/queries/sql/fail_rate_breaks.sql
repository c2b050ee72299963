-- The best cut of each series, found from the variances of both pieces at every cut.
-- uses: fail_rate_series
with points as (
    select *, avg_fail_rate_pct as y, settlement_date >= date '2024-05-28' as post from fail_rate_series
),
cuts as (
    select
        level, series_key, settlement_date as break_date,
        avg(y) over earlier as mean_before,
        avg(y) over later as mean_after,
        var_pop(y) over earlier * count() over earlier + var_pop(y) over later * count() over later as distance
    from points
    window
        earlier as (partition by level, series_key order by position rows between unbounded preceding and 1 preceding),
        later as (partition by level, series_key order by position rows between current row and unbounded following)
    qualify count() over earlier >= 20 and count() over later >= 20
),
cycles as (
    select
        level, series_key,
        avg(y) filter (not post) as pre_t1_mean,
        avg(y) filter (post) as post_t1_mean,
        var_samp(y) filter (not post) / count() filter (not post)
            + var_samp(y) filter (post) / count() filter (post) as variance
    from points
    group by all
)
select distinct on (level, series_key)
    * exclude (distance, variance), (post_t1_mean - pre_t1_mean) / nullif(sqrt(variance), 0) as t1_welch_t
from cuts join cycles using (level, series_key)
order by distance, break_date
