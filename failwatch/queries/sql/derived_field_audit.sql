-- How often each derived column breaks its rule.
-- uses: fails
with verdicts as (
    select
        abs(usd - quantity_failed::decimal(19, 0) * price_usd::decimal(18, 2)) * 100 <= quantity_failed
            as fail_value_usd,
        abs((rate * 10000)::hugeint * volume - quantity_failed::hugeint * 1000000) <= volume as fail_rate_pct,
        slo_breach = (settlement_lag_days >= 4)::int as slo_breach,
        threshold_flag = (days_failed_consecutive >= 5)::int * (quantity_failed >= 10000)::int as threshold_flag,
        is_post_t1 = (settlement_date >= date '2024-05-28')::int as is_post_t1,
        asset_class = sector || if(sector in ('ETF', 'Bond ETF'), '', ' Equity') as asset_class
    from (select *, if(daily_volume_shares < 1, 1, daily_volume_shares) as volume from fails)
),
names as (
    select unnest(['fail_value_usd', 'fail_rate_pct', 'slo_breach', 'threshold_flag', 'is_post_t1', 'asset_class'])
        as column_name
)
select
    column_name,
    count(holds) as checked,
    count() filter (not holds) as mismatches,
    (select count() from fails) - checked as unchecked
from names left join (unpivot verdicts on columns(*) into name column_name value holds) using (column_name)
group by column_name
