-- Monthly standings before and after the deliveries are merged.
-- uses: fails merge_master_deliveries
with earlier as ({monthly_standing}),
later as (
    with fails as (
        select *, fail_value_usd::decimal(18, 2) as usd, fail_rate_pct::decimal(18, 4) as rate
        from merge_master_deliveries
    )
    select * from ({monthly_standing})
),
delivered as (
    select month_start, counterparty_id, count() - count(known) as added, count(known) as replaced
    from merge_master_deliveries
    left join (select distinct settlement_date, ticker, counterparty_id, 1 as known from fails)
        using (settlement_date, ticker, counterparty_id)
    where source_file is not null
    group by all
)
select
    month_start, counterparty_id, coalesce(added, 0) as new_keys, coalesce(replaced, 0) as replaced_keys,
    coalesce(earlier.records, 0) as records_before, coalesce(later.records, 0) as records_after,
    coalesce(earlier.breaches, 0) as breaches_before, coalesce(later.breaches, 0) as breaches_after,
    coalesce(earlier.fail_value, 0) as fail_value_before, coalesce(later.fail_value, 0) as fail_value_after,
    earlier.risk_rank as rank_before, later.risk_rank as rank_after
from earlier
full join later using (month_start, counterparty_id)
left join delivered using (month_start, counterparty_id)
