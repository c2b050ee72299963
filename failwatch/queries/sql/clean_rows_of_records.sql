-- The valid ones among whichever rows have been named "records", with their status, severity and calendar periods.
select
    *,
    case when settlement_lag_days = 1 then 'Green' when settlement_lag_days < 4 then 'Yellow' else 'Red' end
        as slo_status,
    {severity_of_value} as fail_severity,
    date_trunc('week', settlement_date)::date as week_start,
    date_trunc('month', settlement_date)::date as month_start,
    year(settlement_date) as year,
    quarter(settlement_date) as quarter
from records
where quantity_failed > 0 and price_usd > 0 and settlement_lag_days between 1 and 10
