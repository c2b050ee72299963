-- Securities with a reported streak of five days or more.
-- uses: fails
select
    ticker, sector,
    count(distinct counterparty_id) as counterparties_failing,
    max(days_failed_consecutive) as max_consecutive_days,
    count() filter (days_failed_consecutive >= 5 and quantity_failed >= 10000) as threshold_events,
    round(avg(rate)::decimal(38, 10), 4)::double as avg_fail_rate,
    round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as total_fail_value_m,
    min(settlement_date) as first_fail_date,
    max(settlement_date) as last_fail_date,
    if(max_consecutive_days >= 10, 'Watch -- Escalate', 'Monitor -- Reg SHO') as action_required
from fails
group by ticker, sector
having max_consecutive_days >= 5
