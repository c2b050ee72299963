-- Reasons within each counterparty type.
-- uses: fails
with reasons as (
    select
        fail_reason, counterparty_type,
        count() as occurrences,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as fail_value_m,
        round(avg(rate)::decimal(38, 10), 4)::double as avg_fail_rate,
        round(avg(settlement_lag_days)::decimal(38, 10), 2)::double as avg_lag_days,
        round((100 * sum(slo_breach) / count())::decimal(38, 10), 2)::double as slo_breach_pct,
        count(distinct ticker) as tickers_affected,
        count(distinct counterparty_id) as counterparties_involved,
        sum(usd) as amount
    from fails
    group by all
)
select
    * exclude (amount),
    rank() over (peers order by amount desc) as rank_within_cp_type,
    round((100 * amount / nullif(sum(amount) over peers, 0))::decimal(38, 10), 2)::double as pct_of_cp_type_fails
from reasons
window peers as (partition by counterparty_type)
