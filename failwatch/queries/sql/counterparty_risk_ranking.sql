-- Counterparty risk, from rounded value (v), breach rate (b) and fail rate (r).
-- uses: fails
with parties as (
    select
        counterparty_id, counterparty_type, counterparty_size,
        count() as total_fail_events,
        count(distinct ticker) as tickers_affected,
        count(distinct settlement_date) as active_fail_days,
        sum(quantity_failed)::bigint as total_shares_failed,
        round((sum(usd) / 1e6)::decimal(38, 10), 2)::double as v,
        round(avg(rate)::decimal(38, 10), 4)::double as r,
        round(avg(settlement_lag_days)::decimal(38, 10), 2)::double as avg_settlement_lag,
        sum(slo_breach)::bigint as slo_breaches,
        round((100 * sum(slo_breach) / count())::decimal(38, 10), 2)::double as b,
        max(days_failed_consecutive) as max_consecutive_fails,
        count() filter (usd >= 1e7) as critical_fail_events
    from fails
    group by all
),
placed as (
    select
        *,
        rank() over (order by v desc) as rank_by_value,
        rank() over (order by b desc) as rank_by_slo_breach,
        rank() over (order by r desc) as rank_by_fail_rate,
        ntile(4) over (order by v desc, counterparty_id, counterparty_type, counterparty_size) as risk_quartile,
        percent_rank() over (order by v) as pv,
        percent_rank() over (order by b) as pb,
        percent_rank() over (order by r) as pr
    from parties
)
select
    * exclude (pv, pb, pr) rename (v as fail_value_millions, r as avg_fail_rate_pct, b as slo_breach_rate_pct),
    round((100 * pv)::decimal(38, 10), 1)::double as risk_percentile,
    round((0.4 * pv + 0.4 * pb + 0.2 * pr)::decimal(38, 10), 4)::double as composite_risk_score
from placed
