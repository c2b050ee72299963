-- What each month's quartiles of the risk score did in the month after.
-- uses: fails monthly_counterparty_review
with outcomes as (
    select
        month_start, counterparty_id, count() as records, count() filter (slo_breach = 1) as breaches, sum(usd) as usd
    from fails
    group by all
),
members as (
    select *, ntile(4) over (partition by month_start order by composite_risk_score desc, counterparty_id) as quartile
    from monthly_counterparty_review join outcomes using (month_start, counterparty_id)
),
months as (select month_start as next_month, sum(breaches) as all_breaches from members group by all)
select
    this.month_start, this.quartile as score_quartile, count() as counterparties,
    count(later.quartile) as still_failing,
    count() filter (later.quartile = this.quartile) as same_quartile,
    coalesce(sum(later.records), 0)::bigint as next_records,
    coalesce(sum(later.breaches), 0)::bigint as next_breaches,
    coalesce(sum(later.usd), 0)::double as next_fail_value,
    100 * next_breaches / nullif(next_records, 0) as next_breach_rate_pct,
    100 * next_breaches / nullif(max(all_breaches), 0) as breach_capture_pct
from members as this
join months on next_month = this.month_start + interval 1 month
left join members as later on later.counterparty_id = this.counterparty_id and later.month_start = next_month
group by this.month_start, this.quartile
