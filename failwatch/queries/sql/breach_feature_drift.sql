-- The population stability index of each feature and quarter, against all earlier quarters.
-- uses: breach_features
with long as (
    from (
        select
            date_trunc('quarter', settlement_date)::date as quarter_start,
            columns(* exclude (settlement_date, ticker, counterparty_id, quantity_failed, slo_breach))::double
        from breach_features
        where settlement_date is not null
    ) unpivot include nulls (value for feature in (columns(* exclude (quarter_start))))
),
placed as (
    select
        feature, value,
        count() over (partition by feature order by value) as at_or_below, count() over (partition by feature) as known
    from long
    where value is not null
        and feature in ('fail_rate_pct', 'log_fail_value', 'log_quantity', 'days_failed_consecutive', 'price_usd')
),
deciles as (
    select feature, list(cut) as cuts
    from (
        select feature, k, min(value) as cut
        from placed, range(1, 10) as tenths(k)
        where at_or_below * 10 >= k * known
        group by all
    )
    group by all
),
cells as (
    select
        feature, quarter_start, count() as records,
        if(cuts is null or value is null, value, len([cut for cut in cuts if cut < value])) as bin
    from long left join deciles using (feature)
    group by all
),
sides as (
    select
        feature, bin, this.quarter_start,
        coalesce(sum(records) filter (cells.quarter_start = this.quarter_start), 0) as in_quarter,
        coalesce(sum(records) filter (cells.quarter_start < this.quarter_start), 0) as before_it
    from cells, (select distinct quarter_start from cells) as this
    group by all
),
shares as (
    select
        feature, quarter_start, count() over side as bins,
        (sum(in_quarter) over side)::bigint as current_rows, (sum(before_it) over side)::bigint as baseline_rows,
        (in_quarter + 0.5) / (current_rows + bins / 2) as c, (before_it + 0.5) / (baseline_rows + bins / 2) as b
    from sides
    window side as (partition by feature, quarter_start)
)
select feature, quarter_start, bins, current_rows, baseline_rows, sum((c - b) * ln(c / b)) as psi
from shares
where baseline_rows > 0
group by all
