-- Who stayed, entered and cleared in each period, among whichever clean fails have been named "book".
with periods (period, span) as (
    values ('week', interval 7 day), ('month', interval 1 month), ('quarter', interval 3 month),
        ('year', interval 1 year)
),
members as (
    select distinct
        period, date_trunc(period, settlement_date)::date as period_start, (period_start + span)::date as next_start,
        subject, id
    from periods, (
        select settlement_date, 'ticker' as subject, ticker as id from book
        union all
        select settlement_date, 'counterparty_id', counterparty_id from book
    )
    where settlement_date is not null and id is not null
)
select
    period, period_start, subject,
    count(fails_now) as failing,
    count(fails_now) filter (failed_before) as persisting,
    count(fails_now) filter (failed_before is null) as entering,
    count(failed_before) filter (fails_now is null) as cleared
from (select period, period_start, subject, id, true as fails_now from members)
full join (select period, next_start as period_start, subject, id, true as failed_before from members)
    using (period, period_start, subject, id)
group by all
having failing > 0
