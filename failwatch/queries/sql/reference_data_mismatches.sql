-- Ids that the reference data lacks or describes differently.
-- uses: fails
with compared as (
    select
        'security' as dimension, f.ticker as reference_id, r.ticker is null as is_unknown, settlement_date,
        [f.sector, f.market_cap_tier] is distinct from [r.sector, r.market_cap_tier] as differs
    from fails as f left join securities as r on f.ticker = r.ticker
    union all
    select
        'counterparty', f.counterparty_id, r.counterparty_id is null, settlement_date,
        [f.counterparty_type, f.counterparty_size] is distinct from [r.counterparty_type, r.counterparty_size]
    from fails as f left join counterparties as r on f.counterparty_id = r.counterparty_id
)
select
    dimension, reference_id, if(is_unknown, 'unknown', 'differs') as problem,
    count() as records, min(settlement_date) as first_date, max(settlement_date) as last_date
from compared
where reference_id is not null and (is_unknown or differs)
group by all
