-- The highest revision of each notice, with its exact value.
select *, quantity_failed::decimal(19, 0) * price_usd::decimal(18, 2) as usd
from (select distinct on (notice_id) * from fail_notices order by notice_id, revision desc)
