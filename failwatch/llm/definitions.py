"""Reference DuckDB SQL for some corpus queries. The tests compare the Spark results against it."""

URL_VERDICTS = r"""
with rules(verdict, host, path) as (
    values ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), addresses as (
    select page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, a.host, a.path, r.host || r.path as rule, coalesce(r.verdict, 'allow') as verdict
from addresses a
left join rules r on ends_with('.' || a.host, '.' || r.host) and starts_with(a.path, r.path)
qualify row_number() over (partition by page_id order by length(r.host || r.path) desc) = 1
"""

REPEATED_PASSAGE_REMOVAL = r"""
with words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place
    from (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from documents)
), windows as (
    select *, case when count(*) over ahead = 35 then string_agg(word, ' ') over ahead end as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), marked as (
    select *, count(passage) over (partition by passage) > 1 as starts_repeat from windows
), covered as (
    select *, bool_or(starts_repeat) over (partition by doc_id order by place rows 34 preceding) as removed
    from marked
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""
