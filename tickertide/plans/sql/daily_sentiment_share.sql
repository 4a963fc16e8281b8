-- Daily positive share of mentions per coin.
with rows_ as (
  select row_number() over () as rid, text, prediction, try_cast(time as timestamp) as ts,
    regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') as readable
  from scored_tweets where text is not null
), cand as (
  select 'name' as kind, lower(name) as alias, name, pos from coins
  union all select 'tag', '#' || lower(symbol), name, pos from coins
  union all select 'tag', '#' || lower(name), name, pos from coins
), aliases as (
  select kind, alias, arg_max_null(name, pos) as coin from cand group by kind, alias
), tags as (
  select rid, lower(unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+'))) as tag from rows_
), m as (
  select distinct rid, coin from (
    select t.rid, a.coin from tags t join aliases a on a.kind = 'tag' and a.alias = t.tag
    union all
    select r.rid, a.coin from rows_ r join aliases a on a.kind = 'name' and contains(lower(r.text), a.alias))
)
select cast(r.ts as date) as day, m.coin, count(*) as mentions,
  count(*) filter (where r.prediction = 1.0) as positive,
  (count(*) filter (where r.prediction = 1.0)) / count(*) as positive_share
from m join rows_ r using (rid) where r.readable and r.ts is not null group by cast(r.ts as date), m.coin
