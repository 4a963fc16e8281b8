-- The five most mentioned coins in the scored-tweet store.
with rows_ as (
  select row_number() over () as rid, text, prediction from scored_tweets where text is not null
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
), c as (
  select m.coin, count(*) filter (where r.prediction = 1.0) as positive,
         count(*) filter (where r.prediction is distinct from 1.0) as negative
  from m join rows_ r using (rid) group by m.coin
)
select cast(row_number() over (order by positive + negative desc, coin) as integer) as rank,
       coin, positive, negative, positive + negative as total
from c order by positive + negative desc, coin limit 5
