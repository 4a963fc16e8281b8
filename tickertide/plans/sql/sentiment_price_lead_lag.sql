-- Per coin: pairs of (hourly positive share, next hour's price change) and their correlation.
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
), r as (select distinct id, fetched_at, body from chart_responses),
p as (
  select id, fetched_at,
    case when (case when json_valid(body) then json_type(body, '$.prices') end) = 'ARRAY'
         then json_transform(json_extract(body, '$.prices'), '[["VARCHAR"]]') end as k
  from r
), e as (select id, fetched_at, unnest(k) as s from p where k is not null),
smp as (
  select id, fetched_at, epoch_ms(try_cast(try_cast(s[1] as double) as bigint)) as ts,
    case when regexp_full_match(s[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then s[2]::double end as price
  from e
), merged as (
  select id, ts, arg_max_null(price, fetched_at) as price from smp
  where price is not null and ts is not null group by id, ts
), hm as (
  select date_trunc('hour', r.ts) as hour, m.coin, count(*) as mentions,
    count(*) filter (where r.prediction = 1.0) as positive
  from m join rows_ r using (rid) where r.readable and r.ts is not null group by 1, 2
), ids as (select name as coin, arg_max_null(id, pos) as id from coins group by name),
hp as (
  select id, date_trunc('hour', ts) as hour, count(*) as samples,
    arg_min_null(price, ts) as first, arg_max_null(price, ts) as last from merged group by 1, 2
)
, share as (
  select ids.id, hm.hour + interval 1 hour as hour, hm.positive / hm.mentions as positive_share
  from hm join ids using (coin)
), pairs as (
  select share.id, share.positive_share,
    ((hp.last - hp.first) / nullif(hp.first, 0)) * 100 as price_change
  from share join hp on hp.id = share.id and hp.hour = share.hour
  where ((hp.last - hp.first) / nullif(hp.first, 0)) * 100 is not null
)
select id, count(*) as pairs, case when count(*) >= 2 then covar_samp(positive_share, price_change)
  / nullif(stddev_samp(positive_share) * stddev_samp(price_change), 0) end as correlation
from pairs group by id
