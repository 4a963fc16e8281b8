-- Per hour, the five coins mentioned most above their hourly average of the 24 hours before.
with rows_ as (
  select row_number() over () as rid, text, prediction,
         date_trunc('hour', try_cast(time as timestamp)) as hour
  from scored_tweets
  where text is not null and regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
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
), hourly as (
  select r.hour, m.coin, count(*) as mentions
  from m join rows_ r using (rid) where r.hour is not null group by r.hour, m.coin
), counted as (
  select a.hour, a.coin, a.mentions, cast(coalesce(sum(b.mentions), 0) as bigint) as previous_day
  from hourly a left join hourly b on b.coin = a.coin and b.hour < a.hour and b.hour >= a.hour - interval 24 hour
  group by all
)
select hour, cast(row_number() over (partition by hour order by 24 * mentions - previous_day desc, coin) as int) as rank,
  coin, mentions, previous_day, mentions - previous_day / 24 as surplus
from counted where 24 * mentions > previous_day
qualify rank <= 5
