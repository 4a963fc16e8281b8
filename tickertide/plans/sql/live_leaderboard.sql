-- Top five coins per 60-second window sliding by 20 seconds over all scored rows.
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
), w as (
  select r.rid, m.coin, r.prediction,
    time_bucket(interval 20 second, r.ts) - interval 20 second * k as window_start
  from m join rows_ r using (rid), (select unnest([0, 1, 2]) as k)
  where r.readable and r.ts is not null
), c as (
  select window_start, window_start + interval 60 second as window_end, coin,
    count(*) filter (where prediction = 1.0) as positive, count(*) filter (where prediction is distinct from 1.0) as negative
  from w group by window_start, coin
), ranked as (
  select *, row_number() over (partition by window_start order by positive + negative desc, coin) as rank from c
)
select window_start, window_end, cast(rank as integer) as rank, coin, positive, negative from ranked where rank <= 5
