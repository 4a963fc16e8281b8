-- Merged price series over the hour ending at the newest chart fetch.
with r as (select distinct id, fetched_at, body from chart_responses),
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
), bound as (select max(fetched_at)::timestamp as t from chart_responses)
select id, ts, price from merged, bound where ts between bound.t - interval 1 hour and bound.t
