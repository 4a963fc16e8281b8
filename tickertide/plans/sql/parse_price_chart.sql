-- One row per price sample of every distinct chart response.
with r as (select distinct id, fetched_at, body from chart_responses),
p as (
  select id, fetched_at,
    case when (case when json_valid(body) then json_type(body, '$.prices') end) = 'ARRAY'
         then json_transform(json_extract(body, '$.prices'), '[["VARCHAR"]]') end as k
  from r
), e as (select id, fetched_at, unnest(range(len(k))) as seq, k from p where k is not null)
select id, fetched_at, cast(seq as integer) as seq,
  epoch_ms(try_cast(try_cast(k[seq + 1][1] as double) as bigint)) as ts,
  case when regexp_full_match(k[seq + 1][2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then k[seq + 1][2]::double end as price
from e
