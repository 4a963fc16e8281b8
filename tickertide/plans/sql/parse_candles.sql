-- One typed row per candle of every distinct candle response.
with r as (select distinct pair, fetched_at, body from kline_responses),
p as (
  select pair, fetched_at,
    case when (case when json_valid(body) then json_type(body) end) = 'ARRAY' then json_transform(body, '[["VARCHAR"]]') end as k
  from r
), e as (select pair, fetched_at, unnest(range(len(k))) as seq, k from p where k is not null),
c as (
  select pair, fetched_at, seq, epoch_ms(try_cast(k[seq + 1][1] as bigint)) as open_time,
    k[seq + 1][2] as o, k[seq + 1][3] as h, k[seq + 1][4] as l, k[seq + 1][5] as c
  from e
)
select pair, fetched_at, cast(seq as integer) as seq, open_time,
  strftime(open_time, '%Y-%m-%d %H:%M:%S') as open_time_text,
  case when regexp_full_match(o, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then o::double end as open,
  case when regexp_full_match(h, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then h::double end as high,
  case when regexp_full_match(l, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then l::double end as low,
  case when regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then c::double end as close
from c
