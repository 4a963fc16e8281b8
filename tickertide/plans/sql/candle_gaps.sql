-- Missing minutes between consecutive candles of each pair.
with r as (select distinct pair, fetched_at, body from kline_responses),
p as (
  select pair, fetched_at,
    case when (case when json_valid(body) then json_type(body) end) = 'ARRAY' then json_transform(body, '[["VARCHAR"]]') end as k
  from r
), e as (select pair, fetched_at, unnest(k) as c from p where k is not null),
t as (
  select pair, fetched_at, epoch_ms(try_cast(c[1] as bigint)) as open_time,
    case when regexp_full_match(c[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then c[2]::double end as open,
    case when regexp_full_match(c[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then c[3]::double end as high,
    case when regexp_full_match(c[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then c[4]::double end as low,
    case when regexp_full_match(c[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then c[5]::double end as close
  from e
), cd as (
  select pair, open_time, arg_max_null(open, fetched_at) as open, arg_max_null(high, fetched_at) as high,
    arg_max_null(low, fetched_at) as low, arg_max_null(close, fetched_at) as close
  from t where open_time is not null group by pair, open_time
)
, n as (select pair, open_time, lead(open_time) over (partition by pair order by open_time) as nxt from cd)
select pair, open_time + interval 60 second as gap_start, nxt as gap_end,
  cast(floor((epoch_us(nxt) - epoch_us(open_time)) / 60e6 - 1) as bigint) as missing
from n where epoch_us(nxt) - epoch_us(open_time) > 60000000
