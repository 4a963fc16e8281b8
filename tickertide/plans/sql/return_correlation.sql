-- Pearson correlation of one-minute log returns for every two pairs over the minutes they share.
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
, rt as (
  select a.pair, a.open_time, ln(a.close / b.close) as ret
  from cd a join cd b on a.pair = b.pair and b.open_time = a.open_time - interval 60 second
  where a.close > 0 and b.close > 0
)
select a.pair as pair_a, b.pair as pair_b, count(*) as minutes,
  case when min(a.ret) < max(a.ret) and min(b.ret) < max(b.ret) then corr(a.ret, b.ret) end as correlation
from rt a join rt b on a.open_time = b.open_time and a.pair < b.pair
group by a.pair, b.pair having count(*) >= 2
