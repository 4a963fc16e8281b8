-- Per distinct candle response: candle count and fifteen-candle change.
with r as (select distinct pair, fetched_at, body from kline_responses),
p as (
  select pair, fetched_at,
    case when (case when json_valid(body) then json_type(body) end) = 'ARRAY' then json_transform(body, '[["VARCHAR"]]') end as k
  from r
), x as (
  select pair, fetched_at, len(k) as n,
    case when len(k) >= 16 and regexp_full_match(k[len(k)][5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then k[len(k)][5]::double end as last,
    case when len(k) >= 16 and regexp_full_match(k[len(k) - 15][5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then k[len(k) - 15][5]::double end as base
  from p where k is not null
), y as (select pair, fetched_at, n, 100 * (last - base) / nullif(base, 0) as change from x)
select pair, fetched_at, cast(n as integer) as candles, case when change = 0 then 0.01 else change end as change from y
