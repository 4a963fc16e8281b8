-- Per universe ticker: change of its newest parseable candle response.
with l as (select arg_max_null(body, fetched_at) as body from exchange_listings),
s as (select unnest(range(cast(json_array_length(body, '$.symbols') as bigint))) as i, body from l),
la as (
  select i as pos, json_extract_string(body, '$.symbols[' || i || '].baseAsset') as base_asset from s
  where json_extract_string(body, '$.symbols[' || i || '].quoteAsset') = 'USDT'
    and json_extract(body, '$.symbols[' || i || '].isSpotTradingAllowed') = 'true'
    and json_extract(body, '$.symbols[' || i || '].isMarginTradingAllowed') = 'true'
), u as (
  select * from (select * from la order by pos limit 50) where base_asset <> 'DAI' and not contains(base_asset, 'USD')
), p as (
  select pair, fetched_at,
    case when (case when json_valid(body) then json_type(body) end) = 'ARRAY' then json_transform(body, '[["VARCHAR"]]') end as k
  from kline_responses
), n as (
  select u.base_asset as id, arg_max_null(p.k, p.fetched_at) as k
  from p join u on p.pair = u.base_asset || 'USDT' where p.k is not null group by u.base_asset
), x as (
  select id,
    case when len(k) >= 16 and regexp_full_match(k[len(k)][5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then k[len(k)][5]::double end as last,
    case when len(k) >= 16 and regexp_full_match(k[len(k) - 15][5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then k[len(k) - 15][5]::double end as base
  from n
), y as (select id, 100 * (last - base) / nullif(base, 0) as change from x)
select id, case when change = 0 then 0.01 else change end as change from y
