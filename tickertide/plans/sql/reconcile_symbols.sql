-- Coin symbols matched to base assets with the 1M and 1000 prefixes.
with l as (select arg_max_null(body, fetched_at) as body from exchange_listings),
s as (select unnest(range(cast(json_array_length(body, '$.symbols') as bigint))) as i, body from l),
a as (select distinct json_extract_string(body, '$.symbols[' || i || '].baseAsset') as base_asset from s),
k as (
  select id, symbol, upper(symbol) as key, 'plain' as kind from coins
  union all select id, symbol, '1M' || upper(symbol), '1M' from coins
  union all select id, symbol, '1000' || upper(symbol), '1000' from coins
)
select k.id, k.symbol, a.base_asset, k.kind from k join a on a.base_asset = k.key
