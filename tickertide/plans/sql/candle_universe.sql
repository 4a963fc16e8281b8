-- First fifty listed USDT assets, then without stablecoins.
with l as (select arg_max_null(body, fetched_at) as body from exchange_listings),
s as (select unnest(range(cast(json_array_length(body, '$.symbols') as bigint))) as i, body from l),
la as (
  select cast(i as integer) as pos, json_extract_string(body, '$.symbols[' || i || '].baseAsset') as base_asset from s
  where json_extract_string(body, '$.symbols[' || i || '].quoteAsset') = 'USDT'
    and json_extract(body, '$.symbols[' || i || '].isSpotTradingAllowed') = 'true'
    and json_extract(body, '$.symbols[' || i || '].isMarginTradingAllowed') = 'true'
)
select * from (select * from la order by pos limit 50) where base_asset <> 'DAI' and not contains(base_asset, 'USD')
