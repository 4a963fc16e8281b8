with charts as (
  select id, fetched_at, p.seq, p.pair
  from (select id, fetched_at, case when json_valid(body) then body end as body from chart_responses),
       lateral (select unnest(range(json_array_length(body, '$.prices')::bigint)) as seq,
                       unnest(json_extract(body, '$.prices[*]')) as pair) p
), samples as (
  select id, epoch_ms((pair->0)::double::bigint) as ts, arg_max((pair->1)::double, (fetched_at, seq)) as price
  from charts
  where json_type(pair->0) in ('UBIGINT', 'BIGINT', 'DOUBLE') and json_type(pair->1) in ('UBIGINT', 'BIGINT', 'DOUBLE')
  group by all
), candles as (
  select pair, fetched_at, k.seq, k.candle
  from (select pair, fetched_at, case when json_valid(body) then body end as body from kline_responses),
       lateral (select unnest(range(json_array_length(body)::bigint)) as seq, unnest(json_extract(body, '$[*]')) as candle) k
), closes as (
  select pair, epoch_ms((candle->>0)::bigint) + interval 1 minute as ended,
         arg_max_null(try_cast(candle->>4 as double), (fetched_at, seq)) as close
  from candles group by all having close > 0
), compared as (
  select c.pos, c.id, upper(c.symbol) || 'USDT' as pair, s.ts, s.price, k.close, k.ended
  from samples s join coins c using (id)
  asof left join closes k on k.pair = upper(c.symbol) || 'USDT' and k.ended <= s.ts
), checked as (
  select pos, id, pair, case when ended >= ts - interval 5 minute then abs(price - close) / close * 100 end as gap from compared
)
select pos, id, pair, count(*) as samples, count(gap) as compared, avg(gap) as mean_gap, max(gap) as max_gap
from checked group by all
