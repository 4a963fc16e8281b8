with pairs as (
  select id, fetched_at, p.seq, p.pair
  from (select id, fetched_at, case when json_valid(body) then body end as body from chart_responses),
       lateral (select unnest(range(json_array_length(body, '$.market_caps')::bigint)) as seq,
                       unnest(json_extract(body, '$.market_caps[*]')) as pair) p
), usable as (
  select id, fetched_at, seq, epoch_ms((pair->0)::double::bigint) as ts, (pair->1)::double as value
  from pairs
  where json_type(pair->0) in ('UBIGINT', 'BIGINT', 'DOUBLE') and json_type(pair->1) in ('UBIGINT', 'BIGINT', 'DOUBLE')
), latest as (
  select id, ts, arg_max(value, (fetched_at, seq)) as value
  from usable where value > 0 and isfinite(value) group by id, ts
), hours as (select distinct date_trunc('hour', ts) as hour from latest),
held as (
  select hour, id, arg_max(value, ts) as market_cap
  from hours join latest on ts < hour + interval 1 hour
  group by hour, id
)
select hour, id, market_cap, market_cap / sum(market_cap) over (partition by hour) as share,
       row_number() over (partition by hour order by market_cap desc, id)::int as rank
from held
