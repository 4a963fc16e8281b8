with pairs as (
  select id, fetched_at, p.seq, p.pair
  from (select id, fetched_at, case when json_valid(body) then body end as body from chart_responses),
       lateral (select unnest(range(json_array_length(body, '$.prices')::bigint)) as seq,
                       unnest(json_extract(body, '$.prices[*]')) as pair) p
), merged as (
  select id, epoch_ms((pair->0)::double::bigint) as ts, arg_max((pair->1)::double, (fetched_at, seq)) as price
  from pairs
  where json_type(pair->0) in ('UBIGINT', 'BIGINT', 'DOUBLE') and json_type(pair->1) in ('UBIGINT', 'BIGINT', 'DOUBLE')
  group by all
), hourly as (
  select c.pos, c.id, date_trunc('hour', ts) as hour, arg_max(price, ts) as price
  from merged join coins c using (id) where price > 0 group by all
), own as (
  select pos, id, count(*) as hours, max(abs(price - 1)) as from_one from hourly group by all
), gaps as (
  select a.pos, b.pos as other, b.id as other_id, max(abs(a.price - b.price) / b.price) as gap
  from hourly a join hourly b on a.hour = b.hour and b.pos < a.pos
  group by all having count(*) >= 2
), nearest as (
  select pos, other_id, gap from gaps qualify row_number() over (partition by pos order by gap, other) = 1
)
select own.pos, own.id, own.hours, own.from_one, n.other_id as nearest, n.gap,
       case when from_one <= 0.01 then 'stable' when n.gap <= 0.01 then 'follower' else 'own' end as kind
from own left join nearest n on own.pos = n.pos
