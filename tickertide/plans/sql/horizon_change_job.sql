-- Per watchlist coin: three changes of its newest chart response with a prices array.
with w as (
  select id from (select * from coins order by pos limit 13) where id not in ('usdv-dollar', 'tusdx', 'staked-aurum')
), p as (
  select id, fetched_at,
    case when (case when json_valid(body) then json_type(body, '$.prices') end) = 'ARRAY'
         then json_transform(json_extract(body, '$.prices'), '[["VARCHAR"]]') end as k
  from chart_responses
), n as (
  select p.id, arg_max_null(p.k, p.fetched_at) as k from p join w using (id) where p.k is not null group by p.id
), q as (
  select id, list_transform(list_filter(k, lambda x: regexp_full_match(x[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')), lambda x: x[2]::double) as pr
  from n
)
select id, id as token,
  case when len(pr) >= 2 then ((pr[len(pr)] - pr[len(pr) - 1]) / nullif(pr[len(pr) - 1], 0)) * 100 end as change_percent_five_min,
  case when len(pr) >= 4 then ((pr[len(pr)] - pr[len(pr) - 3]) / nullif(pr[len(pr) - 3], 0)) * 100 end as change_percent_fifteen_min,
  case when len(pr) >= 1 then ((pr[len(pr)] - pr[1]) / nullif(pr[1], 0)) * 100 end as change_percent_one_hour
from q
