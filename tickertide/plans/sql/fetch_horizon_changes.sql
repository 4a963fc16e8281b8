-- Per distinct chart response: numeric sample count and three horizon changes by position.
with r as (select distinct id, fetched_at, body from chart_responses),
p as (
  select id, fetched_at,
    case when (case when json_valid(body) then json_type(body, '$.prices') end) = 'ARRAY'
         then json_transform(json_extract(body, '$.prices'), '[["VARCHAR"]]') end as k
  from r
), q as (
  select id, fetched_at,
    list_transform(list_filter(k, lambda x: regexp_full_match(x[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')), lambda x: x[2]::double) as pr
  from p where k is not null
)
select id, fetched_at, cast(len(pr) as integer) as samples,
  case when len(pr) >= 2 then ((pr[len(pr)] - pr[len(pr) - 1]) / nullif(pr[len(pr) - 1], 0)) * 100 end as change_percent_five_min,
  case when len(pr) >= 4 then ((pr[len(pr)] - pr[len(pr) - 3]) / nullif(pr[len(pr) - 3], 0)) * 100 end as change_percent_fifteen_min,
  case when len(pr) >= 1 then ((pr[len(pr)] - pr[1]) / nullif(pr[1], 0)) * 100 end as change_percent_one_hour
from q
