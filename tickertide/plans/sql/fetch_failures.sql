-- Landed responses that cannot feed a change computation.
with kr as (select distinct pair, fetched_at, body from kline_responses),
k as (
  select 'kline' as source, pair as subject,
    case when (case when json_valid(body) then json_type(body) end) = 'ARRAY'
         then len(json_transform(body, '[["VARCHAR"]]')) < 16 else true end as failed
  from kr
), cr as (select distinct id, fetched_at, body from chart_responses),
c as (
  select 'chart' as source, id as subject,
    case when (case when json_valid(body) then json_type(body, '$.prices') end) = 'ARRAY'
      then len(list_filter(json_transform(json_extract(body, '$.prices'), '[["VARCHAR"]]'),
                         lambda x: regexp_full_match(x[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) < 4 else true end as failed
  from cr
)
select source, subject, count(*) as responses, count(*) filter (where failed) as failed
from (select * from k union all select * from c) group by source, subject
