-- Messages per broker minute, scoreable and quarantined.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), d as (
  select date_trunc('minute', broker_time::timestamp) as minute,
    coalesce(json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR', false) as ok
  from msgs
)
select minute, count(*) as messages, count(*) filter (where ok) as scoreable,
       count(*) filter (where not ok) as quarantined
from d group by minute
