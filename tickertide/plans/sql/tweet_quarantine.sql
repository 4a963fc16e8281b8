-- Tweet messages that cannot be scored, with the reason.
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), d as (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok from msgs
)
select "partition", "offset",
  case when not ok then 'bad_json' else 'no_text' end as reason, raw
from d where not ok or coalesce(json_type(j, '$.tweet_text'), 'NULL') <> 'VARCHAR'
