-- Typed tweets: one row per distinct message.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), d as (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok from msgs
)
select "partition", "offset", broker_time,
  case when ok and json_type(j, '$.tweet_id') = 'VARCHAR' then json_extract_string(j, '$.tweet_id')
       when ok and json_type(j, '$.tweet_id') in ('UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.tweet_id')::varchar end as tweet_id,
  case when ok and json_type(j, '$.time') = 'VARCHAR' then json_extract_string(j, '$.time') end as time,
  case when ok and json_type(j, '$.time') = 'VARCHAR'
        and regexp_full_match(json_extract_string(j, '$.time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       then try_cast(json_extract_string(j, '$.time') as timestamp) end as event_time,
  case when ok and json_type(j, '$.tweet_text') = 'VARCHAR' then json_extract_string(j, '$.tweet_text') end as text
from d
