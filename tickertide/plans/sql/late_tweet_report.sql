-- Tweets reaching the topic more than 60 s after the producer's time.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), t as (
  select "partition", "offset", broker_time,
    case when json_type(j) = 'OBJECT' and json_type(j, '$.time') = 'VARCHAR'
          and regexp_full_match(json_extract_string(j, '$.time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         then try_cast(json_extract_string(j, '$.time') as timestamp) end as event_time
  from msgs
)
select "partition", "offset", event_time, broker_time,
       (epoch_us(broker_time::timestamp) - epoch_us(event_time)) / 1e6 as lateness_s
from t where event_time is not null and (epoch_us(broker_time::timestamp) - epoch_us(event_time)) / 1e6 > 60
