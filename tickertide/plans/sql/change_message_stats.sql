-- Per ticker: count, range, mean and first/last broker time of valid flat changes.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time,
    case when json_valid(decode(value)) then decode(value) end as j from change_stream
), c as (
  select broker_time,
    case when json_type(j) = 'OBJECT' and json_type(j, '$.id') = 'VARCHAR' then json_extract_string(j, '$.id') end as id,
    case when json_type(j) <> 'OBJECT' then null
         when json_type(j, '$.change') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.change')::double
         when json_type(j, '$.change') = 'VARCHAR'
              and regexp_full_match(json_extract_string(j, '$.change'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         then try_cast(json_extract_string(j, '$.change') as double) end as change
  from msgs
)
select id, count(*) as messages, min(change) as min_change, max(change) as max_change, avg(change) as avg_change,
  min(broker_time) as first_seen, max(broker_time) as last_seen
from c where id is not null and change is not null and isfinite(change) group by id
