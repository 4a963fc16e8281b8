-- Latest valid flat change per ticker by (broker time, partition, offset).
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from change_stream
), d as (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok from msgs
), c as (
  select "partition", "offset", broker_time,
    case when ok and json_type(j, '$.id') = 'VARCHAR' then json_extract_string(j, '$.id') end as id,
    case when ok and json_type(j, '$.change') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.change')::double
         when ok and json_type(j, '$.change') = 'VARCHAR'
              and regexp_full_match(json_extract_string(j, '$.change'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         then try_cast(json_extract_string(j, '$.change') as double) end as change
  from d
), v as (select * from c where id is not null and change is not null and isfinite(change))
select id, arg_max_null(change, (broker_time, "partition", "offset")) as change,
       arg_max_null("offset", (broker_time, "partition", "offset")) as "offset",
       arg_max_null("partition", (broker_time, "partition", "offset")) as "partition"
from v group by id
