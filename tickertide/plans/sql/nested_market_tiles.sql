-- Tiles from the latest nested change per coin, five-minute horizon.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time,
    case when json_valid(decode(value)) then decode(value) end as j from change_stream
), c as (
  select "partition", "offset", broker_time,
    case when json_type(j) = 'OBJECT' and json_type(j, '$.id') = 'VARCHAR' then json_extract_string(j, '$.id') end as id,
    case when json_type(j, '$.change.token') = 'VARCHAR' then json_extract_string(j, '$.change.token') end as token,
    case when json_type(j, '$.change.change_percent_five_min') in ('DOUBLE', 'UBIGINT', 'BIGINT')
          and isfinite(json_extract(j, '$.change.change_percent_five_min')::double)
         then json_extract(j, '$.change.change_percent_five_min')::double end as f5,
    case when json_type(j, '$.change.change_percent_fifteen_min') in ('DOUBLE', 'UBIGINT', 'BIGINT')
          and isfinite(json_extract(j, '$.change.change_percent_fifteen_min')::double)
         then json_extract(j, '$.change.change_percent_fifteen_min')::double end as f15,
    case when json_type(j, '$.change.change_percent_one_hour') in ('DOUBLE', 'UBIGINT', 'BIGINT')
          and isfinite(json_extract(j, '$.change.change_percent_one_hour')::double)
         then json_extract(j, '$.change.change_percent_one_hour')::double end as f60,
    coalesce(json_type(j) = 'OBJECT' and json_type(j, '$.change') = 'OBJECT', false) as present
  from msgs
), latest as (
  select id, arg_max_null(token, (broker_time, "partition", "offset")) as token,
    arg_max_null(f5, (broker_time, "partition", "offset")) as change_percent_five_min,
    arg_max_null(f15, (broker_time, "partition", "offset")) as change_percent_fifteen_min,
    arg_max_null(f60, (broker_time, "partition", "offset")) as change_percent_one_hour
  from c where id is not null and present group by id
)
select id as coin, change_percent_five_min as change, change_percent_five_min * 100 as size,
  case when change_percent_five_min > 0 then 'green' else 'red' end as color
from latest where id <> '' and change_percent_five_min is not null
