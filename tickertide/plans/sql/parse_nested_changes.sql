-- Change messages as nested per-coin changes.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from change_stream
), d as (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok from msgs
), c as (
  select "partition", "offset", broker_time,
    case when ok and json_type(j, '$.id') = 'VARCHAR' then json_extract_string(j, '$.id') end as id,
    coalesce(ok and json_type(j, '$.change') = 'OBJECT', false) as change_present, j
  from d
)
select "partition", "offset", broker_time, id, change_present,
  case when change_present and json_type(j, '$.change.token') = 'VARCHAR' then json_extract_string(j, '$.change.token') end as token,
  case when change_present and json_type(j, '$.change.change_percent_five_min') in ('DOUBLE', 'UBIGINT', 'BIGINT')
        and isfinite(json_extract(j, '$.change.change_percent_five_min')::double)
       then json_extract(j, '$.change.change_percent_five_min')::double end as change_percent_five_min,
  case when change_present and json_type(j, '$.change.change_percent_fifteen_min') in ('DOUBLE', 'UBIGINT', 'BIGINT')
        and isfinite(json_extract(j, '$.change.change_percent_fifteen_min')::double)
       then json_extract(j, '$.change.change_percent_fifteen_min')::double end as change_percent_fifteen_min,
  case when change_present and json_type(j, '$.change.change_percent_one_hour') in ('DOUBLE', 'UBIGINT', 'BIGINT')
        and isfinite(json_extract(j, '$.change.change_percent_one_hour')::double)
       then json_extract(j, '$.change.change_percent_one_hour')::double end as change_percent_one_hour
from c
