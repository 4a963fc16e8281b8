-- Valid nested changes with null horizons replaced by zero.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from change_stream
), c as (
  select "partition", "offset",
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
)
select "partition", "offset", id, token, coalesce(f5, 0.0) as change_percent_five_min,
  coalesce(f15, 0.0) as change_percent_fifteen_min, coalesce(f60, 0.0) as change_percent_one_hour
from c where id is not null and present
