-- Change messages valid as flat or nested changes, with a non-null id.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from change_stream
), c as (
  select "partition", "offset",
    case when json_type(j) = 'OBJECT' and json_type(j, '$.id') = 'VARCHAR' then json_extract_string(j, '$.id') end as id,
    case when json_type(j) <> 'OBJECT' then null
         when json_type(j, '$.change') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.change')::double
         when json_type(j, '$.change') = 'VARCHAR'
              and regexp_full_match(json_extract_string(j, '$.change'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         then try_cast(json_extract_string(j, '$.change') as double) end as flat,
    coalesce(json_type(j) = 'OBJECT' and json_type(j, '$.change') = 'OBJECT', false) as nested
  from msgs
)
select "partition", "offset", case when flat is not null and isfinite(flat) then 'flat' else 'nested' end as shape, id
from c where id is not null and ((flat is not null and isfinite(flat)) or nested)
