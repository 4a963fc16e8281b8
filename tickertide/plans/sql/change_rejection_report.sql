-- Distinct change messages per outcome: flat, nested, or the reason they are unusable.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from change_stream
), c as (
  select
    case when coalesce(json_type(j), '') <> 'OBJECT' then 'bad_json'
         when coalesce(json_type(j, '$.id'), '') <> 'VARCHAR' then 'no_id'
         when json_type(j, '$.change') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              and isfinite(json_extract(j, '$.change')::double) then 'flat'
         when json_type(j, '$.change') = 'VARCHAR'
              and regexp_full_match(json_extract_string(j, '$.change'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              and isfinite(try_cast(json_extract_string(j, '$.change') as double)) then 'flat'
         when json_type(j, '$.change') = 'OBJECT' then 'nested'
         when coalesce(json_type(j, '$.change'), 'NULL') = 'NULL' then 'no_change'
         else 'not_numeric' end as reason
  from msgs
)
select reason, count(*) as messages from c group by reason
