-- Market tiles packed into aligned arrays ordered by coin, with two-decimal labels.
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
), v as (select * from c where id is not null and change is not null and isfinite(change)),
l as (select id, arg_max_null(change, (broker_time, "partition", "offset")) as change from v group by id), tiles as (
  select id as coin, change, change * 100 as size, case when change > 0 then 'green' else 'red' end as color,
    (case when change < 0 and round(cast(cast(change as varchar) as decimal(38, 18)), 2) = 0 then '-' else '' end)
      || cast(round(cast(cast(change as varchar) as decimal(38, 18)), 2) as decimal(38, 2))::varchar || '%' as label
  from l where id <> ''
)
select coalesce(list(coin order by coin), []) as coins, coalesce(list(change order by coin), []) as changes,
  coalesce(list(size order by coin), []) as sizes, coalesce(list(color order by coin), []) as colors,
  coalesce(list(label order by coin), []) as labels from tiles
