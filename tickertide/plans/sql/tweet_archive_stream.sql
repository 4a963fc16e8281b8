-- Every distinct tweet message as archived.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), d as (select *, coalesce(json_type(j) = 'OBJECT', false) as ok from msgs)
select "partition", "offset",
  case when ok and json_type(j, '$.tweet_id') = 'VARCHAR' then json_extract_string(j, '$.tweet_id')
       when ok and json_type(j, '$.tweet_id') in ('UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.tweet_id')::varchar end as tweet_id,
  case when ok and json_type(j, '$.time') = 'VARCHAR' then json_extract_string(j, '$.time') end as time,
  case when ok and json_type(j, '$.tweet_text') = 'VARCHAR' then json_extract_string(j, '$.tweet_text') end as tweet_text
from d
