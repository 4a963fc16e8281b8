-- The ten archived tweets with the highest numeric ids.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), d as (
  select "partition", "offset",
    case when json_type(j) = 'OBJECT' and json_type(j, '$.tweet_id') = 'VARCHAR' then json_extract_string(j, '$.tweet_id')
         when json_type(j) = 'OBJECT' and json_type(j, '$.tweet_id') in ('UBIGINT', 'BIGINT', 'HUGEINT') then json_extract(j, '$.tweet_id')::varchar end as tweet_id,
    case when json_type(j) = 'OBJECT' and json_type(j, '$.time') = 'VARCHAR' then json_extract_string(j, '$.time') end as time,
    case when json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR' then json_extract_string(j, '$.tweet_text') end as tweet_text
  from msgs
), n as (
  select *, case when regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') then try_cast(time as timestamp) end as ts
  from d where regexp_full_match(tweet_id, '[0-9]+')
), o as (
  select * from n order by cast(tweet_id as decimal(38, 0)) desc, ts desc nulls last, "partition" desc, "offset" desc limit 10
)
select cast(row_number() over (order by cast(tweet_id as decimal(38, 0)) desc, ts desc nulls last, "partition" desc, "offset" desc) as integer) as rank,
  "partition", "offset", tweet_id, time, tweet_text from o
