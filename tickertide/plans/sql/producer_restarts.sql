-- Producer runs per partition: a run starts where the numeric tweet id drops.
with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), ids as (
  select "partition", "offset",
    case when json_type(j) = 'OBJECT' and json_type(j, '$.tweet_id') = 'VARCHAR' then json_extract_string(j, '$.tweet_id')
         when json_type(j) = 'OBJECT' and json_type(j, '$.tweet_id') in ('UBIGINT', 'BIGINT') then json_extract(j, '$.tweet_id')::varchar end as tweet_id
  from msgs
), n as (
  select "partition", "offset", cast(tweet_id as bigint) as tid from ids where regexp_full_match(tweet_id, '[0-9]+')
), f as (
  select *, case when lag(tid) over (partition by "partition" order by "offset") is null
                   or tid < lag(tid) over (partition by "partition" order by "offset") then 1 else 0 end as start
  from n
), r as (
  select *, sum(start) over (partition by "partition" order by "offset" rows between unbounded preceding and current row) as run from f
)
select "partition", cast(run as integer) as run, min("offset") as first_offset, max("offset") as last_offset,
  count(*) as messages, max(tid) as max_tweet_id
from r group by "partition", run
