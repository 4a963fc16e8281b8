-- The twenty hashtags (lower case) used in most distinct messages.
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select "partition", "offset", json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), tags as (
  select distinct "partition", "offset", lower(unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+'))) as tag from texts
), c as (select tag, count(*) as messages from tags group by tag)
select cast(row_number() over (order by messages desc, tag) as integer) as rank, tag, messages
from c order by messages desc, tag limit 20
