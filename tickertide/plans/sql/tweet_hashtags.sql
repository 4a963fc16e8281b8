-- Hashtags of each tweet message with text, in order, case kept.
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), obj as (
  select *, json_type(j) = 'OBJECT' as ok from msgs
)
select "partition", "offset", regexp_extract_all(json_extract_string(j, '$.tweet_text'), '#[\p{L}\p{N}_]+') as tags
from obj where ok and json_type(j, '$.tweet_text') = 'VARCHAR'
