-- Coins whose lower-case name occurs in a message's lower-case text.
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select "partition", "offset", json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), aliases as (
  select lower(name) as alias, arg_max_null(name, pos) as coin from coins group by lower(name)
)
select distinct x."partition", x."offset", a.coin from texts x join aliases a on contains(lower(x.text), a.alias)
