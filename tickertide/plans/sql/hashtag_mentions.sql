-- Coins mentioned per message through a hashtag equal to a tag alias.
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select "partition", "offset", json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), cand as (
  select '#' || lower(symbol) as alias, name, pos from coins
  union all select '#' || lower(name), name, pos from coins
), aliases as (
  select alias, arg_max_null(name, pos) as coin from cand group by alias
), tags as (
  select "partition", "offset", lower(unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+'))) as tag from texts
)
select distinct t."partition", t."offset", a.coin from tags t join aliases a on a.alias = t.tag
