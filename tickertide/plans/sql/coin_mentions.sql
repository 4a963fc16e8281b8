-- Coins mentioned per message by a tag alias or a name alias (substring of the lower-case text).
with msgs as (
  select distinct "partition", "offset", decode(value) as raw, case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select "partition", "offset", json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), cand as (
  select 'name' as kind, lower(name) as alias, name, pos from coins
  union all select 'tag', '#' || lower(symbol), name, pos from coins
  union all select 'tag', '#' || lower(name), name, pos from coins
), aliases as (
  select kind, alias, arg_max_null(name, pos) as coin from cand group by kind, alias
), tags as (
  select "partition", "offset", lower(unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+'))) as tag from texts
)
select distinct "partition", "offset", coin from (
  select t."partition", t."offset", a.coin from tags t join aliases a on a.kind = 'tag' and a.alias = t.tag
  union all
  select x."partition", x."offset", a.coin from texts x join aliases a on a.kind = 'name' and contains(lower(x.text), a.alias)
)
