-- Whitespace-separated words equal to a coin ticker or name, ignoring case.
with msgs as (
  select distinct "partition", "offset", "timestamp" as broker_time, decode(value) as raw,
    case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select "partition", "offset", broker_time, json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), terms as (
  select distinct unnest(list_filter(string_split_regex(text, '[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'), lambda t: t <> '')) as term from texts
), keys as (
  select id, upper(symbol) as key from coins union select id, upper(name) from coins
)
select distinct terms.term, keys.id from terms join keys on upper(terms.term) = keys.key
