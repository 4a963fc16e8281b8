with msgs as (
  select distinct "partition", "offset", case when json_valid(decode(value)) then decode(value) end as j from tweet_stream
), texts as (
  select row_number() over () as message, json_extract_string(j, '$.tweet_text') as text
  from msgs where json_type(j) = 'OBJECT' and json_type(j, '$.tweet_text') = 'VARCHAR'
), terms as (
  select distinct message, unnest(string_split_regex(lower(text), '[ \t\n\r\v\f]')) as term from texts
), cand as (
  select 'name' as kind, lower(name) as alias, name, pos from coins
  union all select 'tag', '#' || lower(symbol), name, pos from coins
  union all select 'tag', '#' || lower(name), name, pos from coins
), aliases as (
  select kind, alias, arg_max_null(name, pos) as coin from cand group by kind, alias
), about as (
  select message, coin from (select message, unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+')) as tag from texts)
  join aliases on kind = 'tag' and alias = lower(tag)
  union select message, coin from texts join aliases on kind = 'name' and contains(lower(text), alias)
), counts as (
  select coin, term, count(*) as k from about join terms using (message) where term <> '' group by all
), sized as (
  select coin, term, k::double as k, n::double as n, d::double as d, (select count(*) from texts)::double as total
  from counts join (select coin, count(*) as n from about group by all) using (coin)
  join (select term, count(*) as d from terms group by all) using (term)
), typical as (
  select * from sized s where k * total > n * d
  and not exists (from coins c where c.name = s.coin and list_contains(string_split_regex(lower(c.name), '[ \t\n\r\v\f]'), s.term))
  and not exists (from aliases a where a.coin = s.coin and a.kind = 'name' and contains(s.term, a.alias))
  and not exists (from aliases a where a.coin = s.coin and a.kind = 'tag'
                  and list_contains(regexp_extract_all(s.term, '#[\p{L}\p{N}_]+'), a.alias))
), scored as (
  select coin, term, k::bigint as messages, 2 * (
    k * ln(k * total / (n * d))
    + case when n > k then (n - k) * ln((n - k) * total / (n * (total - d))) else 0 end
    + case when d > k then (d - k) * ln((d - k) * total / ((total - n) * d)) else 0 end
    + case when total - n - d + k > 0
           then (total - n - d + k) * ln((total - n - d + k) * total / ((total - n) * (total - d))) else 0 end) as score
  from typical
)
select coin, row_number() over (partition by coin order by score desc, term)::int as rank, term, messages, score
from scored qualify rank <= 10
