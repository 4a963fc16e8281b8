-- Unnormalised TF-IDF per row and term with the smoothed IDF.
with c as (select line_no, clean_text as text from labelled_posts where clean_text is not null and sentiment is not null),
parts as (select line_no, text, string_split_regex(lower(text), '[ \t\n\r\v\f]') as p from c),
tok as (
  select line_no,
    case when text = '' then [''] else
      list_slice(p, 1, coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)) end as tokens
  from parts
), ex as (select line_no, unnest(tokens) as term from tok),
cnt as (select line_no, term, count(*) as count from ex group by line_no, term),
df as (select term, count(*) as docs from cnt group by term),
n as (select count(*) as n from c)
select cnt.line_no, cnt.term, cnt.count, ln((n.n + 1.0) / (df.docs + 1.0)) as idf,
  cnt.count * ln((n.n + 1.0) / (df.docs + 1.0)) as weight
from cnt join df using (term), n
