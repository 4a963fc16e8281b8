-- Rows containing each token and its total occurrences.
with c as (select line_no, clean_text as text from labelled_posts where clean_text is not null and sentiment is not null),
parts as (select line_no, text, string_split_regex(lower(text), '[ \t\n\r\v\f]') as p from c),
tok as (
  select line_no,
    case when text = '' then [''] else
      list_slice(p, 1, coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)) end as tokens
  from parts
), ex as (select line_no, unnest(tokens) as term from tok)
select term, count(distinct line_no) as docs, count(*) as occurrences from ex group by term
