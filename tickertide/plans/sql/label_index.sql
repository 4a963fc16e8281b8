-- Labels numbered by descending frequency, ties by label text.
select sentiment, count(*) as rows,
  cast(row_number() over (order by count(*) desc, cast(sentiment as varchar)) - 1 as double) as label_index
from labelled_posts where clean_text is not null and sentiment is not null group by sentiment
