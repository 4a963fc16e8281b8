-- Texts on several complete rows, with their labels.
select clean_text as text, count(*) as lines, count(*) filter (where sentiment = 1) as positive,
  list_sort(list_distinct(list(sentiment))) as labels, len(list_distinct(list(sentiment))) > 1 as conflict
from labelled_posts where clean_text is not null and sentiment is not null
group by clean_text having count(*) >= 2
