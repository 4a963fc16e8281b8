-- Training rows with both cleaned text and sentiment.
select line_no, clean_text as text, sentiment from labelled_posts where clean_text is not null and sentiment is not null
