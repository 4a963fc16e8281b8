-- The training table as written: line_no, cleaned text, sentiment.
select line_no, clean_text as text, sentiment from labelled_posts
