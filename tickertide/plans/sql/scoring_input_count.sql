-- Rows handed to batch scoring and those with text.
select count(*) as input_rows, count(*) filter (where text is not null) as scoreable_rows from labelled_posts
