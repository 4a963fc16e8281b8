-- Scored tweets kept after a one-minute retention from the newest readable time.
with p as (
  select *, case when regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') then try_cast(time as timestamp) end as ts from scored_tweets
), bound as (select max(ts) as t from p)
select tweet_id, time, text, prediction from p, bound where not coalesce(ts < bound.t - interval 1 minute, false)
