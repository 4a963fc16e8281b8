-- Both topics with redelivered copies collapsed.
select distinct topic, "partition", "offset", "key", value, "timestamp" from (
  select topic, "partition", "offset", "key", value, "timestamp" from tweet_stream
  union all
  select topic, "partition", "offset", "key", value, "timestamp" from change_stream)
