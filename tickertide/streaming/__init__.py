"""Structured Streaming jobs over topics and landed responses.

Each job reads a stream (a topic, or a folder of landed Parquet files), keeps
its state in a checkpoint, and writes through an exactly-once sink: Spark's
file sink for appends, or versioned snapshots written once per micro-batch
for keyed upserts. Replaying a micro-batch after a failure changes nothing.
"""
