"""Starting streams and running them over the data available now."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertide.sources.messages_source import read_messages
from tickertide.sources.parts import PartTable
from tickertide.sources.tables import read_table_stream

# Buckets of a table that a stream keeps current.
BUCKETS = 16
# Offsets that share one entry of the deduplication's state, a power of two.
BLOCK = 1024
POSITION = ["topic", "partition", "offset"]


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint: over the data available now, or on a trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to drain; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_through(batch: DataFrame) -> None:
    """Compute a batch without using it: a stream with state commits that state only when its rows are read."""
    batch.write.format("noop").mode("overwrite").save()


def upsert_rows(table: PartTable, rows: DataFrame, key: str, version: int,
                merge: Callable[[DataFrame, DataFrame], DataFrame],
                before_write: Callable[[DataFrame, DataFrame], None] | None = None) -> None:
    """Merge a batch's ``rows`` into a keyed table as ``version``; one that the table has already changes nothing.

    The table lies in ``BUCKETS`` buckets by a hash of ``key``. ``merge`` makes the new content of the
    buckets that the batch touches from their previous content and the rows; the others stay as they are.
    """
    if table.state()[0] >= version:
        read_through(rows)
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    rows = rows.persist()
    touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]  # BUCKETS numbers at most
    if touched:
        previous = table.read(touched)
        merged = merge(previous, rows).persist()
        if before_write:
            before_write(previous, merged)
        table.replace(merged.repartition(BUCKETS, bucket), bucket, version)
        merged.unpersist()
    rows.unpersist()


def distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message, however late they or the first delivery arrive.

    There is no time limit, so a lagging partition or a backfill loses nothing. For each
    ``BLOCK`` offsets of a partition, the state holds the ranges of offsets seen: one range once the
    block is complete, so a topic without gaps costs a few bytes per thousand messages. Keeps
    the columns of ``POSITION`` and the message's time and value.
    """
    def unseen(_key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BLOCK, bool)
        for start, end in zip(*state.get) if state.exists else ():
            seen[start:end] = True
        for rows in batches:
            place = rows["offset"] % BLOCK
            yield rows.loc[~(seen[place] | place.duplicated()), columns]
            seen[place] = True
        edges = np.flatnonzero(np.diff(seen, prepend=False, append=False))
        state.update((edges[::2].tolist(), edges[1::2].tolist()))

    columns = [*POSITION, "timestamp", "value"]
    kept = messages.select(*columns)
    return kept.withColumn("block", F.shiftright("offset", BLOCK.bit_length() - 1)) \
        .groupBy("topic", "partition", "block") \
        .applyInPandasWithState(unseen, kept.schema, "starts array<int>, ends array<int>", "append", GroupStateTimeout.NoTimeout)


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream with its fixed schema."""
    return read_table_stream(spark, path, name, max_files_per_trigger)


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic messages as a stream, from Kafka or from message files."""
    return read_messages(spark, source, fmt, options, max_files_per_trigger)
