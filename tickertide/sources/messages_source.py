"""Topic messages as a stream: from Kafka, or from landed message files.

Both give the Kafka source's columns (key, value, topic, partition, offset,
timestamp, timestampType). A new Kafka query starts at the latest offsets
and does not fail when old offsets have been deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide import schemas


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic (``fmt='kafka'``, ``source`` = topic) or stream message files.

    A topic may have a single partition; ``minPartitions`` splits each
    micro-batch's offset range over at least as many tasks as the cluster
    has cores, so decoding and matching do not run in one task.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("failOnDataLoss", "false").option("startingOffsets", "latest")
                  .option("minPartitions", str(spark.sparkContext.defaultParallelism)))
        return reader.options(**(options or {})).load()
    reader = spark.readStream.schema(schemas.MESSAGE).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)
