"""Publishing records as JSON messages to a topic or to a folder of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.sources import csv_files


def as_messages(df: DataFrame, body: Column, key: Column | None = None) -> DataFrame:
    """key BINARY (UTF-8, or null) and value STRING (one JSON object, null fields included) per row."""
    k = key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_json(df: DataFrame, body: Column, destination: str, key: Column | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write one JSON message per row.

    ``fmt='kafka'`` sends to a topic (``destination`` is the topic; brokers
    go in ``options``); any file format writes a folder of message files.
    """
    msgs = as_messages(df, body, key)
    if fmt == "kafka":
        (msgs.write.format("kafka").options(**(options or {}))
         .option("topic", destination).save())
    else:
        msgs.write.mode("append").format(fmt).options(**(options or {})).save(destination)


def read_published(spark, destination: str, fmt: str = "parquet") -> DataFrame:
    """Read messages written by ``publish_json`` to a folder."""
    return spark.read.format(fmt).schema("key binary, value string").load(destination)


def tweet_messages(archived: DataFrame) -> DataFrame:
    """One message per archived tweet with an id: key = id bytes, value = {tweet_id, tweet_text}.

    Null text is written as JSON null, so the value always holds both fields.
    """
    body = F.to_json(F.struct("tweet_id", "tweet_text"), {"ignoreNullFields": "false"})
    return (archived.where(F.col("tweet_id").isNotNull())
            .select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    F.col("tweet_id").cast("binary").alias("key"), body.alias("value")))


def replay_archived(archived: DataFrame, destination: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Backfill a topic (or a folder) from archived tweets; returns the messages sent."""
    msgs = tweet_messages(archived)
    if fmt == "kafka":
        (msgs.select("key", "value").write.format("kafka").options(**(options or {}))
         .option("topic", destination).save())
    else:
        msgs.write.mode("errorifexists").format(fmt).options(**(options or {})).save(destination)
    return msgs


def replay_csv(spark, csv_path: str, destination: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """``replay_archived`` for tweets in a folder of CSV files."""
    return replay_archived(csv_files.read_csv(spark, csv_path, schemas.ARCHIVED_TWEET), destination, fmt, options)
