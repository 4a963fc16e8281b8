"""Landed tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickertide import schemas

TABLES = ("coins", "exchange_listings", "tweet_stream", "change_stream",
          "kline_responses", "chart_responses", "scored_tweets", "labelled_posts")

# Schemas for reading a table as a file stream, where nothing is inferred.
STREAM_SCHEMAS = {
    "tweet_stream": schemas.MESSAGE,
    "change_stream": schemas.MESSAGE,
    "kline_responses": schemas.KLINE_RESPONSE,
    "chart_responses": schemas.CHART_RESPONSE,
    "scored_tweets": schemas.SCORED_TWEET,
}


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a landed table. Projections and filters downstream reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table (a file or folder of Parquet files) as a stream."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
