"""The tweet archive: CSV files that a stream appends to, and merging the many small ones.

Each micro-batch adds a part for every day it has messages of. Merging gives a closed day new files
and notes up to which batch they hold its messages. Readers take the merged files and the parts of later
batches, so the stream may go on, and every state of the two lists shows each row once: the
stream's list is read first, and a part leaves that list only after the merged one covers it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.operators.messages import decode_tweets
from tickertide.sources import csv_files
from tickertide.sources.parts import PART, PartTable
from tickertide.streaming.runner import distinct_stream_messages, read_through, start

COLUMNS = schemas.ARCHIVED_TWEET.names
FILE_BYTES = 128 * 1024 * 1024
REPORT = "day date, messages long, closed boolean, files_before long, files_after long"


class CsvParts(PartTable):
    """Parts named ``day.batch`` and kept as CSV files with a header."""

    def write_rows(self, rows: DataFrame, folder: str) -> None:
        csv_files.escape_null_text(rows).write.partitionBy(PART).options(**csv_files.WRITE_OPTIONS).csv(folder)


def _tables(spark: SparkSession, path: str) -> tuple[CsvParts, CsvParts]:
    return tuple(CsvParts(spark, f"{path.rstrip('/')}/{name}", schemas.ARCHIVED_TWEET) for name in ("added", "merged"))


def _day_and_batch(part: str) -> tuple[str, int]:
    day, batch = part.split(".")
    return day, int(batch)


def _covered(merged: dict[str, str]) -> dict[str, int]:
    """For each merged day, the last batch whose messages its files hold."""
    return dict(map(_day_and_batch, merged))


def _folders(spark: SparkSession, path: str) -> list[str]:
    added, merged = _tables(spark, path)
    parts = added.state()[1]  # before the merged ones, see the module's description
    done = merged.state()[1]
    last = _covered(done)
    return [f"{merged.path}/{folder}" for folder in done.values()] \
        + [f"{added.path}/{folder}" for part, folder in parts.items()
           if (day_batch := _day_and_batch(part))[1] > last.get(day_batch[0], -1)]


def start_archive(messages: DataFrame, archive_path: str, checkpoint_dir: str,
                  available_now: bool = True, trigger: str = "20 seconds"):
    """Append every parsed tweet message (bad JSON included) to CSV files with a header."""
    added, merged = _tables(messages.sparkSession, archive_path)
    rows = decode_tweets(distinct_stream_messages(messages)).select(*COLUMNS, F.to_date("broker_time").alias("day"))

    def append(batch: DataFrame, batch_id: int) -> None:
        """Add the batch's parts once, and forget those that merged files have replaced."""
        version, parts = added.state()
        if version >= batch_id:
            read_through(batch)
            return
        last = _covered(merged.state()[1])
        old = tuple(p for p in parts if (d := _day_and_batch(p))[1] <= last.get(d[0], -1))
        added.replace(batch, F.concat(F.col("day").cast("string"), F.lit(f".{batch_id}")), batch_id, old)

    return start(rows.writeStream.outputMode("append").foreachBatch(append), checkpoint_dir, available_now,
                 None if available_now else trigger)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived tweets: every message once, whatever has been merged."""
    folders = _folders(spark, archive_path)
    if not folders:
        return spark.createDataFrame([], schemas.ARCHIVED_TWEET)
    return csv_files.read_csv(spark, folders, schemas.ARCHIVED_TWEET)


def merge_closed_days(spark: SparkSession, archive_path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each day but the latest into as few as ``file_bytes`` allows.

    A day that gets late messages afterwards is merged again by the next run; a run without new ones changes
    nothing. An interrupted run leaves the archive as it was. The files that merged ones replace stay on
    disk, for readers that have begun with them, until the archive's owner removes them. Returns one row
    per day: ``day``, ``messages``, ``closed``, and its data files before and after.
    """
    added, merged = _tables(spark, archive_path)
    newest, parts = added.state()
    folders = _folders(spark, archive_path)
    if not folders:
        return spark.createDataFrame([], REPORT)
    # One row per file, then one per day.
    files = spark.read.options(**csv_files.READ_OPTIONS).schema(schemas.ARCHIVED_TWEET).csv(folders) \
        .groupBy(F.regexp_extract("_metadata.file_path", rf"/{PART}=([0-9-]+)\.[0-9]+/", 1).alias("day"),
                 F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")) \
        .agg(F.count("*").alias("messages"))
    days = files.groupBy("day").agg(F.sum("messages").alias("messages"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")) \
        .orderBy("day").collect()
    by_day = defaultdict(list)
    for folder in folders:
        by_day[folder.rsplit("=", 1)[1].split(".")[0]].append(folder)
    report = []
    for day in days:
        closed, after = day.day < days[-1].day, day.files
        fewest = -(-day.bytes // file_bytes)
        if closed and fewest < day.files and any(f.startswith(added.path) for f in by_day[day.day]):
            rows = csv_files.read_csv(spark, by_day[day.day], schemas.ARCHIVED_TWEET).repartition(fewest)
            version, done = merged.state()
            merged.replace(rows, F.lit(f"{day.day}.{newest}"), version + 1, tuple(p for p in done if p.startswith(day.day)))
            after = fewest
        report.append((day.day, day.messages, closed, day.files, after))
    return spark.createDataFrame(report, "day string, messages long, closed boolean, files_before long, files_after long") \
        .withColumn("day", F.col("day").cast("date"))
