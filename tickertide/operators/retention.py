"""Retention of the scored-tweet store by event time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F

from tickertide.functions.times import parse_iso_utc
from tickertide.sources.parts import PartTable

log = logging.getLogger("tickertide")


def expired_flag(as_of, ttl: str = "1 minute", time_col: str = "time") -> Column:
    """True for rows whose parsed time is strictly before as_of - ttl.

    Null and unreadable times never expire, nor do rows at the cutoff or
    after ``as_of``.
    """
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    cutoff = end - F.expr(f"INTERVAL {ttl}")
    return F.coalesce(parse_iso_utc(F.col(time_col)) < cutoff, F.lit(False))


def day_of(time_col: str = "time") -> Column:
    """The UTC day a row belongs to; null when its time is unreadable."""
    return F.to_date(parse_iso_utc(F.col(time_col)))


def expire(store: PartTable, as_of, ttl: str) -> dict:
    """Remove the expired rows of a store kept by day (see ``day_of``), and count them.

    Days before the cutoff's leave as a whole, counted from the files' footers; only the cutoff's own
    day is read and written again, and later days are not touched. Rows without a readable time stay.
    """
    spark = store.spark
    cutoff_day = spark.range(1).select(F.to_date(F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {ttl}")).cast("string")).first()[0]
    if cutoff_day is None:  # no time to measure from
        return {"expired": 0}
    version, parts = store.state()
    past = [day for day in parts if day[:1].isdigit() and day < cutoff_day]
    report = {"expired": store.read(past).count() if past else 0}
    if cutoff_day in parts:
        obs = Observation("expire")
        flagged = store.read([cutoff_day]).withColumn("_expired", expired_flag(as_of, ttl)) \
            .observe(obs, F.count_if("_expired").alias("expired"))
        store.replace(flagged.where(~F.col("_expired")), F.lit(cutoff_day), version + 1, (*past, cutoff_day))
        report["expired"] += int(obs.get["expired"])
    elif past:
        store.drop(past, version + 1)
    log.info("expired %d scored tweets", report["expired"])
    return report
