"""Decoding of topic messages: tweets and price changes.

A message is identified by (topic, partition, offset). Redelivered copies are
identical rows, so deduplication keys on that position only; it is applied
after the decoding has narrowed the rows, so the shuffle carries as little as
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.json import json_document, json_number, json_string, with_decoded
from tickertide.functions.numbers import decimal_or_null, finite_or_null
from tickertide.functions.times import parse_iso_utc

MESSAGE_KEY = ["partition", "offset"]


def distinct_messages(messages: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message position; copies of a redelivered message collapse."""
    return messages.dropDuplicates(key or MESSAGE_KEY)


def dedup_topics(*topics: DataFrame) -> DataFrame:
    """Collapse redelivered messages of several topics into one table."""
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    union = None
    for t in topics:
        t = t.select(*cols)
        union = t if union is None else union.unionByName(t)
    return union.dropDuplicates(["topic", "partition", "offset"])


def _utf8(value: Column) -> Column:
    return value.cast("string")


def decode_tweets(messages: DataFrame) -> DataFrame:
    """Decode tweet messages into tweet_id, time and tweet_text columns.

    ``tweet_id`` may be a JSON string or number, the others must be strings; any other type
    gives null. Messages that are not one JSON object give all-null fields and stay.
    Position, broker time and the raw text are kept for later steps.
    """
    tweet_id = F.coalesce(json_string(F.col("j.tweet_id")), json_number(F.col("j.tweet_id")))
    raw = messages.select("partition", "offset", F.col("timestamp").alias("broker_time"), _utf8(F.col("value")).alias("raw"))
    return (with_decoded(raw, "j", json_document(F.col("raw"), schemas.TWEET))
            .select("partition", "offset", "broker_time", "raw", tweet_id.alias("tweet_id"),
                    json_string(F.col("j.time")).alias("time"),
                    json_string(F.col("j.tweet_text")).alias("tweet_text"),
                    F.col("j").isNotNull().alias("is_object")))


def parse_tweets(messages: DataFrame) -> DataFrame:
    """Typed tweets: one row per distinct message, with the producer's time parsed."""
    decoded = decode_tweets(messages).select(
        "partition", "offset", "broker_time", "tweet_id", "time",
        parse_iso_utc(F.col("time")).alias("event_time"),
        F.col("tweet_text").alias("text"))
    return distinct_messages(decoded)


def quarantine_reason(decoded: DataFrame) -> Column:
    """Why a decoded tweet cannot be scored, or null when it can."""
    return (F.when(~F.col("is_object"), F.lit("bad_json"))
            .when(F.col("tweet_text").isNull(), F.lit("no_text")))


def tweet_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with the reason and the raw text."""
    decoded = decode_tweets(messages)
    return distinct_messages(
        decoded.where(~F.col("is_object") | F.col("tweet_text").isNull())
        .select("partition", "offset", quarantine_reason(decoded).alias("reason"), "raw"))


def scoreable_tweets(messages: DataFrame) -> DataFrame:
    """Tweets with text, ready for scoring; empty text is scoreable."""
    return (decode_tweets(messages)
            .where(F.col("tweet_text").isNotNull())
            .select("partition", "offset", "broker_time", "tweet_id", "time",
                    F.col("tweet_text").alias("text")))


def parse_flat_changes(messages: DataFrame) -> DataFrame:
    """Flat changes: the ticker and the change read as a finite number where it is one."""
    return (with_decoded(messages, "j", json_document(_utf8(F.col("value")), schemas.FLAT_CHANGE))
            .withColumnRenamed("timestamp", "broker_time")
            .select("partition", "offset", "broker_time", json_string(F.col("j.id")).alias("id"),
                    decimal_or_null(F.col("j.change")).alias("change")))


def parse_nested_changes(messages: DataFrame) -> DataFrame:
    """Nested changes: the slug, whether change is an object, its token and horizons."""
    horizons = [finite_or_null(F.col(f"j.change.{h}")).alias(h) for h in schemas.HORIZONS]
    return (with_decoded(messages, "j", json_document(_utf8(F.col("value")), schemas.NESTED_CHANGE))
            .withColumnRenamed("timestamp", "broker_time")
            .select("partition", "offset", "broker_time", json_string(F.col("j.id")).alias("id"),
                    F.col("j.change").isNotNull().alias("change_present"),
                    json_string(F.col("j.change.token")).alias("token"), *horizons))


def valid_flat_changes(flat: DataFrame) -> DataFrame:
    """Flat changes that may be upserted: non-null id and change."""
    return flat.where(F.col("id").isNotNull() & F.col("change").isNotNull())


def valid_nested_changes(nested: DataFrame) -> DataFrame:
    """Nested changes that may be upserted: non-null id and an object change."""
    return nested.where(F.col("id").isNotNull() & F.col("change_present"))


def _either_shape(messages: DataFrame) -> DataFrame:
    """Each change message decoded once for both shapes: ``is_object``, ``id``, ``flat``, ``nested`` and ``has_change``.

    ``flat`` and ``nested`` tell whether ``parse_flat_changes`` and ``parse_nested_changes`` find a change.
    """
    change = F.col("j.change")
    # An object that names a field twice has no VARIANT, but is an object; only then, and without a change, is it read again.
    repeated = json_document(_utf8(F.col("value")), schemas.NESTED_CHANGE)["change"].isNotNull()
    nested = F.when(change.isNull(), repeated).otherwise(F.schema_of_variant(change).startswith("OBJECT"))
    flat = decimal_or_null(F.coalesce(json_string(change), json_number(change))).isNotNull()
    return (with_decoded(messages, "j", json_document(_utf8(F.col("value")), schemas.ANY_CHANGE))
            .select("partition", "offset", F.col("timestamp").alias("broker_time"), F.col("j").isNotNull().alias("is_object"),
                    json_string(F.col("j.id")).alias("id"), flat.alias("flat"), nested.alias("nested"),
                    change.cast("string").isNotNull().alias("has_change")))


def classify_changes(messages: DataFrame) -> DataFrame:
    """Each change message as 'flat', 'nested' or null (rejected)."""
    return _either_shape(messages).select(
        "partition", "offset", "id",
        F.when(F.col("id").isNull(), F.lit(None)).when(F.col("flat"), F.lit("flat"))
        .when(F.col("nested"), F.lit("nested")).alias("shape"))


def change_reasons(messages: DataFrame) -> DataFrame:
    """Why each change message is usable or not: one of bad_json, no_id, flat, nested,
    no_change (missing or null) and not_numeric (any other scalar, NaN included)."""
    reason = (F.when(~F.col("is_object"), F.lit("bad_json"))
              .when(F.col("id").isNull(), F.lit("no_id"))
              .when(F.col("flat"), F.lit("flat"))
              .when(F.col("nested"), F.lit("nested"))
              .when(~F.col("has_change"), F.lit("no_change"))
              .otherwise(F.lit("not_numeric")))
    return _either_shape(messages).select("partition", "offset", "broker_time", "id", reason.alias("reason"))


def fill_missing(df: DataFrame, columns: list[str] | tuple[str, ...], value: float = 0.0) -> DataFrame:
    """Replace null and NaN in ``columns`` with ``value``; other values are unchanged."""
    return df.fillna(value, subset=list(columns))
