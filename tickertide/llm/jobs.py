"""The operators applied to the tables of one folder, each ``(spark, tables_dir) -> DataFrame``.

Every job reads its whole table. Results carry ids, counts and digests, so that two runs,
or a run and an independent search, can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.near_vectors import near_vectors
from tickertide.llm.packing import pack_documents
from tickertide.llm.page_text import extract_text
from tickertide.llm.private_data import find_private_data
from tickertide.llm.secret_scan import find_secrets
from tickertide.llm.sharding import shuffle_into_shards
from tickertide.llm.source_mix import mix_sources
from tickertide.llm.text_quality import judge_quality
from tickertide.llm.words import word_count
from tickertide.plans.common import computed
from tickertide.sources.tables import read_table

SHARDS = 8


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_count(spans, k) for k in kinds],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col(spans)).alias("spans"))


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the four standard kinds, and all spans."""
    return _span_report(find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")),
                        "private_data", ("email", "ip", "card", "phone"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known formats, and all spans."""
    return _span_report(find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")),
                        "secrets", ("assign", "access", "hex"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")) \
        .select("doc_id", "quality.*")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shuffled place for every document in one of eight shards of equal row counts."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, "doc_id", SHARDS) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, directly or through others."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=2)


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    # The mix reads the sizes twice, so they are written once: texts are read and counted in one pass.
    sizes = computed(read_table(spark, tables_dir, "documents")
                     .select("doc_id", "source", word_count(F.col("text")).alias("size")), "source_mix")
    return mix_sources(sizes, size=F.col("size")) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings that nearly agree within their label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed sequences.

    The tokenizer's folder is the one that the environment variable TOKENIZER_DIR names.
    """
    return pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]) \
        .select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
