"""Turn a table of raw documents into packed training sequences.

The stages run in order. Each works on all documents that the one before it kept, and its
result is written to the shared folder, so a failure later on repeats no earlier stage.

    python corpus_pipeline.py TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.packing import pack_documents
from tickertide.llm.private_data import mask_private_data
from tickertide.llm.source_mix import expand_copies, mix_sources
from tickertide.llm.text_quality import judge_quality
from tickertide.session import build_session, run_dir
from tickertide.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words; rows without an id stay.

    Rows repeated under one id become one; different texts under one id stay or go together.
    """
    found = near_duplicates(docs)
    dropped = found.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    return mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: none, one or several rows each."""
    return expand_copies(mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences ready for training, one row per piece of a document."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read back by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
