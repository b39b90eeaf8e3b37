"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pseudonymise and encode documents.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
each stage's result to the shared folder and hands the files to the next one.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermill.llm import byte_pairs, decontamination, near_duplicates, pseudonyms, toxicity
from metermill.llm.shared import store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier of the labelled ones doesn't take for toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return decontamination.without_copies(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymised(docs, pseudonyms.pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit numbers) of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    return byte_pairs.encoded(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
