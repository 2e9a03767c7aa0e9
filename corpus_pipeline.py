"""From raw documents to token ids: filter, remove copies and benchmark questions, redact, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from resettle.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from resettle.sinks.store import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without questions of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
