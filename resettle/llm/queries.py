"""Each operator with its production settings over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from resettle.llm import byte_bpe, collocations, decontamination, license_scan, line_dedup, near_duplicates, personal_data, quality_rules
from resettle.llm import secret_scan, sharding, source_audit, token_counts, toxicity

SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names; every executor has that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    return personal_data.find_personal_data(_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents")).select("doc_id", "class_id")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    return byte_bpe.token_digests(_table(spark, root, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    return sharding.shard_documents(_table(spark, root, "documents"), SHARDS)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return token_counts.token_counts(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    return collocations.mine_phrases(_table(spark, root, "documents"))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents without the lines that many share."""
    kept = line_dedup.drop_common_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    return source_audit.audit_sources(_table(spark, root, "documents"))
