"""The whole pipeline on the small tables."""

import corpus_pipeline
from resettle.llm import decontamination, near_duplicates, quality_rules


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    good = quality_rules.keep_good(docs)
    classes = near_duplicates.near_duplicate_classes(good).select("class_id").distinct()
    leaks = decontamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    want = {r[0] for r in classes.collect()} - {r[0] for r in leaks.collect()}
    tokens = corpus_pipeline.run(spark, sf001)
    rows = tokens.select("doc_id", "n_tokens").collect()
    assert {r.doc_id for r in rows} == want and len(rows) == len(want) and all(r.n_tokens > 0 for r in rows)
