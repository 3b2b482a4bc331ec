"""The stages one after another."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_documents(spark, medium_dir, scratch):
    docs = spark.read.parquet(medium_dir + "/documents.parquet")
    columns, before = docs.columns, docs.count()
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, medium_dir).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        after = docs.count()
        assert 0 < after <= before and (n == 4 or docs.columns == columns), name
        before = after
    assert before > 600
