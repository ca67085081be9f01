from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, docs, small):
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, small).cache()
        assert left.columns == docs.columns
        assert 0 < left.count() <= before.count(), name
        assert stage(spark, docs.limit(0), small).count() == 0
    final = corpus_pipeline.encode(spark, left, small)
    assert final.count() == left.count()
    assert final.filter(F.col("n_tokens") != F.size("ids")).count() == 0
    bad = spark.read.parquet(os.path.join(small, "labels.parquet")).filter("quality = 0")
    assert final.join(bad, "doc_id").count() <= 0.2 * bad.count()


def test_odd_rows_and_names(spark, odd_docs, small):
    table = odd_docs.selectExpr("*", "'n' AS _n_removed", "'k' AS _kept", "'o' AS others", "'c' AS component")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, table, small)
        assert left.columns == table.columns
        assert left.exceptAll(left.filter("_n_removed = 'n' AND _kept = 'k' AND others = 'o' AND component = 'c'")).isEmpty()
        assert left.filter("doc_id = 9").count() == 1 and left.filter("doc_id = 4 AND text IS NULL").count() == 1
