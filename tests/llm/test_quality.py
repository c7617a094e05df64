"""Compression classifier: held-out accuracy, odd rows and filtering."""

from lectern.llm import quality
from lectern.sources.tables import read_table

SCHEMA = "doc_id long, text string, score string"


def test_held_out_accuracy(spark, medium_dir):
    scored = quality.document_quality(spark, medium_dir)
    assert scored.count() == read_table(spark, medium_dir, "documents").count()
    rows = scored.where("held_out").join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    right = [r.predicted == r.quality for r in rows]
    assert sum(right) / len(right) > 0.95
    assert sum(r.predicted == 0 for r in rows if r.quality == 0) / sum(r.quality == 0 for r in rows) > 0.8


def test_odd_rows_and_tiny_fits(spark):
    docs = spark.createDataFrame([(1, "good plain text"), (2, None), (3, ""), (None, "x" * 300_000), (1, "good plain text")], "doc_id long, text string").selectExpr("*", "'s' score")
    labels = spark.createDataFrame([(1, 1), (7, None), (3, 0), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good(docs, model, threshold=0.0).collect() == docs.collect()
    assert quality.keep_good(docs.limit(0), quality.fit_quality(docs.limit(0), labels.limit(0))).count() == 0
