"""Text jobs over talk descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import text
from lectern.operators.catalog import keyed_catalog
from lectern.sources.tables import load_inputs


def near_duplicate_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of talk ids whose descriptions are nearly the same text."""
    return text.near_duplicates(load_inputs(spark, source_dir).details)


def tag_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted topic tags of held-out talks, learned from descriptions."""
    i = load_inputs(spark, source_dir)
    return text.predict_topics(keyed_catalog(i.talks, i.details, i.images, i.tags))
