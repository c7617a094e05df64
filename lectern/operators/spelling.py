"""Existing tags spelled like what callers typed.

If at most ``k`` edits turn one text into another, then of ``k + 1`` pieces
of the first at least one stands unchanged in the second, moved by at most
``k`` places. Texts therefore meet by equal pieces, and only those that meet
are compared. A text yields a fixed number of pieces, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import normalize_tag
from lectern.operators.behaviour import best_ranked
from lectern.operators.keys import first_per_key

MAX_EDITS = 2
OFFERED = 3


def _pieces(rows: DataFrame, length: str, edits: int) -> DataFrame:
    """Add ``piece``, ``start`` and ``size`` of the ``edits + 1`` pieces of a text of ``length`` code points."""
    cut = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(edits))))
    start, end = F.expr(f"piece * {length} div {edits + 1}"), F.expr(f"(piece + 1) * {length} div {edits + 1}")
    return cut.withColumn("start", start.cast("int")).withColumn("size", (end - start).cast("int"))


def close_texts(left: DataFrame, right: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``left_text, right_text, distance`` of all pairs at most ``edits`` single code points apart.

    Both inputs hold distinct, non-null ``text``; empty texts are texts like others.
    """
    kept = _pieces(right.select(F.col("text").alias("right_text"), F.length("text").alias("length")), "length", edits)
    kept = kept.select("right_text", "length", "piece", F.xxhash64(F.substring("right_text", F.col("start") + 1, F.col("size"))).alias("content"))
    near = left.select(F.col("text").alias("left_text"), F.length("text").alias("own"))
    near = near.withColumn("length", F.explode(F.sequence(F.greatest(F.col("own") - edits, F.lit(0)), F.col("own") + edits)))
    near = _pieces(near, "length", edits).withColumn("start", F.explode(F.sequence(F.col("start") - edits, F.col("start") + edits)))
    near = near.where("start >= 0 and start + size <= own")
    near = near.select("left_text", "length", "piece", F.xxhash64(F.substring("left_text", F.col("start") + 1, F.col("size"))).alias("content"))
    met = near.distinct().join(kept, ["length", "piece", "content"]).select("left_text", "right_text").distinct()
    return met.withColumn("distance", F.levenshtein("left_text", "right_text", edits)).where("distance >= 0")


def search_corrections(searches: DataFrame, tag_counts: DataFrame, edits: int = MAX_EDITS, top: int = OFFERED) -> DataFrame:
    """``search, rank, tag, distance, n_talks``: the closest existing tags for each search that finds nothing.

    ``searches`` holds ``tag`` as typed, ``tag_counts`` holds ``tag, n_talks``
    of the tags that talks carry. Letter case and white space at the ends do
    not count. Of tags that differ in nothing else, the one carried by most
    talks is offered.
    """
    failed = searches.where("tag is not null").select("tag").distinct().join(tag_counts, "tag", "left_anti")
    failed = failed.select(F.col("tag").alias("search"), normalize_tag(F.col("tag")).alias("left_text"))
    spelled = tag_counts.select(normalize_tag(F.col("tag")).alias("right_text"), (-F.col("n_talks")).alias("fewest"), "tag")
    offered = first_per_key(spelled, "right_text", ["fewest", "tag"])
    texts = failed.select(F.col("left_text").alias("text")).distinct()
    pairs = close_texts(texts, offered.select(F.col("right_text").alias("text")), edits).join(offered, "right_text")
    order = F.struct(-F.col("distance"), -F.col("fewest"))
    best = best_ranked(pairs, "left_text", order, "tag", top)
    return failed.join(best, "left_text").select("search", "rank", "tag", "distance", (-F.col("fewest")).alias("n_talks"))
