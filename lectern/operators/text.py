"""Text jobs over talk descriptions: near-duplicate detection and topic prediction."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern import TOPICS
from lectern.session import work_table

SHINGLE_WORDS = 3


def description_per_id(details: DataFrame) -> DataFrame:
    """``id, text``: the smallest non-null description of each non-null id."""
    return (
        details.where(F.col("id").isNotNull() & F.col("description").isNotNull())
        .groupBy("id")
        .agg(F.min("description").alias("text"))
    )


def words(text: Column) -> Column:
    """Lower-cased words split on white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != F.lit(""))


def shingles(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct k-word shingles; a text of fewer than k words is one shingle, the whole text.

    The k-grams are built by zipping k shifted slices of the word list, so
    the words are split once per text, not once per shingle.
    """
    w = words(text)
    count = F.greatest(F.size(w) - k + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice(w, j + 1, count).alias(f"w{j}") for j in range(k)])
    grams = F.transform(zipped, lambda x: F.concat_ws(" ", *[x[f"w{j}"] for j in range(k)]))
    return F.when(F.size(w) < k, F.array(F.lower(text))).otherwise(F.array_distinct(grams))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def min_hashes(bands: int, rows: int):
    """A function of shingle hashes: one hash for each band of ``rows`` least values, each under an order of its own."""
    rng = np.random.default_rng(7)
    flips, factors = rng.integers(0, 2**64, (2, bands * rows), dtype=np.uint64)
    factors |= np.uint64(1)
    weights = rng.integers(0, 2**64, rows, dtype=np.uint64) | np.uint64(1)

    @F.pandas_udf("array<bigint>")
    def signature(hashes: pd.Series) -> pd.Series:
        def bands_of(h: np.ndarray) -> np.ndarray:
            least = ((h.astype(np.int64).view(np.uint64)[:, None] ^ flips) * factors).min(axis=0)
            return ((least.reshape(bands, rows) >> np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64).view(np.int64)

        return hashes.map(bands_of)

    return signature


def near_duplicates(details: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """``id_a < id_b`` whose description shingle sets have Jaccard similarity >= ``threshold``.

    Locality-sensitive hashing with MinHash: texts that agree on all
    ``rows`` least hashes of a band become candidates. A pair at similarity
    0.8 is missed with probability ``(1 - 0.8**rows) ** bands`` (0.04% here).
    Every candidate is checked against the exact shingle sets, so the
    reported similarity is exact. Ids with the same text are compared with
    others once and get their pairs at the end.
    """
    key = F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")).alias("key")
    texts = work_table(description_per_id(details).select("id", "text", key), "descriptions")
    firsts = texts.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    members = texts.select("id", "key").join(firsts, "key").select("id", "first", "n")
    members = work_table(members, "same-descriptions")

    hashes = F.transform(shingles(F.col("text")), lambda s: F.xxhash64(s))
    distinct = texts.join(members.where(F.col("id") == F.col("first")).select("id"), "id", "left_semi").select("id", hashes.alias("h"))
    signed = distinct.select("id", F.size("h").alias("n"), F.posexplode(min_hashes(bands, rows)("h")).alias("band", "bucket"))
    signed = work_table(signed, "description-bands")
    a, b = (signed.select(F.col("id").alias(f"id_{x}"), F.col("n").alias(f"n_{x}"), "band", "bucket") for x in "ab")
    fits = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")
    cands = a.join(b, ["band", "bucket"]).where((F.col("id_a") < F.col("id_b")) & fits).select("id_a", "id_b").distinct()
    # As a table of known size the pairs, which are few, are taken to the texts and not the texts to them.
    scored = work_table(cands, "description-pairs")
    for x in "ab":
        scored = scored.join(texts.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}")), f"id_{x}")
    similarity = jaccard(shingles(F.col("text_a")), shingles(F.col("text_b"))).cast("double")
    linked = scored.select("id_a", "id_b", similarity.alias("similarity_est")).where(F.col("similarity_est") >= F.lit(threshold))

    for x in "ab":
        linked = linked.withColumnRenamed(f"id_{x}", "first").join(members.select("first", F.col("id").alias(f"id_{x}")), "first").drop("first")
    copies = members.where(F.col("n") > 1)
    same = copies.select("first", F.col("id").alias("id_a")).join(copies.select("first", F.col("id").alias("id_b")), "first")
    return linked.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "similarity_est").unionByName(
        same.where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", F.lit(1.0).alias("similarity_est"))
    )


def topic_labels(keyed: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """``_id, description, holdout`` plus one 0/1 label column per topic."""
    base = keyed.where(F.col("description").isNotNull()).select(
        "_id", "description", F.col("_id").endswith("0").alias("holdout"), "tags"
    )
    return base.select(
        "_id", "description", "holdout",
        *[F.coalesce(F.array_contains("tags", t), F.lit(False)).cast("double").alias(f"y_{t}") for t in topics],
    )


def _words(talks: DataFrame) -> DataFrame:
    """The talks with one row per word of their description."""
    words = F.explode(F.split(F.lower("description"), r"\W+")).alias("word")
    return talks.select(*[c for c in talks.columns if c != "description"], words).where("word <> ''")


def predict_topics(keyed: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """``_id, topics``: predicted topic tags of held-out talks (ids ending in '0').

    One multinomial naive Bayes model per topic, learned from the other
    talks with a description. It uses every word that at least two of their
    descriptions have. Word weights are a table that is joined with the
    held-out words, so no vocabulary passes through the driver. Held-out
    labels are never read.
    """
    labeled = topic_labels(keyed, topics)
    train = labeled.where(~F.col("holdout")).drop("holdout")
    held = labeled.where(F.col("holdout")).select("_id", "description")
    positive = [F.sum(f"y_{t}").alias(f"y_{t}") for t in topics]
    counts = _words(train).groupBy("word").agg(F.min("_id").alias("a"), F.max("_id").alias("b"), F.count(F.lit(1)).alias("n"), *positive)
    counts = counts.where("a <> b").drop("a", "b")
    totals = counts.agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"), *positive).first()
    talks = train.agg(F.count(F.lit(1)).alias("n"), *positive).first()

    def odds(yes: Column, n: Column, size: int = 0, total_yes: float = 0.0, total: int = 0) -> Column:
        """Log of the smoothed share of a word, or of all talks, with the topic against that without it."""
        share = (yes + 1) / (n - yes + 1)
        return F.log(share * (total - total_yes + size) / (total_yes + size)) if size else F.log(share)

    weights = counts.select("word", *[
        odds(F.col(f"y_{t}"), F.col("n"), totals["size"], totals[f"y_{t}"] or 0.0, totals["n"] or 0).alias(f"w_{t}") for t in topics
    ])
    scores = _words(held).join(weights, "word").groupBy("_id").agg(*[F.sum(f"w_{t}").alias(f"w_{t}") for t in topics])
    chosen = F.array_sort(F.filter(F.array(*[
        F.when(F.coalesce(f"w_{t}", F.lit(0.0)) + odds(F.lit(talks[f"y_{t}"] or 0.0), F.lit(talks["n"])) > 0, F.lit(t)) for t in topics
    ]), lambda x: x.isNotNull()))
    return held.select("_id").join(scores, "_id", "left").select("_id", chosen.alias("topics"))
