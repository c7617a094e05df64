"""Search by words: an inverted index over talk texts, and the most relevant talks for each search."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import normalize_tag
from lectern.session import work_table

WORD = r"[\p{L}\p{Nd}]+"
#: How soon repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of Unicode letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a talk with its number there. A talk is one row, so no task groups the words of many talks."""
    for batch in batches:
        counts = [Counter(found) for found in batch.column("words").to_pylist()]
        talks = batch.select(["_id", "len"]).take(pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts])))
        word, tf = pa.array([w for c in counts for w in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())
        yield pa.RecordBatch.from_arrays([word, *talks.columns, tf], ["word", "_id", "len", "tf"])


def word_index(keyed: DataFrame) -> DataFrame:
    """``word, _id, weight``: what a talk gains in a search for each word of its title and description (BM25)."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    talks = keyed.select("_id", words(text).alias("words")).where(F.size("words") > 0)
    postings = talks.select("_id", F.size("words").alias("len"), "words").mapInArrow(_count_words, "word string, _id string, len int, tf long")
    postings = work_table(postings, "word-postings")
    size = talks.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("avg"))
    found_in = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    long = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("len") / F.col("avg")
    weight = rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + SATURATION * long)
    return postings.join(found_in, "word").join(F.broadcast(size), how="cross").select("word", "_id", weight.alias("weight"))


def search_texts(tags: DataFrame, keyed: DataFrame, top: int = 10) -> DataFrame:
    """``search, rank, _id, score``: the most relevant talks for each different search in the column ``tag``.

    Searches with the same words are answered once. A frequent word meets
    its searches in a plain join, which adaptive execution splits, and every
    task cuts its searches to the best talks before they are ranked.
    """
    searches = tags.where(F.col("tag").isNotNull()).select(normalize_tag(F.col("tag")).alias("search")).distinct()
    searches = searches.withColumn("words", F.array_sort(F.array_distinct(words(F.col("search")))))
    asked = searches.select("words").where(F.size("words") > 0).distinct()
    hits = asked.select("words", F.explode("words").alias("word")).join(word_index(keyed), "word")
    scored = hits.groupBy("words", "_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("words").orderBy(F.col("score").desc(), F.col("_id").asc())).cast("int")
    best = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return searches.join(best, "words").select("search", "rank", "_id", "score")
