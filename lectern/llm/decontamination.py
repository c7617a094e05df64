"""Benchmark text inside a corpus, found by winnowing.

Of every WINDOW consecutive words, the GRAM-word run with the smallest hash is
kept as a fingerprint. Two texts that share WINDOW words therefore share a
fingerprint, so joining the fingerprints of corpus and benchmark misses no
shared span of that length. Each hit carries the words around it and is
extended word by word to the shared span. Benchmark items shorter than a
window count as one window of their own length, with every run of that length
as a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.common import broadcast_if_small, documents, hex_digest, written
from lectern.llm.words import LETTERS_AND_DIGITS, Words, gram_hashes, mix, text_slices, words_of
from lectern.sources.tables import read_table

WINDOW = 10
GRAM = 5
#: Bits of a hash that index the table of benchmark fingerprints which corpus texts are checked against before the join.
FILTER_BITS = 23

_PRINT = pa.struct([("key", pa.int64()), ("size", pa.int32()), ("at", pa.int64()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
_PRINTS = T.ArrayType(
    T.StructType().add("key", "long").add("size", "integer").add("at", "long")
    .add("before", T.ArrayType(T.StringType())).add("after", T.ArrayType(T.StringType()))
)


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints of all windows."""
    grams = gram_hashes(words, GRAM)
    starts = np.flatnonzero(words.row[: len(words.row) - WINDOW + 1] == words.row[WINDOW - 1 :]) if len(words.row) >= WINDOW else np.zeros(0, np.int64)
    if not len(starts):
        return starts, grams[:0]
    least, at = grams[starts], starts.copy()
    for i in range(1, WINDOW - GRAM + 1):
        other = grams[starts + i]
        lower = other < least
        least[lower], at[lower] = other[lower], starts[lower] + i
    at = np.unique(at)
    return at, grams[at]


def _fingerprints(words: Words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Window size, first words and keys, for each size asked for."""
    for size in sizes:
        if size == WINDOW:
            at, grams = _winnow(words)
        else:
            grams = gram_hashes(words, size)
            at = np.flatnonzero(words.row[: len(grams)] == words.row[size - 1 :][: len(grams)])
            grams = grams[at]
        yield size, at, mix(grams + np.uint64(size))


def _with_context(words: Words, size: int, at: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Row and fingerprint, with the words before it (nearest first) and from it on that a window around it can reach."""
    reach = size - GRAM if size == WINDOW else 0
    for i, key in zip(at.tolist(), keys.view(np.int64).tolist(), strict=True):
        row = int(words.row[i])
        low, high = int(words.first[row]), int(words.first[row + 1])
        before = words.texts(max(low, i - reach), i)[::-1]
        yield row, {"key": key, "size": size, "at": i - low, "before": before, "after": words.texts(i, min(high, i + size))}


def _scan(sizes: Callable[[int], list[int]] | list[int], known: np.ndarray | None):
    """Append n_words and the fingerprints to every row; with ``known``, only those whose bit is set in it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = words_of(part.column("text"), LETTERS_AND_DIGITS)
                counts = np.diff(words.first)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                wanted = sizes if known is not None else sorted({min(WINDOW, int(n)) for n in counts if n})
                for size, at, keys in _fingerprints(words, wanted):
                    if known is not None:
                        slot = keys >> np.uint64(64 - FILTER_BITS)
                        hit = (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    else:
                        hit = np.minimum(counts[words.row[at]], WINDOW) == size
                    for row, fingerprint in _with_context(words, size, at[hit], keys[hit]):
                        found[row].append(fingerprint)
                kept = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(counts.astype(np.int64)), pa.array(found, pa.list_(_PRINT))], [*kept, "n_words", "prints"])

    return scan


def _scanned(rows: DataFrame, sizes: list[int], known: np.ndarray | None) -> DataFrame:
    schema = T.StructType([f for f in rows.schema if f.name != "text"]).add("n_words", "long").add("prints", _PRINTS)
    return rows.mapInArrow(_scan(sizes, known), schema)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (a struct of the columns in ``keep``), n_words, n_hit and items for every document.

    n_hit counts the words inside any benchmark window that occurs in the
    text; items has the distinct ids, as sorted strings, of the benchmark items
    those windows are from. Null and empty texts have no words and no hits.
    Repeated documents are judged one by one, repeated items count once.
    """
    prints = _scanned(benchmark.select(F.col("item_id").cast("string"), "text"), [], None)
    items = written(prints.select(F.coalesce("item_id", F.lit("")).alias("item_id"), F.inline("prints")).drop("at").distinct(), "benchmark-fingerprints")
    sizes = [r.size for r in items.select("size").distinct().collect()]
    # At most 2 ** FILTER_BITS numbers, however large the benchmark is.
    slots = items.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).cast("int").alias("slot")).distinct().toArrow().column("slot").to_numpy()
    known = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
    known[slots] = 1

    row = F.monotonically_increasing_id().alias("row")
    scanned = written(_scanned(docs.select(row, F.struct(*keep).alias("kept"), "text"), sizes, np.packbits(known, bitorder="little")), "corpus-fingerprints")
    hits = scanned.select("row", F.inline("prints")).withColumnsRenamed({"before": "doc_before", "after": "doc_after"})
    same = "aggregate(sequence(0, {1}), 0, (n, i) -> if(n = i and get(doc_{0}, i) = get({0}, i), n + 1, n))"
    spans = (
        hits.join(broadcast_if_small(items), ["key", "size"])
        .withColumn("left", F.expr(same.format("before", WINDOW - GRAM - 1))).withColumn("right", F.expr(same.format("after", WINDOW - 1)))
        .where("left + right >= size").select("row", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
        .distinct()
    )
    reached = F.max("end").over(Window.partitionBy("row").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0))))
    judged = spans.withColumn("reached", reached).groupBy("row").agg(F.sum(new_words).alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))

    none = F.array().cast("array<string>")
    bare = scanned.where(F.size("prints") == 0).select("kept", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    rest = scanned.where(F.size("prints") > 0).select("row", "kept", "n_words").join(judged, "row", "left")
    return bare.unionByName(rest.select("kept", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    return benchmark_overlap(docs, benchmark, docs.columns).where("n_hit = 0").select(*[F.col("kept").getField(c).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = benchmark_overlap(documents(spark, source_dir), read_table(spark, source_dir, "benchmark"), ["doc_id"])
    return found.select(
        "kept.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        hex_digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
