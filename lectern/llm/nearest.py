"""Exact inner-product search with a pivot-distance index.

Every vector is filed under its nearest pivot, sorted by its distance to it,
and cut into blocks: annuli around the pivots. For a query, the annulus that
it lies in itself gives a first set of results. By the triangle inequality, an
annulus further in or out by ``gap`` holds no vector nearer than that, which
bounds the inner products inside it; only annuli whose bound reaches the
query's present last place are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.common import written
from lectern.sources.tables import read_table

PIVOTS = 64
BLOCK = 2048
#: Queries that meet a block at a time.
QUERY_BATCH = 512


def _quantised(scale: float):
    """vec_id, its components as 64-bit integers, and their number; vectors with missing or non-finite components are left out."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, vectors = [], []
            for i, v in zip(b.column("vec_id").to_pylist(), b.column("embedding"), strict=True):
                if i is None or not v.is_valid or v.values.null_count:
                    continue
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    ids.append(i)
                    vectors.append(np.floor(scale * x).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary()), pa.array([len(v) // 8 for v in vectors], pa.int32())], ["vec_id", "vector", "dim"])

    return quantise


def _matrix(vectors: list[bytes], dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i8").reshape(len(vectors), dim).astype(np.float64)


def _distances(pivots: dict[int, np.ndarray]):
    """Norm and distances to all pivots of a vector's length; the origin is the pivot of lengths that have none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            norms, distances = [], []
            for v, dim in zip(b.column("vector").to_pylist(), b.column("dim").to_pylist(), strict=True):
                x = np.frombuffer(v, dtype="<i8").astype(np.float64)
                norms.append(float(np.sqrt(x @ x)))
                distances.append(np.sqrt(((pivots.get(dim, np.zeros((1, dim))) - x) ** 2).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(norms, pa.float64()), pa.array(distances, pa.list_(pa.float64()))], [*b.schema.names, "norm", "distances"])

    return measure


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most BLOCK neighbours in the order of the index, as one row each."""
    names = ["dim", "pivot", "low", "high", "norm", "ids", "vectors"]
    for b in batches:
        rows, start = b.to_pylist(), 0
        out = []
        while start < len(rows):
            end = start
            while end < len(rows) and end - start < BLOCK and (rows[end]["dim"], rows[end]["pivot"]) == (rows[start]["dim"], rows[start]["pivot"]):
                end += 1
            run = rows[start:end]
            out.append((run[0]["dim"], run[0]["pivot"], run[0]["distance"], run[-1]["distance"], max(r["norm"] for r in run), np.array([r["vec_id"] for r in run], "<i8").tobytes(), b"".join(r["vector"] for r in run)))
            start = end
        if out:
            kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _best_of_block(k: int):
    """The k best vectors of a block for each query of a batch, ties to the smaller vec_id."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                ids, dim = np.frombuffer(row["ids"], "<i8"), row["dim"]
                queries = np.array([q["vec_id"] for q in row["queries"]])
                # Whole numbers below 2 ** 53 are exact in a double.
                scores = _matrix([q["vector"] for q in row["queries"]], dim) @ _matrix([row["vectors"]], dim * len(ids)).reshape(len(ids), dim).T
                scores[queries[:, None] == ids[None, :]] = -np.inf
                order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
                top = np.take_along_axis(scores, order, axis=1)
                real = np.isfinite(top)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, order.shape[1])[real.ravel()]), pa.array(ids[order][real]), pa.array(top[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    return best


def _search(pairs: DataFrame, queries: DataFrame, index: DataFrame, batches: int, k: int) -> DataFrame:
    """The best vectors of each (query, block) pair."""
    members = pairs.join(queries.select("query", "vec_id", "vector"), "query").withColumn("batch", F.pmod(F.xxhash64("query"), F.lit(batches)))
    grouped = members.groupBy("block", "batch").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    joined = grouped.join(index.select("block", "dim", "ids", "vectors"), "block").select("dim", "ids", "vectors", "queries")
    return joined.mapInArrow(_best_of_block(k), "query_id long, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k highest inner products, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding, whose components x count as
    floor(scale * x). Vectors are compared with those of the same length.
    Those that are null or hold null or non-finite components take no part, nor
    do rows without vec_id. Rows with a query's own vec_id are no results for it,
    and exact repeats count once.
    """
    clean = written(vectors.select("vec_id", "embedding").mapInArrow(_quantised(scale), "vec_id long, vector binary, dim int").distinct(), "vectors")
    pivots: dict[int, list[bytes]] = {}
    for r in clean.orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOTS).collect():
        pivots.setdefault(r.dim, []).append(r.vector)
    measured = clean.mapInArrow(_distances({d: _matrix(v, d) for d, v in pivots.items()}), "vec_id long, vector binary, dim int, norm double, distances array<double>")

    nearest = F.array_min("distances")
    filed = measured.select("vec_id", "vector", "dim", "norm", (F.array_position("distances", nearest) - 1).cast("int").alias("pivot"), nearest.alias("distance"))
    order = ["dim", "pivot", "distance", "vec_id"]
    blocks = filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, "dim int, pivot int, low double, high double, norm double, ids binary, vectors binary")
    index = written(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    queries = written(measured.where(is_query).withColumn("query", F.monotonically_increasing_id()), "vector-queries")
    batches = max(1, -(-queries.count() // QUERY_BATCH))
    by_pivot = queries.select("query", "vec_id", "dim", F.col("norm").alias("length"), F.array_min("distances").alias("own"), F.posexplode("distances").alias("pivot", "distance"))
    annuli = index.select("block", "dim", "pivot", "low", "high", "norm")
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("distance"), F.col("distance") - F.col("high"))
    faced = by_pivot.join(annuli, ["dim", "pivot"]).withColumn("gap", gap)
    home = (F.col("gap") == 0) & (F.col("distance") == F.col("own"))

    start = written(_first(_search(faced.where(home).select("query", "block"), queries, index, batches, k), k), "nearest-first")
    last = start.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    # From |q - x| >= gap, and from |q| |x|; one more for rounding.
    bound = 1 + F.least(F.col("length") * F.col("norm"), (F.col("length") ** 2 + F.col("norm") ** 2 - F.col("gap") ** 2) / 2)
    open_pairs = faced.where(~home).join(last, "vec_id", "left").where(F.col("least").isNull() | (bound >= F.col("least")))
    rest = _search(open_pairs.select("query", "block"), queries, index, batches, k)
    found = _first(start.select("query_id", "vec_id", "score").unionByName(rest), k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vec_id."""
    return top_inner_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
