"""Inner-product search against the full score matrix."""

import math

import numpy as np
from pyspark.sql import functions as F

from lectern.llm import nearest


def brute_force(rows, k=5):
    clean = {(i, tuple(math.floor(256 * float(x)) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in sorted(x for x in clean if x[0] % 50 == 0):
        scores = sorted({(-sum(x * y for x, y in zip(a, b)), i) for i, b in clean if i != q and len(a) == len(b)})
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_small_tables(spark, medium_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, medium_dir).collect())) == brute_force(rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).astype("f4").tolist()) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0]) for i in range(300, 420)] + [(100, rows[100][1]), (50_000, [0.5]), (7, [0.25]), (None, [1.0, 1.0, 1.0])]
    rows += [(600, None), (650, [1.0, None, 2.0]), (700, [float("nan"), 1.0, 1.0]), (750, [float("inf"), 1.0, 1.0]), (800, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("pivot", F.lit("x"))
    assert sorted(map(tuple, nearest.top_inner_products(table, F.col("vec_id") % 50 == 0).collect())) == brute_force(rows)
    assert nearest.top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
