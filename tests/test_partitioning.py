"""Skew-proof operators give the same answer whatever the partitioning, hot groups included."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.operators.keys import first_per_key, number_within
from lectern.operators.sessions import assign_sessions


def _hot_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.4 else f"g{rng.randrange(50)}"
        rows.append((group, f"{rng.randrange(10**6):07d}-{i}", rng.randrange(5)))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16, 64])
def test_number_within_equals_row_number(spark, partitions):
    df = spark.createDataFrame(_hot_rows(), "g string, k string, s int")
    got = number_within(df, ["g"], [F.col("s").desc(), F.col("k").asc()], num_partitions=partitions)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(F.col("s").desc(), "k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_number_within_two_group_columns(spark):
    rows = [(a, b, f"{i:05d}") for i, (a, b) in enumerate((x % 3, y % 2) for x, y in zip(range(500), range(7, 507)))]
    df = spark.createDataFrame(rows, "a int, b int, k string")
    got = number_within(df, ["a", "b"], [F.col("k").asc()], num_partitions=9)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("a", "b").orderBy("k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_first_per_key_orders_nulls_last(spark):
    rows = [("1", None, "b"), ("1", "a", None), ("1", "a", "c"), ("2", None, None), ("2", None, "x")]
    df = spark.createDataFrame(rows, "k string, x string, y string")
    got = {r.k: (r.x, r.y) for r in first_per_key(df, "k", ["x", "y"]).collect()}
    assert got == {"1": ("a", "c"), "2": (None, "x")}


def _sessions_by_pandas(pdf, gap_s):
    out = {}
    for key, g in pdf.sort_values(["client_key", "received_at", "request_id"]).groupby("client_key"):
        start, prev = None, None
        for r in g.itertuples():
            if prev is None or (r.received_at - prev).total_seconds() > gap_s:
                start = r.received_at
            out[r.request_id] = start
            prev = r.received_at
    return out


@pytest.mark.parametrize("partitions", [1, 5, 32])
def test_sessions_independent_of_partitioning(spark, partitions):
    rng = random.Random(3)
    base = pd.Timestamp("2026-01-01T00:00:00")
    rows, t = [], {}
    for i in range(4000):
        key = "gateway" if rng.random() < 0.5 else f"k{rng.randrange(40)}"
        t[key] = t.get(key, base) + pd.Timedelta(seconds=rng.choice([5, 60, 900, 1800, 1801, 4000]))
        rows.append((i, key, t[key].to_pydatetime()))
    df = spark.createDataFrame(rows, "request_id bigint, client_key string, received_at timestamp")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.request_id: r.session_start for r in assign_sessions(df, "client_key", "received_at", "request_id", 1800).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = _sessions_by_pandas(pd.DataFrame(rows, columns=["request_id", "client_key", "received_at"]), 1800)
    assert {k: pd.Timestamp(v) for k, v in got.items()} == {k: pd.Timestamp(v) for k, v in want.items()}
