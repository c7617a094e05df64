"""Graph jobs checked against plain-Python versions on small graphs."""

import os
import re

import numpy as np
import pytest

from lectern.operators import graph
from tests.conftest import data_dirs


def _edges(spark, source_dir):
    df = spark.read.parquet(os.path.join(source_dir, "related_videos.parquet")).select("id", "related_id")
    return df, [(r.id, r.related_id) for r in df.collect() if r.id is not None and r.related_id is not None]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in groups.values() for x in m}


@pytest.mark.parametrize("source_dir", data_dirs())
def test_components_match_union_find(spark, source_dir):
    df, edges = _edges(spark, source_dir)
    got = {r.id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def test_components_on_chains_and_stars(spark):
    # Made-up graph: a long chain (many rounds), a star, a self edge and a pair.
    rows = [(str(i), str(i + 1)) for i in range(100, 140)] + [("s", f"t{i}") for i in range(10)]
    rows += [("x", "x"), ("y", "z"), ("z", "y"), (None, "q"), ("q", None)]
    df = spark.createDataFrame(rows, "id string, related_id string")
    got = {r.id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == _components([(a, b) for a, b in rows if a is not None and b is not None])


@pytest.mark.parametrize("source_dir", data_dirs())
def test_pagerank_matches_power_iteration(spark, source_dir):
    df, edges = _edges(spark, source_dir)
    got = {r.id: r.score for r in graph.pagerank(df).collect()}
    pairs = sorted({(a, b) for a, b in edges if a != b})
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in pairs:
        out[ix[a]] += 1
    src = np.array([ix[a] for a, _ in pairs])
    dst = np.array([ix[b] for _, b in pairs])
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        np.add.at(c, dst, s[src] / out[src])
        new = 0.15 / n + 0.85 * (c + s[out == 0].sum() / n)
        if np.abs(new - s).sum() < 1e-15:
            s = new
            break
        s = new
    assert set(got) == set(nodes)
    assert max(abs(got[k] - s[ix[k]]) / s[ix[k]] for k in nodes) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_hops_on_made_up_graph(spark):
    rows = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "a"), ("e", "a"), ("b", "b"), ("b", None), ("c", "d")]
    df = spark.createDataFrame(rows, "id string, related_id string")
    got = {r.id: r.hops for r in graph.hops_from(df, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2}
    alone = {r.id: r.hops for r in graph.hops_from(df, "zz").collect()}
    assert alone == {"zz": 0}


def test_pagerank_rounds_leave_the_edges_in_place(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more scores than a broadcast takes
    try:
        links = graph._links_by_source(spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "id string, related_id string"))
        ranks = links.groupBy(links.src.alias("id")).count().selectExpr("id", "count AS out", "1.0D AS score").checkpoint()
        received = graph._received(links, ranks)
        plan = received._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"hashpartitioning\(src#\d+, \d+\), ENSURE_REQUIREMENTS", plan)) == 1  # only the scores are moved to the edges
        assert {r.id: r.received for r in received.collect()} == {"a": 1.0, "b": 0.5, "c": 0.5}
        links.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
