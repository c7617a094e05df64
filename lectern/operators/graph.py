"""Iterative algorithms on the related-video graph.

Each round is one DataFrame step; the state is cut from its lineage with
``checkpoint()`` (into the session's checkpoint folder) so plans stay small
and a lost executor only costs the current round. The driver only sees
one number per round, to decide whether to go on.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern import HOME_TALK_ID
from lectern.session import checkpoint_root


def _ready(df: DataFrame) -> None:
    checkpoint_root(df.sparkSession)


def undirected_edges(related: DataFrame) -> DataFrame:
    """Distinct ``(a, b)`` with ``a < b`` for every non-self edge, direction ignored."""
    e = related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull())
    return (
        e.select(F.least("id", "related_id").alias("a"), F.greatest("id", "related_id").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("m").alias("a"), F.col("v").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lower = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    centers = m.select(F.col("m").alias("a"), F.col("u").alias("b"))
    return spokes.unionByName(centers).where(F.col("a") != F.col("b")).distinct()


def connected_components(related: DataFrame) -> DataFrame:
    """``id, component_id, component_size`` with the smallest id of each component as its id.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    until the edge set stops changing; then every node points at its
    component's smallest node. A round is a few aggregations and joins on
    node ids; a hub's neighbours are combined on the map side.
    """
    _ready(related)
    e = undirected_edges(related).checkpoint()
    ends = related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull())
    nodes = ends.select("id").unionByName(ends.select(F.col("related_id").alias("id"))).distinct()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint()
        moved = (
            nxt.select("a", "b", F.lit(1).alias("x"))
            .join(e.select("a", "b", F.lit(1).alias("y")), ["a", "b"], "full_outer")
            .where(F.col("x").isNull() | F.col("y").isNull())
            .limit(1)
            .count()
        )
        e = nxt
        if moved == 0:
            break
    labels = nodes.join(e.select(F.col("b").alias("id"), F.col("a").alias("component_id")), "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component_id").select("id", "component_id", "component_size")


def _links_by_source(related: DataFrame) -> DataFrame:
    """Distinct non-self edges ``src, dst``, laid out by source on the executors' disks. A checkpoint would lose that layout."""
    parts = int(related.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull() & (F.col("id") != F.col("related_id")))
        .select(F.col("id").alias("src"), F.col("related_id").alias("dst"))
        .distinct()
        .repartition(parts, "src")
        .persist(StorageLevel.DISK_ONLY)
    )


def _received(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``id, received``: the shares of score that each node gets over its links."""
    passed = ranks.where("out is not null").select(F.col("id").alias("src"), (F.col("score") / F.col("out")).alias("share"))
    return links.join(passed, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))


def pagerank(
    related: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
) -> DataFrame:
    """``id, score``: PageRank with dangling nodes spreading their score evenly.

    Edges are distinct non-self pairs; scores start at 1/N and are iterated
    until no score changes by more than the share ``tolerance`` of itself. Edges are
    partitioned by source once and stay there, so a round moves only scores and
    what the nodes receive.
    """
    _ready(related)
    links = _links_by_source(related)
    sources = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    nodes = sources.join(links.select(F.col("dst").alias("id")).distinct(), "id", "full_outer").checkpoint()
    n, dangling = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out").isNull())).first()
    ranks = nodes.select("id", "out", F.lit(1.0 / max(n, 1)).alias("score"))
    dangling_mass, change = dangling / max(n, 1), float("inf") if n else 0.0
    while change >= tolerance:
        base = (1.0 - damping) / n + damping * dangling_mass / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        nxt = ranks.withColumnRenamed("score", "old").join(_received(links, ranks), "id", "left")
        nxt = nxt.select("id", "out", score.alias("score"), "old").checkpoint()
        change, dangling_mass = nxt.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("score"))), F.lit(0.0)),
        ).first()
        ranks = nxt.drop("old")
    links.unpersist()
    return ranks.select("id", "score")


def hops_from(related: DataFrame, start: str = HOME_TALK_ID) -> DataFrame:
    """``id, hops``: least number of directed related-video links from ``start``.

    Breadth-first: each round follows the edges out of the newest
    frontier and keeps targets not reached before.
    """
    _ready(related)
    spark = related.sparkSession
    e = (
        related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull())
        .select(F.col("id").alias("src"), F.col("related_id").alias("id"))
        .distinct()
        .repartition("src")
        .checkpoint()
    )
    reached = spark.range(1).select(F.lit(start).alias("id"), F.lit(0).alias("hops")).checkpoint()
    frontier = reached.select("id")
    for k in count(1):
        nxt = (
            frontier.select(F.col("id").alias("src"))
            .join(e, "src")
            .select("id")
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt.select("id", F.lit(k).alias("hops"))).checkpoint()
        frontier = nxt
    return reached.select("id", F.col("hops").cast("int").alias("hops"))
