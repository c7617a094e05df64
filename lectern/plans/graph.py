"""Graph jobs over the related-video edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern import HOME_TALK_ID
from lectern.operators import graph
from lectern.sources.tables import load_inputs


def related_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of the related-video graph, direction ignored."""
    return graph.connected_components(load_inputs(spark, source_dir).related)


def related_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every talk in the related-video graph."""
    return graph.pagerank(load_inputs(spark, source_dir).related)


def hops_from_home_talk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least number of links from the home-screen talk to every reachable talk."""
    return graph.hops_from(load_inputs(spark, source_dir).related, HOME_TALK_ID)


# Reference SQL (DuckDB) over views named after the input tables.

HOPS_FROM_HOME_TALK_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT id AS src, related_id AS dst FROM related_videos WHERE id IS NOT NULL AND related_id IS NOT NULL
),
bfs(id, hops) AS (
  SELECT '{HOME_TALK_ID}', 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.id WHERE b.hops < 40
)
SELECT id, min(hops)::INTEGER AS hops FROM bfs GROUP BY id"""
