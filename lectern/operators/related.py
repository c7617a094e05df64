"""The watch-next job and the related-video graph.

A talk's candidate list for an edge ``talk -> target`` is every source that
points to the same target, the talk itself included. Popular targets make
this quadratic: a target with ``d`` sources puts a ``d``-element list on
``d`` rows. The operators here therefore work on narrow ids as long as they
can and attach the lists themselves once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern import TOPICS
from lectern.operators.catalog import CATALOG_FIELDS, build_catalog, collect_tags

WATCH_NEXT_FIELDS = ("video_id",) + CATALOG_FIELDS + ("related_videos_id_list",)


def edges(related: DataFrame) -> DataFrame:
    """``video_id, related_id`` rows of the related-video file, repeats kept."""
    return related.select(F.col("id").alias("video_id"), "related_id")


def distinct_edges(related: DataFrame) -> DataFrame:
    """Distinct ``(id, related_id)`` pairs with both ends non-null."""
    return related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull()).select("id", "related_id").distinct()


def invert_edges(related: DataFrame) -> DataFrame:
    """``related_id, related_videos_id_list``: the sorted sources of each target.

    One row per distinct target, the null target included; repeated edges
    repeat the source; null sources are skipped.
    """
    return related.groupBy("related_id").agg(F.sort_array(F.collect_list("id")).alias("related_videos_id_list"))


def has_any_topic(tags_col: str = "tags", topics: Sequence[str] = TOPICS):
    """True when the tag list holds at least one topic exactly; null lists fail."""
    return F.coalesce(F.arrays_overlap(F.col(tags_col), F.array(*[F.lit(t) for t in topics])), F.lit(False))


def canonical_lists(related: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each distinct candidate list one id.

    Returns ``(target_lists, lists)``: ``related_id -> list_id`` for every
    non-null target, and ``list_id -> related_videos_id_list``. Targets with
    the same sources share a ``list_id`` (the smallest such target).
    """
    inverted = invert_edges(related.where(F.col("related_id").isNotNull()))
    lists = inverted.groupBy("related_videos_id_list").agg(F.min("related_id").alias("list_id"))
    target_lists = inverted.join(lists, "related_videos_id_list").select("related_id", "list_id")
    return target_lists, lists


def rank_lists(lists: DataFrame) -> DataFrame:
    """Add ``list_rank``, increasing in list order (element by element, a prefix first).

    A global sort of the distinct lists; the rank is only compared within
    the same evaluation, never joined on.
    """
    return lists.orderBy("related_videos_id_list").withColumn("list_rank", F.monotonically_increasing_id())


def topic_rows(talks, details, images, tags, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Distinct enriched catalog rows of talks carrying a topic tag, keyed by ``video_id``."""
    cat = build_catalog(talks, details, images, tags).withColumnRenamed("_id", "video_id")
    return cat.where(has_any_topic("tags", topics)).dropDuplicates()


def talk_list_ids(topic_ids: DataFrame, related: DataFrame, target_lists: DataFrame) -> DataFrame:
    """``video_id, list_id``: the distinct lists of each topic talk; a null-target edge gives a null id."""
    out_edges = edges(related).where(F.col("video_id").isNotNull()).join(topic_ids, "video_id", "left_semi").distinct()
    return out_edges.join(target_lists, "related_id", "left").select("video_id", "list_id").distinct()


def build_watch_next(
    talks: DataFrame,
    details: DataFrame,
    images: DataFrame,
    tags: DataFrame,
    related: DataFrame,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Watch-next rows: enriched topic talks x the candidate list of each edge, distinct.

    Equal to joining the catalog rows to every edge and to the inverted
    list of its target and then removing duplicate rows, because a row is
    (enriched talk row, list) and the two parts vary independently per
    talk. Duplicates are removed on each part separately, on narrow ids,
    and the lists are attached once.
    """
    rows = topic_rows(talks, details, images, tags, topics)
    target_lists, lists = canonical_lists(related)
    ids = talk_list_ids(rows.select("video_id").distinct(), related, target_lists)
    return (
        rows.join(ids, "video_id", "left")
        .join(lists.select("list_id", "related_videos_id_list"), "list_id", "left")
        .select(*WATCH_NEXT_FIELDS)
    )


def topic_tag_lists(talks: DataFrame, tags: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """``video_id, tags`` of every listed talk whose tags hold a topic: the talks of the watch-next table."""
    listed = talks.where(F.col("id").isNotNull()).select("id").distinct()
    lists = collect_tags(tags).where(has_any_topic("tags", topics))
    return lists.join(listed, "id", "left_semi").select(F.col("id").alias("video_id"), "tags")


def first_list_ids(tag_lists: DataFrame, related: DataFrame, wanted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The smallest candidate list of each talk as ``video_id, list_id``, and ``list_id, related_videos_id_list``.

    Lists are compared element by element, a prefix first, through their rank
    in a global sort of the distinct lists. Talks without a list have no row.
    With ``wanted`` (``_id``), only those talks get a list.
    """
    ids = tag_lists.select("video_id")
    if wanted is not None:
        ids = ids.join(wanted.select(F.col("_id").alias("video_id")), "video_id", "left_semi")
    target_lists, lists = canonical_lists(related)
    best = (
        talk_list_ids(ids, related, target_lists)
        .join(rank_lists(lists).select("list_id", "list_rank"), "list_id", "inner")
        .groupBy("video_id")
        .agg(F.min_by("list_id", "list_rank").alias("list_id"))
    )
    return best, lists.select("list_id", "related_videos_id_list")


def first_lists(tag_lists: DataFrame, related: DataFrame) -> DataFrame:
    """``video_id, tags`` with the smallest candidate list of each talk as ``related_videos_id_list``, null without one."""
    best, lists = first_list_ids(tag_lists, related)
    return (
        tag_lists.join(best, "video_id", "left")
        .join(lists, "list_id", "left")
        .select("video_id", "tags", "related_videos_id_list")
    )


def watch_next_first_list(
    talks: DataFrame,
    tags: DataFrame,
    related: DataFrame,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """``video_id, tags, related_videos_id_list``: the row the id endpoint reads per talk.

    The list is the smallest of the talk's watch-next lists. Tags are the same
    on all watch-next rows of a talk, so they are taken from the tag lists directly.
    """
    return first_lists(topic_tag_lists(talks, tags, topics), related)


def watch_next_list_sizes(related: DataFrame) -> DataFrame:
    """Per non-null target: list length, distinct sources, and the quadratic element bound."""
    return (
        related.where(F.col("related_id").isNotNull())
        .groupBy("related_id")
        .agg(F.count("id").alias("n_sources"), F.countDistinct("id").alias("n_distinct_sources"))
        .select(
            "related_id",
            F.col("n_sources").cast("bigint").alias("n_sources"),
            F.col("n_distinct_sources").cast("bigint").alias("n_distinct_sources"),
            (F.col("n_sources") * F.col("n_sources")).cast("bigint").alias("list_elements"),
        )
    )


def related_degree(related: DataFrame, talks: DataFrame) -> DataFrame:
    """Out- and in-degree over distinct non-null edges, and whether the id is listed."""
    e = distinct_edges(related)
    out_deg = e.groupBy(F.col("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("related_id").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    listed = talks.where(F.col("id").isNotNull()).select("id").distinct().withColumn("is_listed", F.lit(True))
    return (
        out_deg.join(in_deg, "id", "full_outer")
        .join(listed, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("is_listed", F.lit(False)).alias("is_listed"),
        )
    )


def co_related_pairs(related: DataFrame) -> DataFrame:
    """``id_a < id_b`` sharing at least one target, with the number of distinct shared targets.

    The pairs of one target are generated per target; a popular target's
    pairs are the output itself. Adaptive execution splits a hot target
    over several tasks in the self join.
    """
    e = distinct_edges(related)
    a = e.select(F.col("id").alias("id_a"), "related_id")
    b = e.select(F.col("id").alias("id_b"), "related_id")
    return (
        a.join(b, "related_id")
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_shared"))
    )


def reciprocal_edges(related: DataFrame) -> DataFrame:
    """Pairs ``a < b`` with edges both ways."""
    e = distinct_edges(related).where(F.col("id") != F.col("related_id"))
    fwd = e.where(F.col("id") < F.col("related_id")).select(F.col("id").alias("id_a"), F.col("related_id").alias("id_b"))
    back = e.where(F.col("id") > F.col("related_id")).select(F.col("related_id").alias("id_a"), F.col("id").alias("id_b"))
    return fwd.join(back, ["id_a", "id_b"], "left_semi")
