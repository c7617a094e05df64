"""What a new catalog would change in the answers that callers get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators import recommend as rec
from lectern.operators import related as rel
from lectern.session import work_table

TALK_FIELDS = ("title", "description", "url", "image_url")


def catalog_answers(catalog: DataFrame, related: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What would be served from ``catalog`` alone for the ``wanted`` talks (``_id``): their documents, which name lists by ``list_id``, and the lists."""
    tag_lists = catalog.where(rel.has_any_topic("tags")).select(F.col("_id").alias("video_id"), "tags")
    served = rec.served_lists(tag_lists, related, catalog, wanted)
    return rec.talk_documents(catalog.join(wanted, "_id", "left_semi"), served.talks), rec.nest(served.ranked)


def _compared(old: Column, new: Column) -> Column:
    """How two recommendation lists differ: whether at all, and the numbers of talks in one of them only."""
    only = lambda a, b: F.size(F.array_except(a["_id"], b["_id"])).cast("bigint")
    return F.struct((~old.eqNullSafe(new)).alias("differ"), only(new, old).alias("n_added"), only(old, new).alias("n_dropped"))


def compare_shared_lists(rows: DataFrame, old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """The rows with ``lists``, the comparison of the lists that ``old`` and ``new`` name. Talks that share both lists are compared once."""
    rows = work_table(rows, "compared-answers")
    pairs = rows.where("old is not null and new is not null").select(F.col("old.list_id").alias("old_id"), F.col("new.list_id").alias("new_id")).distinct()
    pairs = rec.attach_lists(pairs.withColumn("list_id", F.col("old_id")), old_lists).withColumnRenamed("watch_next", "old_list")
    pairs = rec.attach_lists(pairs.withColumn("list_id", F.col("new_id")), new_lists)
    pairs = pairs.select("old_id", "new_id", _compared(F.col("old_list"), F.col("watch_next")).alias("lists"))
    same = F.col("old.list_id").eqNullSafe(F.col("old_id")) & F.col("new.list_id").eqNullSafe(F.col("new_id"))
    return rows.join(pairs, same, "left").drop("old_id", "new_id")


def answer_changes(asked: DataFrame, before: DataFrame, after: DataFrame, lists: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``idx, n_requests, status_before, status_after, changed_fields, n_added, n_dropped`` of each requested talk.

    The last three compare the two answers and are null unless both catalogs
    hold the talk. Two nulls are equal; recommendations are compared in order.
    Answers hold their ``watch_next``, or name it by ``list_id`` in ``lists`` (before, after).
    """
    old, new = (side.select(F.col("_id").alias("idx"), F.struct(*[c for c in side.columns if c != "_id"]).alias(name)) for side, name in ((before, "old"), (after, "new")))
    rows = asked.join(old, "idx", "left").join(new, "idx", "left")
    rows = compare_shared_lists(rows, *lists) if lists else rows.withColumn("lists", _compared(F.col("old.watch_next"), F.col("new.watch_next")))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in TALK_FIELDS]
    differing.append(F.when(F.col("lists.differ"), F.lit("watch_next")))
    status = {side: F.when(F.col(side).isNotNull(), 200).otherwise(404) for side in ("old", "new")}
    return rows.select(
        "idx", "n_requests", status["old"].alias("status_before"), status["new"].alias("status_after"),
        F.when(both, F.array_compact(F.array(*differing))).alias("changed_fields"),
        F.when(both, F.col("lists.n_added")).alias("n_added"), F.when(both, F.col("lists.n_dropped")).alias("n_dropped"),
    )
