"""The catalog job: talk list + details + images + tags -> catalog documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.keys import first_per_key, left_join_on_key

TALK_FIELDS = ("slug", "speakers", "title", "url")
DETAIL_FIELDS = ("description", "duration", "publishedAt")
CATALOG_FIELDS = TALK_FIELDS + DETAIL_FIELDS + ("image_url", "tags")


def collect_tags(tags: DataFrame) -> DataFrame:
    """``id, tags``: each non-null id's tags, repeats kept, nulls skipped, sorted.

    An id whose tags are all null gets an empty list. The list is sorted so
    equal bags compare equal.
    """
    return (
        tags.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )


def _talk_rows(talks: DataFrame) -> DataFrame:
    return talks.select(F.col("id").alias("_id"), *TALK_FIELDS)


def _detail_rows(details: DataFrame) -> DataFrame:
    return details.where(F.col("id").isNotNull()).select(F.col("id").alias("_id"), *DETAIL_FIELDS)


def _image_rows(images: DataFrame) -> DataFrame:
    return images.where(F.col("id").isNotNull()).select(F.col("id").alias("_id"), F.col("url").alias("image_url"))


def _tag_lists(tags: DataFrame) -> DataFrame:
    return collect_tags(tags).withColumnRenamed("id", "_id")


def build_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame) -> DataFrame:
    """Every talk-list row enriched with its details, image and tag list.

    Left joins on the exact id string: a talk with several detail or image
    rows appears once per combination, a talk without them keeps nulls, and
    rows with a null id are kept with nothing attached. The one-row-per-id
    tag list is joined first, so the fan-out joins come last.
    """
    rows = left_join_on_key(_talk_rows(talks), _tag_lists(tags), "_id")
    rows = left_join_on_key(rows, _detail_rows(details), "_id")
    rows = left_join_on_key(rows, _image_rows(images), "_id")
    return rows.select("_id", *CATALOG_FIELDS)


def keyed_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame) -> DataFrame:
    """The catalog with one row per non-null ``_id``, as the keyed store holds it.

    The row kept is the first of the talk's catalog rows ordered by slug,
    speakers, title, url, description, duration, publishedAt, image_url
    (nulls last). Those rows are the cross product of the talk's list
    rows, detail rows and image rows, so the first of them is the first
    list row joined to the first detail row and the first image. Each side
    is reduced to one row per id before the joins, and the fan-out is
    never built.
    """
    first_talk = first_per_key(_talk_rows(talks).where(F.col("_id").isNotNull()), "_id", TALK_FIELDS)
    first_detail = first_per_key(_detail_rows(details), "_id", DETAIL_FIELDS)
    first_image = first_per_key(_image_rows(images), "_id", ("image_url",))
    return (
        first_talk.join(first_detail, "_id", "left")
        .join(first_image, "_id", "left")
        .join(_tag_lists(tags), "_id", "left")
        .select("_id", *CATALOG_FIELDS)
    )


def catalog_changes(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``_id, change``: how each key moves from the stored catalog to the new one.

    ``insert`` when only new, ``stale`` when only stored (the store keeps
    it), ``unchanged`` when every field is equal (null equals null, tags
    compared as bags), otherwise ``update``.
    """
    n = new.select("_id", *[F.col(c).alias(f"n_{c}") for c in CATALOG_FIELDS], F.lit(True).alias("in_new"))
    s = stored.select("_id", *[F.col(c).alias(f"s_{c}") for c in CATALOG_FIELDS], F.lit(True).alias("in_stored"))
    both = n.join(s, "_id", "full_outer")
    same = F.lit(True)
    for c in CATALOG_FIELDS:
        if c == "tags":
            same = same & F.sort_array(F.col("n_tags")).eqNullSafe(F.sort_array(F.col("s_tags")))
        else:
            same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"s_{c}"))
    change = (
        F.when(F.col("in_stored").isNull(), F.lit("insert"))
        .when(F.col("in_new").isNull(), F.lit("stale"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return both.select("_id", change.alias("change"))
