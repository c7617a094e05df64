"""Every version of each catalog document, with the time it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.catalog import CATALOG_FIELDS, catalog_changes
from lectern.session import work_table

HISTORY_FIELDS = ("_id", "version", "valid_from", "valid_to", *CATALOG_FIELDS)


def first_versions(stored: DataFrame) -> DataFrame:
    """The history of a store that was never recorded: one version of each document, since an unknown time."""
    never = F.lit(None).cast("timestamp")
    return stored.select("_id", F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"), *CATALOG_FIELDS)


def next_history(history: DataFrame, catalog: DataFrame, run_at: datetime) -> DataFrame:
    """The history after ``catalog`` (one row per ``_id``) replaced the documents of the store at ``run_at``.

    A changed document closes its open version and opens the next one. Talks
    that the catalog no longer lists keep their open version, since the store
    deletes nothing. A catalog without changes leaves the history as it is.
    """
    at = F.lit(run_at).cast("timestamp")
    current = history.where("valid_to is null")
    changed = catalog_changes(catalog, current).where("change in ('insert', 'update')").select("_id")
    changed = changed.join(current.select("_id", F.col("version").alias("before")), "_id", "left")
    changed = work_table(changed, "changed-documents")
    closed = history.join(changed.select("_id", F.lit(True).alias("changed")), "_id", "left")
    closed = closed.withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("changed"), at).otherwise(F.col("valid_to")))
    opened = catalog.join(changed, "_id").select(
        "_id", (F.coalesce("before", F.lit(0)) + 1).alias("version"), at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *CATALOG_FIELDS
    )
    return closed.select(*HISTORY_FIELDS).unionByName(opened)
