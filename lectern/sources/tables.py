"""Named input tables of a catalog run.

Every input is selected by column name and every talk column is a string,
as the raw exports deliver it. Extra columns in a file are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import join_path

TALK_COLUMNS = ("id", "slug", "speakers", "title", "url")
DETAIL_COLUMNS = ("id", "description", "duration", "publishedAt")
IMAGE_COLUMNS = ("id", "url")
TAG_COLUMNS = ("id", "tag")
EDGE_COLUMNS = ("id", "related_id")
REQUEST_COLUMNS = ("request_id", "received_at", "logged_at", "route", "client_key", "body", "event_idx")
RESPONSE_COLUMNS = ("request_id", "sent_at", "response_bytes")
CATALOG_COLUMNS = (
    "_id", "slug", "speakers", "title", "url", "description", "duration", "publishedAt", "image_url", "tags",
)


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return join_path(source_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(source_dir, name, fmt))


def as_strings(df: DataFrame, columns) -> DataFrame:
    """Select columns by name, each as a nullable string."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


@dataclass(frozen=True)
class TalkInputs:
    """The five raw talk exports of one run."""

    talks: DataFrame
    details: DataFrame
    images: DataFrame
    tags: DataFrame
    related: DataFrame


def load_inputs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> TalkInputs:
    """Read the five talk exports stored as ``<name>.<fmt>`` under ``source_dir``."""
    return TalkInputs(
        talks=as_strings(read_table(spark, source_dir, "talks", fmt), TALK_COLUMNS),
        details=as_strings(read_table(spark, source_dir, "talk_details", fmt), DETAIL_COLUMNS),
        images=as_strings(read_table(spark, source_dir, "talk_images", fmt), IMAGE_COLUMNS),
        tags=as_strings(read_table(spark, source_dir, "talk_tags", fmt), TAG_COLUMNS),
        related=as_strings(read_table(spark, source_dir, "related_videos", fmt), EDGE_COLUMNS),
    )


def load_requests(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw endpoint event log."""
    return read_table(spark, source_dir, "api_requests", fmt).select(*REQUEST_COLUMNS)


def load_responses(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The log of the endpoints' answers."""
    return read_table(spark, source_dir, "api_responses", fmt).select(*RESPONSE_COLUMNS)


def load_stored_catalog(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The keyed document store as it was before this run."""
    return read_table(spark, source_dir, "stored_catalog", fmt).select(*CATALOG_COLUMNS)
