"""Tables and storage shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import work_path
from lectern.sources.tables import read_table


#: Folders of the tables written so far for the innermost ``result_only``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, source_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared work folder.

    A table that several later steps read is computed once, and a lost
    executor costs none of it.
    """
    path = work_path(df.sparkSession, name)
    on_the_way = _on_the_way.get()
    if on_the_way is not None:
        on_the_way.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def result_only(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows that ``make`` returns as a table, without the tables that ``written`` made on the way.

    Those are removed as soon as the result is stored, so a job of many steps
    holds the tables of one step at a time. Nothing else may read them.
    """
    made: list[str] = []
    token = _on_the_way.set(made)
    try:
        result = make()
    finally:
        _on_the_way.reset(token)
    table = written(result, name)
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return table


def hex_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


#: Rows up to which a table is sent to every executor instead of being shuffled.
BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The table, marked for a broadcast join if a count shows that it is small. Joins with it are right either way."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table
