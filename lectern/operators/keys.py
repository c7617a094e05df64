"""Keyed relational building blocks shared by every job.

These are plain DataFrame compositions. Two of them exist because the
obvious one-liner does not survive skew:

* ``left_join_on_key`` keeps rows with a null key out of the join, since
  Spark would hash every null key to the same reducer.
* ``number_within`` numbers rows inside groups without putting a group in
  one task, since a single tag or talk may hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.session import work_table


def key_not_null(key: str) -> Column:
    return F.col(key).isNotNull()


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with null-key rows kept aside.

    Rows of ``left`` whose key is null match nothing, so they bypass the
    shuffle and come back with nulls in the right-hand columns.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.where(F.col(key).isNotNull()).join(right.where(F.col(key).isNotNull()), on=key, how="left")
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that orders rows by ``columns`` ascending with nulls last."""
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns])


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending, nulls last.

    Ties (rows equal in every ordering column) are resolved by the other
    columns, so the result never depends on input order. Written as an
    aggregate so hot keys are combined on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) + [c for c in rest if c not in order_by]
    packed = F.min(F.struct(nulls_last_key(order).alias("k"), F.struct(*[F.col(c) for c in rest]).alias("row")))
    return df.groupBy(*keys).agg(packed.alias("_first")).select(*keys, *[F.col(f"_first.row.{c}").alias(c) for c in rest])


def key_audit(df: DataFrame, key: str = "id") -> DataFrame:
    """Row count and the count of rows with a non-null key, in one pass."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count(F.col(key)).cast("bigint").alias("n_with_key"))


def _run_numbering(group_cols: list[str], pos_col: str, pid_col: str, seq_col: str):
    """Number the rows of each group run of one sorted partition, in Arrow batches."""

    def number(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        run_len = 0
        seq = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            for c in group_cols:
                col = pdf[c]
                prev = col.shift(1)
                same = (col == prev) | (col.isna() & prev.isna())
                starts |= ~same.to_numpy(dtype=bool)
            first = tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[0].tolist())
            starts[0] = first != prev_key
            run_ids = np.cumsum(starts)
            pos = pd.Series(np.ones(n, dtype=np.int64)).groupby(run_ids).cumsum().to_numpy()
            if not starts[0]:
                pos[run_ids == 0] += run_len
            prev_key = tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[-1].tolist())
            run_len = int(pos[-1])
            out = pdf.copy()
            out[pos_col] = pos
            out[pid_col] = np.int32(pid)
            out[seq_col] = np.arange(seq, seq + n, dtype=np.int64)
            seq += n
            yield out

    return number


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group, in ``order_cols`` order.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)``
    but without sending a whole group to one task: rows are range
    partitioned on (group, order), so a hot group spans many partitions.
    Each partition numbers its runs locally; a group that continues from
    earlier partitions gets the count of its rows there added. That
    correction table has at most one row per partition, so broadcasting it
    is bounded by the partition count, not by the data.

    The ordering must be total within a group (add a unique tiebreaker),
    and group columns must not be null.
    """
    group_cols = list(group_cols)
    pos, pid, seq = "_lpos", "_pid", "_seq"
    sort_exprs = [F.col(c).asc() for c in group_cols] + list(order_cols)
    ranged = df.repartitionByRange(num_partitions, *sort_exprs) if num_partitions else df.repartitionByRange(*sort_exprs)
    ranged = ranged.sortWithinPartitions(*sort_exprs)
    schema = T.StructType(
        df.schema.fields
        + [
            T.StructField(pos, T.LongType(), False),
            T.StructField(pid, T.IntegerType(), False),
            T.StructField(seq, T.LongType(), False),
        ]
    )
    numbered = work_table(ranged.mapInPandas(_run_numbering(group_cols, pos, pid, seq), schema), "numbered-rows")

    # Per partition: the group it starts with, and the group and run length it ends with.
    ends = numbered.groupBy(pid).agg(
        F.min_by(F.struct(*group_cols), F.col(seq)).alias("first_g"),
        F.max_by(F.struct(*[F.col(c) for c in group_cols], F.col(pos).alias("len")), F.col(seq)).alias("last"),
    )
    tails = ends.select(F.col(pid).alias("q"), F.col("last").alias("t"))
    heads = ends.select(F.col(pid).alias("p"), F.col("first_g").alias("h"))
    cond = [F.col("q") < F.col("p")] + [F.col(f"t.{c}") == F.col(f"h.{c}") for c in group_cols]
    offsets = (
        heads.join(tails, on=cond, how="inner")
        .groupBy("p", "h")
        .agg(F.sum(F.col("t.len")).alias("offset"))
        .select(F.col("p").alias("_op"), *[F.col(f"h.{c}").alias(f"_og_{c}") for c in group_cols], "offset")
    )
    match = [F.col(pid) == F.col("_op")] + [F.col(c) == F.col(f"_og_{c}") for c in group_cols]
    joined = numbered.join(F.broadcast(offsets), on=match, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(pos) + F.coalesce(F.col("offset"), F.lit(0))).cast("int").alias(out_col),
    )


def page_of(position: Column, size: int | Column) -> Column:
    """1-based page of a 1-based position for a page size."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    return (F.floor((position - 1) / size_col) + 1).cast("int")
