"""Caller sessions: runs of requests with no gap above a limit, split without hot-key tasks.

A caller's requests are ordered by time; a session starts at the first
request and after every gap longer than ``gap``. A window per caller would
put one busy caller (a shared gateway key can make a tenth of all traffic)
in one task, so instead the rows are range partitioned on (caller, time):
a busy caller spans many partitions, each partition marks its session
starts locally, and only each partition's first run, which may continue a
session from the partition before, is resolved through a table with one
row per partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.session import work_table

SESSION_GAP_S = 30 * 60


def _mark_sessions(key_col: str, t_col: str, gap_us: int):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first = True
        in_head = True
        prev_key = None
        prev_t = 0
        cur_start = 0
        seq = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = pdf[key_col].to_numpy(dtype=object)
            ts = pdf[t_col].to_numpy(dtype=np.int64)
            brk = np.zeros(n, dtype=bool)
            if n > 1:
                brk[1:] = (keys[1:] != keys[:-1]) | ((ts[1:] - ts[:-1]) > gap_us)
            if not first:
                brk[0] = (keys[0] != prev_key) or (ts[0] - prev_t > gap_us)
            head = np.zeros(n, dtype=bool)
            if in_head:
                stop = int(np.argmax(brk)) if brk.any() else n
                head[:stop] = True
                in_head = not brk.any()
            mark = brk.copy()
            if first:
                mark[0] = True
            pos = np.where(mark, np.arange(n), -1)
            last = np.maximum.accumulate(pos)
            start = np.where(last >= 0, ts[np.clip(last, 0, None)], cur_start)
            out = pdf.copy()
            out["_pid"] = np.int32(pid)
            out["_seq"] = np.arange(seq, seq + n, dtype=np.int64)
            out["_head"] = head
            out["_start"] = start.astype(np.int64)
            seq += n
            first = False
            prev_key, prev_t, cur_start = keys[-1], int(ts[-1]), int(start[-1])
            yield out

    return run


def assign_sessions(events: DataFrame, key_col: str, time_col: str, tiebreak: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Add ``session_start`` (a timestamp) to every event.

    ``events`` needs a non-null ``key_col``, a timestamp ``time_col`` and a
    unique ``tiebreak`` column to make the order total.
    """
    gap_us = gap_s * 1_000_000
    rows = events.withColumn("_t", F.unix_micros(F.col(time_col)))
    order = [F.col(key_col).asc(), F.col("_t").asc(), F.col(tiebreak).asc()]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType(
        rows.schema.fields
        + [
            T.StructField("_pid", T.IntegerType(), False),
            T.StructField("_seq", T.LongType(), False),
            T.StructField("_head", T.BooleanType(), False),
            T.StructField("_start", T.LongType(), False),
        ]
    )
    marked = work_table(ranged.mapInPandas(_mark_sessions(key_col, "_t", gap_us), schema), "marked-sessions")

    ends = marked.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key_col).alias("k"), F.col("_t").alias("t")), F.col("_seq")).alias("f"),
        F.max_by(
            F.struct(F.col(key_col).alias("k"), F.col("_t").alias("t"), F.col("_start").alias("s"), F.col("_head").alias("h")),
            F.col("_seq"),
        ).alias("l"),
    )
    prev = ends.select((F.col("_pid") + 1).alias("_pid"), F.col("l").alias("pl"))
    linked = ends.join(prev, "_pid", "left").withColumn(
        "cont", F.coalesce((F.col("f.k") == F.col("pl.k")) & (F.col("f.t") - F.col("pl.t") <= F.lit(gap_us)), F.lit(False))
    )
    # Start known at the end of each partition (null: it continues a session begun earlier).
    linked = linked.withColumn(
        "v", F.when(~F.col("l.h"), F.col("l.s")).when(~F.col("cont"), F.col("f.t"))
    ).withColumn("h0", F.when(~F.col("cont"), F.col("f.t")))
    w = Window.partitionBy(F.col("l.k")).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    resolved = linked.withColumn("end_start", F.last("v", ignorenulls=True).over(w))
    carried = resolved.select((F.col("_pid") + 1).alias("_pid"), F.col("end_start").alias("carried"))
    heads = resolved.join(carried, "_pid", "left").select(
        F.col("_pid").alias("_hp"), F.coalesce("h0", "carried").alias("head_start")
    )
    joined = marked.join(F.broadcast(heads), F.col("_pid") == F.col("_hp"), "left")
    start = F.when(F.col("_head"), F.col("head_start")).otherwise(F.col("_start"))
    return joined.select(*events.columns, F.timestamp_micros(start).alias("session_start"))


def caller_sessions(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """``client_key, session_start, session_end, n_requests, n_talks`` from distinct requests.

    ``events`` holds ``request_id, client_key, received_at, idx`` (``idx``
    null for anything but an id request with an id).
    """
    tagged = assign_sessions(events.where(F.col("client_key").isNotNull()), "client_key", "received_at", "request_id", gap_s)
    return tagged.groupBy("client_key", "session_start").agg(
        F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.countDistinct("idx").cast("bigint").alias("n_talks"),
    )
