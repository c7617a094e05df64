"""How many requests the endpoints had in hand at the same time.

Every start adds one request and every end takes one away. The running sum
over all of them is built in three layers (seconds, hours, the whole log), so
no task sorts more than the events of one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.requests import distinct_requests
from lectern.operators.responses import distinct_responses

SECOND = 1_000_000
HOUR = 3_600 * SECOND


def _floor(at: str, unit: int):
    return F.col(at) - F.pmod(F.col(at), F.lit(unit))


def requests_in_flight(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``route, hour_start, n_requests, peak, busy_s`` of each route and UTC hour with a request in flight.

    A request is in flight from its arrival, included, until its answer left,
    excluded. Requests without an answer and answers that did not leave after
    the arrival are left out. ``busy_s`` adds up the time in flight within the hour.
    """
    asked = distinct_requests(requests).select("request_id", "route", F.unix_micros("received_at").alias("start"))
    sent = distinct_responses(responses).select("request_id", F.unix_micros("sent_at").alias("end"))
    served = asked.join(sent, "request_id").where("end > start")
    events = served.select("route", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("delta")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("delta")),
    )))
    instants = events.groupBy("route", "at").agg(F.sum("started").alias("started"), F.sum("delta").alias("delta"))

    # An empty event at each full hour gives hours in which nothing starts or ends a row of their own.
    spans = served.groupBy("route").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    hours = spans.select("route", F.explode(F.sequence(_floor("first", HOUR), F.col("last"), F.lit(HOUR))).alias("at"))
    marks = hours.select("route", "at", F.lit(0).alias("started"), F.lit(0).alias("delta"))
    instants = instants.unionByName(marks).groupBy("route", "at").agg(F.sum("started").alias("started"), F.sum("delta").alias("delta"))

    instants = instants.withColumn("second", _floor("at", SECOND)).withColumn("hour", _floor("at", HOUR))
    level = F.sum("delta").over(Window.partitionBy("route", "second").orderBy("at"))
    on_the_hour = F.col("at") == F.col("hour")
    seconds = instants.withColumn("level", level).groupBy("route", "hour", "second").agg(
        F.sum("delta").alias("delta"), F.max("level").alias("highest"),
        # In flight at some instant of the hour: those in hand when it begins, and those that start later.
        F.sum(F.when(on_the_hour, F.col("delta")).otherwise(F.col("started"))).alias("seen"),
        F.sum(F.col("delta") * (F.col("hour") + HOUR - F.col("at"))).alias("busy"),
    )
    earlier = Window.partitionBy("route", "hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("delta").over(earlier), F.lit(0))
    by_hour = seconds.withColumn("highest", F.col("highest") + before).groupBy("route", "hour").agg(
        *[F.sum(c).alias(c) for c in ("delta", "seen", "busy")], F.max("highest").alias("highest")
    )
    # One row for each hour of the log is left.
    carried = F.coalesce(F.sum("delta").over(Window.partitionBy("route").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return by_hour.withColumn("carried", carried).where("carried + seen > 0").select(
        "route", F.timestamp_micros("hour").alias("hour_start"), (F.col("carried") + F.col("seen")).alias("n_requests"),
        (F.col("carried") + F.col("highest")).alias("peak"), ((F.col("carried") * HOUR + F.col("busy")) / SECOND).alias("busy_s"),
    )
