"""How fast the endpoints answered, and how much they sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.requests import distinct_requests
from lectern.functions.text import utc_day
from lectern.operators.keys import number_within
from lectern.operators.recommend import ServedLists, shared_lists

PERCENTILES = (50, 95, 99)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One answer for each request id; copies are equal."""
    return responses.select("request_id", "sent_at", "response_bytes").dropDuplicates(["request_id"])


def response_micros() -> Column:
    return F.unix_micros("sent_at") - F.unix_micros("received_at")


def response_times(requests: DataFrame, responses: DataFrame, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Requests, missing answers, exact percentiles of the response time and bytes sent, by route and UTC day.

    A percentile is the response time at a rank of its group. The ranks come
    from a range-partitioned sort, so no day of a busy route is one task.
    """
    asked = distinct_requests(requests).select("request_id", "route", utc_day(F.col("received_at")).alias("day"), "received_at")
    rows = asked.join(distinct_responses(responses), "request_id", "left")
    rows = rows.select("request_id", "route", "day", response_micros().alias("micros"), F.col("sent_at").isNotNull().alias("answered"), "response_bytes")
    totals = rows.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("answered")).alias("n_unanswered"), F.count("micros").alias("n"),
        (F.max("micros") / 1000).alias("max_ms"), F.sum("response_bytes").alias("total_bytes"), F.max("response_bytes").alias("max_bytes"),
    )
    timed = rows.where("micros is not null").select("route", "day", "micros", "request_id")
    placed = number_within(timed, ["route", "day"], [F.col("micros").asc(), F.col("request_id").asc()])
    at = {p: F.col("position") == F.expr(f"({p} * n + 99) div 100") for p in percentiles}
    wanted = placed.join(totals.select("route", "day", "n"), ["route", "day"]).where(F.array_contains(F.array(*at.values()), True))
    ranks = wanted.groupBy("route", "day").agg(*[(F.max(F.when(hit, F.col("micros"))) / 1000).alias(f"p{p}_ms") for p, hit in at.items()])
    return totals.join(ranks, ["route", "day"], "left").select(
        "route", "day", "n_requests", "n_unanswered", *[f"p{p}_ms" for p in percentiles], "max_ms", "total_bytes", "max_bytes"
    )


def response_time_by_list_length(answered: DataFrame, responses: DataFrame, ranked: DataFrame | ServedLists) -> DataFrame:
    """``n_recommendations, n_answers, n_talks, avg_ms, avg_bytes`` of the found talks, by the length of their served list."""
    lists = shared_lists(ranked)
    lengths = lists.talks.join(lists.ranked.groupBy("list_id").agg(F.count(F.lit(1)).alias("length")), "list_id").select(F.col("video_id").alias("idx"), "length")
    rows = answered.join(distinct_responses(responses), "request_id")
    # Sums for each talk first: a talk that many ask for is one row afterwards.
    talks = rows.groupBy("idx").agg(
        F.count(F.lit(1)).alias("n"), F.sum(response_micros()).alias("micros"), F.sum("response_bytes").alias("bytes"), F.count("response_bytes").alias("sized")
    )
    return talks.join(lengths, "idx", "left").groupBy(F.coalesce("length", F.lit(0)).cast("int").alias("n_recommendations")).agg(
        F.sum("n").alias("n_answers"), F.count(F.lit(1)).alias("n_talks"),
        (F.sum("micros") / F.sum("n") / 1000).alias("avg_ms"), F.try_divide(F.sum("bytes"), F.sum("sized")).alias("avg_bytes"),
    )
