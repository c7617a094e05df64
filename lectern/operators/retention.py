"""How many callers come back in the weeks after their first request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import utc_day


def caller_retention(requests: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, n_callers, share`` of callers by the week (from Monday, UTC) of their first request.

    A cohort has a row for every week up to the last one with any caller, with
    0 where nobody came back. Repeated and late rows of the log change nothing.
    """
    week = F.trunc(utc_day(F.col("received_at")), "week")
    active = requests.where("client_key is not null").select("client_key", week.alias("week"))
    # A caller is reduced to its weeks before the shuffle, however many requests it made.
    callers = active.groupBy("client_key").agg(F.sort_array(F.collect_set("week")).alias("weeks"))
    later = F.explode("weeks").alias("week")
    counts = callers.select(F.col("weeks")[0].alias("cohort_week"), later).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_callers"))
    cohorts = counts.where("week = cohort_week").select("cohort_week", F.col("n_callers").alias("size"))
    last = active.agg(F.max("week")).scalar()
    weeks = cohorts.select("*", F.explode(F.sequence(F.lit(0), (F.date_diff(last, "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    counts = counts.select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "n_callers")
    n_callers = F.coalesce("n_callers", F.lit(0))
    return weeks.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", n_callers.alias("n_callers"), (n_callers / F.col("size")).alias("share")
    )
