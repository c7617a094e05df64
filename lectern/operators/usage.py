"""Analytics over the endpoint event log: traffic, errors, popularity, searches and callers.

Every report counts each request once: redelivered copies are exact
copies, so the log is de-duplicated on ``request_id`` first. Days and hours
are UTC.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern import CLIENT_PAGE_SIZE
from lectern.functions.requests import BY_ID, BY_TAG, distinct_requests, id_status, parse_id_requests
from lectern.functions.text import delay_seconds, normalize_tag, utc_day

LATE_AFTER_S = 2 * 3600
CLICK_WINDOW_S = 600


def is_late(received: str = "received_at", logged: str = "logged_at"):
    return delay_seconds(F.col(logged), F.col(received)) > F.lit(float(LATE_AFTER_S))


def late_arrivals(requests: DataFrame) -> DataFrame:
    """``day, n_requests, n_late, max_delay_s`` per UTC day of ``received_at``."""
    rows = distinct_requests(requests).select(
        utc_day(F.col("received_at")).alias("day"),
        delay_seconds(F.col("logged_at"), F.col("received_at")).alias("delay"),
        is_late().alias("late"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("late"), True)).cast("bigint").alias("n_late"),
        F.max("delay").cast("double").alias("max_delay_s"),
    )


def delay_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per route and day (rank error 1/accuracy).

    The ranks asked for lie half a hundredth lower: the value returned is the first at or
    past its rank, which in small groups is up to a row further.
    """
    rows = distinct_requests(requests).select(
        "route", utc_day(F.col("received_at")).alias("day"),
        delay_seconds(F.col("logged_at"), F.col("received_at")).alias("delay"),
    )
    q = rows.groupBy("route", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.percentile_approx("delay", [0.495, 0.945], accuracy).alias("q"),
    )
    return q.select("route", "day", "n_requests", F.col("q")[0].cast("double").alias("p50_s"),
                    F.col("q")[1].cast("double").alias("p95_s"))


def successful_id_requests(requests: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Distinct id requests answered with 200: ``request_id, received_at, client_key, idx``."""
    return id_status(parse_id_requests(requests), catalog_ids).where(F.col("status_code") == 200).select(
        "request_id", "received_at", "client_key", "idx"
    )


def approx_distinct_clients(successful: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct callers per requested talk (HyperLogLog, relative error ``rsd``).

    The sketches grow with the callers they hold, so a talk that few open takes a few bytes.
    """
    registers = ceil(2 * log2(1.04 / rsd))
    callers = F.hll_sketch_estimate(F.hll_sketch_agg("client_key", registers))
    return successful.groupBy("idx").agg(F.round(F.coalesce(callers, F.lit(0))).cast("double").alias("n_clients_est"))


def talk_popularity(successful: DataFrame) -> DataFrame:
    """``day, idx, n_requests, n_clients`` from successful id requests."""
    return successful.groupBy(utc_day(F.col("received_at")).alias("day"), "idx").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.countDistinct("client_key").cast("bigint").alias("n_clients"),
    )


def most_requested_daily(successful: DataFrame, keyed: DataFrame, top: int = 10) -> DataFrame:
    """Top talks per day by successful requests, then id; with the talk's title."""
    counts = successful.groupBy(utc_day(F.col("received_at")).alias("day"), "idx").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests")
    )
    w = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("idx").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    titles = keyed.select(F.col("_id").alias("idx"), "title")
    return ranked.join(titles, "idx", "left").select("day", F.col("rank").cast("int").alias("rank"), "idx", "title", "n_requests")


def unknown_ids(requests: DataFrame, catalog_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids answered with 404: how often, by how many callers, when, and whether the store still holds them."""
    missing = id_status(parse_id_requests(requests), catalog_ids).where(F.col("status_code") == 404)
    stats = missing.groupBy("idx").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.countDistinct("client_key").cast("bigint").alias("n_clients"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )
    in_store = stored.select(F.col("_id").alias("idx"), F.lit(True).alias("in_store"))
    return stats.join(in_store, "idx", "left").select(
        "idx", "n_requests", "n_clients", "first_at", "last_at", F.coalesce("in_store", F.lit(False)).alias("in_store")
    )


def client_activity(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per caller key: requests by route, errors (status 500) and first and last request time."""
    rows = distinct_requests(requests).where(F.col("client_key").isNotNull()).select(
        "request_id", "client_key", "route", "received_at"
    )
    flagged = rows.join(statuses.select("request_id", "status_code"), "request_id", "left")
    return flagged.groupBy("client_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("route") == BY_ID, True)).cast("bigint").alias("n_by_id"),
        F.count(F.when(F.col("route") == BY_TAG, True)).cast("bigint").alias("n_by_tag"),
        F.count(F.when(F.col("status_code") == 500, True)).cast("bigint").alias("n_errors"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )


def tag_trends(parsed_tags: DataFrame, top: int = 20) -> DataFrame:
    """The most searched normalised tags of each day, ranked by searches then tag."""
    counts = (
        parsed_tags.where(F.col("tag").isNotNull())
        .select(utc_day(F.col("received_at")).alias("day"), normalize_tag(F.col("tag")).alias("tag"))
        .groupBy("day", "tag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_searches"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_searches").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "day", "rank", "tag", "n_searches"
    )


def heavy_hitter_tags(parsed_tags: DataFrame, top: int = 20) -> DataFrame:
    """The most searched normalised tags of the whole log, with their counts.

    Counting is exact (per-tag counts combine on the map side); the top
    list is a bounded ``ORDER BY ... LIMIT``.
    """
    counts = (
        parsed_tags.where(F.col("tag").isNotNull())
        .select(normalize_tag(F.col("tag")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top_rows = counts.orderBy(F.col("n").desc(), F.col("tag").asc()).limit(top)
    # The limited rows come out as one ordered partition, so their ids count 0, 1, ... in rank order.
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    return top_rows.select(rank.alias("rank"), "tag", F.col("n").cast("double").alias("n_est"))


def hourly_counts(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Requests per hour of ``received_at``, route and status, leaving out late arrivals."""
    rows = distinct_requests(requests).where(~is_late()).select("request_id", "route", "received_at")
    flagged = rows.join(statuses.select("request_id", "status_code"), "request_id", "inner")
    return flagged.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "route", "status_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests")
    )


def zero_result_searches(served: DataFrame, keyed: DataFrame) -> DataFrame:
    """First-page searches with no result, per tag as sent, and whether a normalised spelling exists."""
    empty = served.where(
        (F.col("status_code") == 200) & (F.col("page") == 1) & (F.size("talk_ids") == 0)
    )
    stats = empty.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.countDistinct("client_key").cast("bigint").alias("n_clients"),
    )
    known = keyed.select(F.explode("tags").alias("known")).where(F.col("known").isNotNull()).distinct()
    return stats.join(known, normalize_tag(F.col("tag")) == F.col("known"), "left").select(
        "tag", "n_requests", "n_clients", F.col("known").isNotNull().alias("near_match")
    )


def search_page_depth(served: DataFrame, counts: DataFrame, page_size: int = CLIENT_PAGE_SIZE) -> DataFrame:
    """Per searched tag: requests, deepest page, requests past the end, and the tag's page count."""
    ok = served.where(F.col("status_code") == 200).join(counts.select("tag", "n_talks"), "tag", "left")
    matches = F.coalesce(F.col("n_talks"), F.lit(0))
    return ok.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.max("page").cast("int").alias("max_page"),
        F.count(F.when((F.size("talk_ids") == 0) & (matches > 0), True)).cast("bigint").alias("n_past_end"),
        F.max(F.ceil(matches / F.lit(page_size))).cast("bigint").alias("n_pages"),
    )


def search_click_through(served: DataFrame, successful: DataFrame, window_s: int = CLICK_WINDOW_S) -> DataFrame:
    """Whether each non-empty search led its caller to open a returned talk within ``window_s`` seconds.

    An open counts when it comes from the same caller, asks for one of the
    returned ids and arrives after the search but at most ``window_s``
    later. Events are matched on (caller, talk, time bucket of
    ``window_s``), so a busy caller never pairs every search with every
    open: an open is in the search's bucket or the next one.
    """
    micros = F.lit(window_s * 1_000_000)
    searches = served.where(
        (F.col("status_code") == 200) & (F.size("talk_ids") > 0) & F.col("client_key").isNotNull()
    )
    items = searches.select(
        "request_id", "client_key", F.unix_micros("received_at").alias("t"),
        F.explode(F.array_distinct("talk_ids")).alias("idx"),
    ).withColumn("b", F.floor(F.col("t") / micros))
    opens = successful.where(F.col("client_key").isNotNull()).select(
        "client_key", "idx", F.unix_micros("received_at").alias("t")
    ).withColumn("b", F.floor(F.col("t") / micros))

    # Opens in the next bucket: only the earliest one matters.
    next_first = opens.groupBy("client_key", "idx", (F.col("b") - 1).alias("b")).agg(F.min("t").alias("next_t"))
    # Opens in the same bucket: the first open strictly after each search, by a bucketed window.
    events = items.select("request_id", "client_key", "idx", "b", "t", F.lit(1).alias("kind")).unionByName(
        opens.select(F.lit(None).cast("bigint").alias("request_id"), "client_key", "idx", "b", "t", F.lit(0).alias("kind"))
    )
    # Latest first, so "the opens after this search" is a running frame over the earlier rows.
    w = (
        Window.partitionBy("client_key", "idx", "b")
        .orderBy(F.col("t").desc(), F.col("kind").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_next = events.withColumn(
        "same_t", F.min(F.when(F.col("kind") == 0, F.col("t"))).over(w)
    ).where(F.col("kind") == 1)
    joined = with_next.join(next_first, ["client_key", "idx", "b"], "left")
    hit = ((F.col("same_t") - F.col("t")) <= micros) | ((F.col("next_t") - F.col("t")) <= micros)
    clicked = joined.groupBy("request_id").agg(F.max(F.coalesce(hit, F.lit(False))).alias("clicked"))
    return searches.select("request_id", F.size("talk_ids").cast("int").alias("n_results")).join(
        clicked, "request_id", "left"
    ).select("request_id", "n_results", F.coalesce("clicked", F.lit(False)).alias("clicked"))
