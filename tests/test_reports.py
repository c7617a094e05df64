"""Catalog and log reports on a few rows made up for the tests, with the answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from lectern.functions.requests import request_status
from lectern.operators import usage


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [
        ("1", "Ann Lee, Bo", "2020-05-01T00:00:00Z", "100", ["health", "health", "x"]),
        ("2", "Bo,  Ann Lee ", "2019-01-01", "1:40", ["health", "society"]),
        ("3", None, "soon", "50", None),
        ("4", "Bo, Bo", None, None, ["society", "x", None]),
    ]
    return spark.createDataFrame(rows, "_id string, speakers string, publishedAt string, duration string, tags array<string>")


def _at(column: str):
    return F.to_timestamp(F.concat(F.lit("2026-01-01 "), column))


def _rows(df):
    """Rows as a set of tuples, with timestamps as times of the day."""
    return {tuple(v.strftime("%H:%M") if hasattr(v, "hour") else v for v in r) for r in df.collect()}


def test_caller_reports(spark, keyed):
    log = [
        (1, "/talk/by-id", "c1", '{"idx":"1"}', "10:00"), (1, "/talk/by-id", "c1", '{"idx":"1"}', "10:00"), (2, "/talk/by-id", "c1", '{"idx":"9"}', "10:05"),
        (3, "/talk/by-id", "c2", '{"idx":"9"}', "10:01"), (4, "/talk/by-id", None, '{"idx":"9"}', "11:00"), (5, "/talks/by-tag", "c1", '{"tag":""}', "09:00"),
        (6, "/talk/by-id", "c2", '{"idx":"8"}', "12:00"),
    ]
    requests = spark.createDataFrame(log, "request_id long, route string, client_key string, body string, t string")
    requests = requests.select("request_id", _at("t").alias("received_at"), _at("t").alias("logged_at"), "route", "client_key", "body", F.lit(None).cast("string").alias("event_idx"))
    ids = keyed.select("_id")
    activity = usage.client_activity(requests, request_status(requests, ids))
    assert _rows(activity) == {("c1", 3, 2, 1, 1, "09:00", "10:05"), ("c2", 2, 2, 0, 0, "10:01", "12:00")}
    stored = spark.createDataFrame([("9",)], "_id string")
    assert _rows(usage.unknown_ids(requests, ids, stored)) == {("9", 3, 2, "10:01", "11:00", True), ("8", 1, 1, "12:00", "12:00", False)}


def test_search_reports(spark, keyed):
    answers = [
        (1, 200, "health", 1, ["1", "2"], "c1", "10:00"), (2, 200, "health", 3, [], "c1", "10:01"), (3, 200, " Health", 1, [], "c2", "10:02"),
        (4, 200, " Health", 1, [], "c2", "10:03"), (5, 200, "zzz", 1, [], None, "10:04"), (6, 500, None, 1, None, "c1", "10:05"),
        (7, 200, "health", 1, ["1"], "c2", "10:00"), (8, 200, "health", 1, ["1"], None, "10:00"),
    ]
    served = spark.createDataFrame(answers, "request_id long, status_code int, tag string, page int, talk_ids array<string>, client_key string, t string")
    served = served.withColumn("received_at", _at("t"))
    assert _rows(usage.zero_result_searches(served, keyed)) == {(" Health", 2, 1, True), ("zzz", 1, 0, False)}
    counts = spark.createDataFrame([("health", 5)], "tag string, n_talks long")
    assert _rows(usage.search_page_depth(served, counts)) == {("health", 4, 3, 1, 2), (" Health", 2, 1, 0, 0), ("zzz", 1, 1, 0, 0)}
    # The first open comes at the last moment that counts; the others come with the search itself and a moment too late.
    opens = spark.createDataFrame([("c1", "2", "10:10:00"), ("c2", "1", "10:00:00"), ("c2", "1", "10:10:00.000001")], "client_key string, idx string, t string")
    clicks = usage.search_click_through(served, opens.withColumn("received_at", _at("t")))
    assert _rows(clicks) == {(1, 2, True), (7, 1, False)}
