"""Corrections, requests in flight, retention, complete lists and catalog history on rows made up for the tests."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from lectern.operators.load import requests_in_flight
from lectern.operators.preview import answer_changes
from lectern.operators.retention import caller_retention
from lectern.operators.spelling import close_texts, search_corrections


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    rng = random.Random(5)
    make = lambda: {"".join(rng.choice("abé😀") for _ in range(rng.randrange(8))) for _ in range(150)}
    left, right = make() | {"", "x" * 20_000}, make() | {"", "x" * 19_998 + "y"}
    got = close_texts(*[spark.createDataFrame([(t,) for t in side], "text string") for side in (left, right)]).collect()
    short = [(a, b, _edits(a, b)) for a in left for b in right if max(len(a), len(b)) < 20]
    want = {pair for pair in short if pair[2] <= 2} | {("x" * 20_000, "x" * 19_998 + "y", 2)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_corrections_by_hand(spark):
    counts = spark.createDataFrame([("health", 5), ("Health ", 9), ("wealth", 5), ("heal", 7), ("économie", 1)], "tag string, n_talks long")
    searches = spark.createDataFrame([("helth",), ("helth",), ("HEALTH",), ("heal",), ("economie",), ("nothing like it",), (None,)], "tag string")
    got = {tuple(r) for r in search_corrections(searches, counts).collect()}
    assert got == {
        ("helth", 1, "Health ", 1, 9), ("helth", 2, "wealth", 2, 5),
        ("HEALTH", 1, "Health ", 0, 9), ("HEALTH", 2, "wealth", 1, 5), ("HEALTH", 3, "heal", 2, 7), ("economie", 1, "économie", 1, 1),
    }
    assert search_corrections(searches, counts.limit(0)).count() == search_corrections(searches.limit(0), counts).count() == 0


def _logs(spark, rows):
    """``rows`` hold request id, route, arrival and departure as times of one day, the latter null without an answer."""
    day = lambda c: F.to_timestamp(F.concat(F.lit("2026-01-01 "), c))
    made = spark.createDataFrame(rows, "request_id long, route string, a string, b string")
    empty = [F.lit(None).cast("string").alias(c) for c in ("client_key", "body", "event_idx")]
    asked = made.select("request_id", day(F.col("a")).alias("received_at"), day(F.col("a")).alias("logged_at"), "route", *empty)
    return asked, made.where("b is not null").select("request_id", day(F.col("b")).alias("sent_at"), F.lit(1).cast("long").alias("response_bytes"))


def test_requests_in_flight_by_hand(spark):
    asked, sent = _logs(spark, [
        (1, "r", "09:59:59", "12:00:00"), (1, "r", "09:59:59", "12:00:00"), (2, "r", "10:00:00", "10:00:01"), (3, "r", "10:00:01", "10:00:02.5"),
        (4, "r", "10:30:00", None), (5, "r", "10:30:00", "10:30:00"), (6, "s", "23:00:00", "23:00:00.000001"),
    ])
    got = {(r.route, r.hour_start.hour, r.n_requests, r.peak, r.busy_s) for r in requests_in_flight(asked, sent).collect()}
    assert got == {("r", 9, 1, 1, 1.0), ("r", 10, 3, 2, 3602.5), ("r", 11, 1, 1, 3600.0), ("s", 23, 1, 1, 0.000001)}
    assert requests_in_flight(asked.limit(0), sent).count() == 0


def test_retention_by_hand(spark):
    log = [("a", "2026-01-04"), ("a", "2026-01-05"), ("a", "2026-01-05"), ("b", "2026-01-04"), ("c", "2026-01-13"), (None, "2026-03-01")]
    rows = spark.createDataFrame(log, "client_key string, d string").select("client_key", F.to_timestamp("d").alias("received_at"))
    got = sorted((str(r.cohort_week), r.weeks_later, r.n_callers, r.share) for r in caller_retention(rows).collect())
    assert got == [("2025-12-29", 0, 2, 1.0), ("2025-12-29", 1, 1, 0.5), ("2025-12-29", 2, 0, 0.0), ("2026-01-12", 0, 1, 1.0)]
    assert caller_retention(rows.limit(0)).count() == 0


def test_answer_changes_by_hand(spark):
    kind = "_id string, title string, description string, url string, image_url string, watch_next array<struct<_id:string,title:string>>"
    before = spark.createDataFrame([("1", "t", None, "u", "i", [("2", "x"), ("3", "y")]), ("2", "t", "d", "u", "i", []), ("3", "t", "d", "u", "i", [])], kind)
    after = spark.createDataFrame([("1", "T", None, "u", "i", [("3", "y"), ("2", "x")]), ("2", "t", "d", "u", "i", []), ("4", "t", "d", "u", "i", [])], kind)
    asked = spark.createDataFrame([(i, 1) for i in "12345"], "idx string, n_requests long")
    got = {r.idx: tuple(r)[2:] for r in answer_changes(asked, before, after).collect()}
    assert got == {
        "1": (200, 200, ["title", "watch_next"], 0, 0), "2": (200, 200, [], 0, 0), "3": (200, 404, None, None, None),
        "4": (404, 200, None, None, None), "5": (404, 404, None, None, None),
    }


def test_answers_that_share_lists_are_compared_by_pair(spark):
    kind = "_id string, title string, description string, url string, image_url string, list_id string"
    before = spark.createDataFrame([("1", "t", "d", "u", "i", "x"), ("2", "t", "d", "u", "i", "x"), ("3", "t", "d", "u", "i", None), ("4", "t", "d", "u", "i", "x")], kind)
    after = spark.createDataFrame([("1", "T", "d", "u", "i", "x"), ("2", "t", "d", "u", "i", None), ("3", "t", "d", "u", "i", "gone"), ("5", "t", "d", "u", "i", "x")], kind)
    lists = [spark.createDataFrame([("x", items)], "list_id string, watch_next array<struct<_id:string,title:string>>") for items in ([("2", "x"), ("3", "y")], [("3", "y"), ("4", "z"), ("5", "z")])]
    asked = spark.createDataFrame([(i, 1) for i in "12345"], "idx string, n_requests long")
    got = {r.idx: tuple(r)[2:] for r in answer_changes(asked, before, after, tuple(lists)).collect()}
    assert got == {
        "1": (200, 200, ["title", "watch_next"], 2, 1), "2": (200, 200, ["watch_next"], 0, 2), "3": (200, 200, [], 0, 0),
        "4": (200, 404, None, None, None), "5": (404, 200, None, None, None),
    }
