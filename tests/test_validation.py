"""Digit and timestamp rules end with the text, not before a last line break; long paths are followed to their end."""

import json

from pyspark.sql import functions as F

from lectern.functions.requests import BY_ID, parse_id_requests
from lectern.functions.text import PUBLISHED_PATTERN
from lectern.operators.graph import hops_from
from lectern.functions.requests import parse_tag_requests, replay_requests, tag_status


def test_a_final_line_break_is_not_part_of_a_timestamp(spark):
    rows = spark.createDataFrame([("2020-01-01T00:00:00Z",), ("2020-01-01T00:00:00Z\n",)], "t string")
    assert [r.ok for r in rows.select(F.col("t").rlike(PUBLISHED_PATTERN).alias("ok")).collect()] == [True, False]


def test_paths_longer_than_forty_links(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(45)], "id string, related_id string")
    assert hops_from(edges, "0").agg(F.max("hops")).first()[0] == 45


def test_a_request_body_is_one_complete_object(spark):
    # Made-up bodies with the id and the verdict they should give.
    bodies = {
        '{"idx":"1"}': ("1", True), ' {"idx": 7} \n': ("7", True), '{"idx":"1","idx":"2"}': ("2", True), '{"idx":"a}b]"}': ("a}b]", True),
        '{"idx":null}': (None, True), '{"idx":0}': (None, True), "{}": (None, True),
        '{"idx":"1"} x': (None, False), '{"idx":"1"}}': (None, False), '{"idx":"1"}]': (None, False), '{"idx":"1"},{"idx":"2"}': (None, False),
        '{"idx":"1"': (None, False), "{'idx':'1'}": (None, False), '["1"]': (None, False), "null": (None, False), "": (None, False),
    }
    rows = [(i, BY_ID, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id long, route string, body string")
    table = table.selectExpr("*", "'9' event_idx", "timestamp'2020-01-01' received_at", "'c' client_key")
    got = {r.request_id: (r.idx, r.parse_ok) for r in parse_id_requests(table).collect()}
    assert [got[i] for i in range(len(rows))] == list(bodies.values())


def test_paging_values(spark):
    """Made-up bodies: only a missing member, null, false, "" and the number 0 give the default."""
    values = {None: (1, 10), "null": (1, 10), "false": (1, 10), '""': (1, 10), "0": (1, 10), "0.0": (1, 10), "3": (3, 3), '"4"': (4, 4)}
    values |= {'"0"': (0, 0), '"-2"': (-2, -2), "-2": (-2, -2), "true": (None, None), '"false"': (None, None), '" "': (None, None), "1.5": (None, None), "[]": (None, None)}
    bodies = ['{"tag":"a"}' if v is None else f'{{"tag":"a","page":{v},"doc_per_page":{v}}}' for v in values]
    log = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    log = log.selectExpr("*", "timestamp'2026-01-01' received_at", "'/talks/by-tag' route", "'c' client_key", "'' event_idx")
    got = {r.request_id: r for r in tag_status(parse_tag_requests(log)).collect()}
    for i, (page, size) in enumerate(values.values()):
        assert (got[i].page, got[i].doc_per_page) == (page, size), bodies[i]
        assert got[i].status_code == (200 if page and page > 0 else 500)
    replayed = replay_requests(log)
    assert {r.body for r in replayed.collect()} == {f'{{"tag":"a","page":{p},"doc_per_page":{s}}}' for p, s in values.values() if p and p > 0}


def test_replayed_bodies_parse_to_the_same_values(spark):
    """Made-up tags with everything that JSON escapes."""
    tags = ['a "b" \\ c', "tab\tline\nend", "É 日本 😀 ", "\x01/<>&'", "0"]
    rows = [(i, json.dumps({"page": "2", "tag": t, "other": 1}, ensure_ascii=i % 2 == 0)) for i, t in enumerate(tags)]
    log = spark.createDataFrame(rows, "request_id long, body string").selectExpr("*", "timestamp'2026-01-01' received_at", "'/talks/by-tag' route", "'c' client_key", "'' event_idx")
    again = log.drop("body").join(replay_requests(log).select("request_id", "body"), "request_id")
    assert sorted(map(tuple, parse_tag_requests(again).collect())) == sorted(map(tuple, parse_tag_requests(log).collect()))
    assert all(json.loads(r.body)["tag"] == tags[r.request_id] for r in again.collect())
