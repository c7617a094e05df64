"""Jobs whose answer may be approximate or learned, checked against exact brute force or held-out labels."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lectern.operators import relevance
from lectern.plans import reports, text
from lectern.plans.serving import SERVING_CTE
from lectern.operators.text import min_hashes, near_duplicates
from lectern.operators.usage import approx_distinct_clients
from tests.compare import duck

TOPICS = ["society", "politics", "economics", "health", "sustainability"]


def _shingles(t):
    w = [x for x in re.split(r"\s+", t.lower()) if x]
    if len(w) < 3:
        return {t.lower()}
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def _true_pairs(texts, threshold):
    sets = {i: _shingles(t) for i, t in texts.items()}
    index = {}
    for i, s in sets.items():
        for g in s:
            index.setdefault(g, []).append(i)
    cands = set()
    for ids in index.values():
        ids = sorted(ids)
        cands.update((ids[a], ids[b]) for a in range(len(ids)) for b in range(a + 1, len(ids)))
    out = {}
    for a, b in cands:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out, sets


def test_near_duplicates_on_made_up_texts(spark):
    # Made-up descriptions: copies, a one-word edit, a short text and unrelated text.
    base = "the city budget pays for parks clinics and schools in every district of the town"
    rows = [
        ("a", base), ("b", base), ("c", base.replace("schools", "libraries")), ("d", "short text"),
        ("e", "Short   TEXT"), ("f", "an unrelated talk about the moons of jupiter and their orbits"), ("g", None),
    ]
    df = spark.createDataFrame(rows, "id string, description string")
    got = {(r.id_a, r.id_b): r.similarity_est for r in near_duplicates(df).collect()}
    want, _ = _true_pairs({i: t for i, t in rows if t is not None}, 0.8)
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)


def test_near_duplicates_recall(spark, medium_dir):
    got = {(r.id_a, r.id_b): r.similarity_est for r in text.near_duplicate_descriptions(spark, medium_dir).collect()}
    con = duck(medium_dir)
    texts = dict(con.execute(
        "SELECT id, min(description) FROM talk_details WHERE id IS NOT NULL AND description IS NOT NULL GROUP BY id"
    ).fetchall())
    want, sets = _true_pairs(texts, 0.8)
    assert len(set(want) & set(got)) >= 0.9 * len(want)
    for (a, b), est in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert exact >= 0.7 and abs(est - exact) <= 0.05


def test_estimates_of_rarely_opened_talks_take_little_room(spark, capfd):
    # Made-up requests: 3 callers of each talk, one talk with 50,000, and one whose callers are unknown.
    few = spark.range(3000).select((F.col("id") % 1000).cast("string").alias("idx"), F.col("id").cast("string").alias("client_key"))
    many = spark.range(50_000).select(F.lit("hot").alias("idx"), F.col("id").cast("string").alias("client_key"))
    unknown = spark.range(1).select(F.lit("unknown").alias("idx"), F.lit(None).cast("string").alias("client_key"))
    df = approx_distinct_clients(few.unionByName(many).unionByName(unknown))
    df.explain()
    # This aggregate gives every talk a buffer of full size, however few callers it has.
    assert "approx_count_distinct" not in capfd.readouterr().out
    got = {r.idx: r.n_clients_est for r in df.collect()}
    assert got.pop("unknown") == 0.0 and abs(got.pop("hot") - 50_000) <= 2_500
    assert set(got.values()) == {3.0} and len(got) == 1000


def test_texts_with_one_phrase_in_common_are_not_compared(spark):
    # Made-up shingle hashes: 400 sets of 40, of which one is the same in all.
    sets = spark.range(400).select("id", F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.when(i == 0, F.xxhash64(F.lit(0))).otherwise(F.xxhash64("id", i))).alias("h"))
    bands = sets.select("id", F.posexplode(min_hashes(20, 5)("h")).alias("band", "bucket"))
    assert bands.count() == 8000
    assert bands.groupBy("band", "bucket").count().where("count > 1").count() == 0


def test_copies_get_the_pairs_of_their_text(spark):
    # Made-up descriptions: two texts that differ in one word, each under several ids.
    base = "the city budget pays for parks clinics and schools in every district of the town and the villages around it"
    rows = [("a", base), ("d", base), ("b", base + " today"), ("c", base + " today"), ("e", base)]
    got = near_duplicates(spark.createDataFrame(rows, "id string, description string")).collect()
    assert sorted((r.id_a, r.id_b) for r in got) == [(x, y) for x in "abcde" for y in "abcde" if x < y]
    assert {r.similarity_est for r in got if {r.id_a, r.id_b} <= set("ade") or {r.id_a, r.id_b} == set("bc")} == {1.0}


@pytest.fixture(scope="module")
def exact(medium_dir):
    return duck(medium_dir)


def test_approx_distinct_clients(spark, medium_dir, exact):
    got = {r.idx: r.n_clients_est for r in reports.approx_distinct_clients_per_talk(spark, medium_dir).collect()}
    want = dict(exact.execute(
        "WITH " + SERVING_CTE + " SELECT idx, count(DISTINCT client_key) FROM id_status WHERE status_code = 200 GROUP BY idx"
    ).fetchall())
    assert set(got) == set(want)
    close = sum(1 for k, v in want.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(want)
    assert all(abs(got[k] - v) <= 0.10 * v + 2 for k, v in want.items())


def test_approx_delay_quantiles(spark, medium_dir, exact):
    rows = reports.approx_delay_quantiles(spark, medium_dir).collect()
    delays = {}
    for route, day, d in exact.execute(
        "SELECT route, CAST(timezone('UTC', any_value(received_at)) AS DATE), "
        "(epoch_us(any_value(logged_at)) - epoch_us(any_value(received_at))) / 1e6 "
        "FROM api_requests GROUP BY request_id, route"
    ).fetchall():
        delays.setdefault((route, day), []).append(d)
    assert len(rows) == len(delays)
    for r in rows:
        values = delays[(r.route, r.day)]
        assert r.n_requests == len(values)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            share = sum(1 for x in values if x <= v) / len(values)
            assert q - 0.01 <= share <= q + 0.01 + 1.0 / len(values)


def test_heavy_hitter_tags(spark, medium_dir, exact):
    rows = reports.heavy_hitter_tags(spark, medium_dir).collect()
    counts = dict(exact.execute(
        "WITH " + SERVING_CTE + " SELECT lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), count(*) "
        "FROM tag_parsed WHERE tag IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    listed = {r.tag: r.n_est for r in rows}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    for tag, n in counts.items():
        if n > 0.02 * total:
            assert tag in listed
    for tag, est in listed.items():
        assert abs(est - counts[tag]) <= 0.005 * total
    absent = max([n for t, n in counts.items() if t not in listed] or [0])
    assert all(counts[t] >= absent - 0.01 * total for t in listed)


def test_words_are_counted_within_each_talk():
    talks = pa.record_batch({"_id": ["1", "2"], "len": pa.array([3, 1], pa.int32()), "words": [["sea", "ice", "sea"], ["ice"]]})
    (counted,) = relevance._count_words([talks])
    assert sorted(tuple(r.values()) for r in counted.to_pylist()) == [("ice", "1", 3, 1), ("ice", "2", 1, 1), ("sea", "1", 3, 2)]
