"""Jobs over what callers opened, searched for and waited for."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.requests import parse_id_requests, parse_tag_requests
from lectern.operators import behaviour, load, preview, relevance, responses, retention, search, spelling, watch_lists
from lectern.operators import recommend as rec
from lectern.operators.catalog import keyed_catalog
from lectern.plans.catalog import KEYED_CATALOG_CTE
from lectern.plans.serving import ID_REQUESTS_CTE, SERVE_BY_ID_CTE, TAG_REQUESTS_CTE
from lectern.plans.watch_next import INVERT_EDGES_CTE, SCORE_EXPR_SQL, TOPIC_LIST_SQL, catalog_and_lists
from lectern.session import work_table
from lectern.sources.documents import upsert_documents
from lectern.sources.tables import load_inputs, load_requests, load_responses, load_stored_catalog

TEST_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _answered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id requests that found their talk. The keyed catalog holds every listed id."""
    talks = load_inputs(spark, source_dir).talks
    ids = talks.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    return behaviour.answered_talks(load_requests(spark, source_dir), ids)


def _catalog_and_ranks(spark: SparkSession, source_dir: str) -> tuple[DataFrame, rec.ServedLists]:
    """The keyed catalog, and the served lists with ``rank, _id, next_video_count``."""
    keyed, served = catalog_and_lists(spark, source_dir)
    ranked = work_table(served.ranked.select("list_id", "rank", "_id", "next_video_count"), "served-lists")
    return keyed, rec.ServedLists(served.talks, ranked)


def next_talk_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each talk the ten talks that callers most often open right after it."""
    return behaviour.next_talk_suggestions(behaviour.steps(_answered(spark, source_dir)))


def recommendation_follow_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often callers opened the recommendation at each place of the served lists next."""
    opened = work_table(_answered(spark, source_dir), "answered-talks")
    return behaviour.follow_through(opened, behaviour.steps(opened), _catalog_and_ranks(spark, source_dir)[1])


def personal_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommendations for every caller, drawn from the lists of all talks that the caller opened."""
    keyed, ranked = _catalog_and_ranks(spark, source_dir)
    return behaviour.personal_recommendations(_answered(spark, source_dir), ranked, keyed)


def response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily response times, missing answers and bytes of each endpoint."""
    return responses.response_times(load_requests(spark, source_dir), load_responses(spark, source_dir))


def response_time_by_list_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response time and size of id answers by the number of recommendations served."""
    ranked = _catalog_and_ranks(spark, source_dir)[1]
    return responses.response_time_by_list_length(_answered(spark, source_dir), load_responses(spark, source_dir), ranked)


def text_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most relevant talks for everything that callers typed into tag search."""
    i = load_inputs(spark, source_dir)
    tags = parse_tag_requests(load_requests(spark, source_dir))
    return relevance.search_texts(tags, keyed_catalog(i.talks, i.details, i.images, i.tags))


def search_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each searched tag that no talk carries, the existing tags spelled most like it."""
    i = load_inputs(spark, source_dir)
    counts = work_table(search.tag_talk_counts(keyed_catalog(i.talks, i.details, i.images, i.tags)), "tag-counts")
    return spelling.search_corrections(parse_tag_requests(load_requests(spark, source_dir)), counts)


def requests_in_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many requests each endpoint had in hand at the same time, hour by hour."""
    return load.requests_in_flight(load_requests(spark, source_dir), load_responses(spark, source_dir))


def caller_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many callers of each first week came back in every later week."""
    return retention.caller_retention(load_requests(spark, source_dir))


def complete_watch_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten talks to watch next for every catalog talk, filled up where links give few or none."""
    keyed, links = _catalog_and_ranks(spark, source_dir)
    answered = _answered(spark, source_dir)
    return watch_lists.complete_lists(keyed, links, behaviour.next_talk_suggestions(behaviour.steps(answered)), answered)


def recommendation_quality(spark: SparkSession, source_dir: str, since: datetime = TEST_SINCE) -> DataFrame:
    """How well links, earlier callers' paths and popularity foresee the talk that callers open next."""
    links = _catalog_and_ranks(spark, source_dir)[1]
    answered = _answered(spark, source_dir)
    taken = work_table(behaviour.single_steps(answered), "single-steps")
    return watch_lists.list_quality(taken, links, answered, since)


def refresh_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which requested talks a catalog refresh would answer differently. Nothing is published."""
    i = load_inputs(spark, source_dir)
    before = load_stored_catalog(spark, source_dir)
    after = work_table(upsert_documents(keyed_catalog(i.talks, i.details, i.images, i.tags), before), "catalog-preview")
    asked = parse_id_requests(load_requests(spark, source_dir)).where("idx is not null")
    asked = work_table(asked.groupBy("idx").agg(F.count(F.lit(1)).alias("n_requests")), "requested-talks")
    wanted = asked.select(F.col("idx").alias("_id"))
    (old, old_lists), (new, new_lists) = (preview.catalog_answers(catalog, i.related, wanted) for catalog in (before, after))
    return preview.answer_changes(asked, old, new, (old_lists, new_lists))


# Reference SQL (DuckDB) over views named after the input tables.

OPENED_CTE = SERVE_BY_ID_CTE + """,
answered AS (SELECT request_id, client_key, received_at, idx FROM id_status WHERE status_code = 200),
opened AS (
  SELECT *, lead(idx) OVER w AS next_idx, lead(received_at) OVER w AS next_at
  FROM answered WHERE client_key IS NOT NULL WINDOW w AS (PARTITION BY client_key ORDER BY received_at, request_id)
),
steps AS (SELECT * FROM opened WHERE next_at - received_at <= INTERVAL 30 MINUTE AND next_idx <> '100007')"""

NEXT_TALK_SUGGESTIONS_SQL = "WITH " + OPENED_CTE + """,
counted AS (SELECT idx, next_idx, count(*) AS n FROM steps WHERE idx <> next_idx GROUP BY ALL)
SELECT idx AS _id, row_number() OVER (PARTITION BY idx ORDER BY n DESC, next_idx)::INTEGER AS rank, next_idx AS next_id, n AS n_steps
FROM counted QUALIFY rank <= 10"""

RECOMMENDATION_FOLLOW_THROUGH_SQL = "WITH " + OPENED_CTE + """,
shown AS (SELECT rank, count(*) AS n_shown FROM opened JOIN ranked ON video_id = idx GROUP BY rank),
followed AS (SELECT rank, count(*) AS n_opened FROM steps JOIN ranked ON video_id = idx AND _id = next_idx GROUP BY rank)
SELECT rank, n_shown, coalesce(n_opened, 0) AS n_opened FROM shown LEFT JOIN followed USING (rank)"""

PERSONAL_RECOMMENDATIONS_SQL = "WITH " + OPENED_CTE + """,
seen AS (SELECT DISTINCT client_key, idx FROM opened),
points AS (
  SELECT client_key, _id, any_value(title) AS title, sum(next_video_count)::BIGINT AS points
  FROM seen JOIN ranked ON video_id = idx GROUP BY client_key, _id
)
SELECT client_key, row_number() OVER (PARTITION BY client_key ORDER BY points DESC, _id)::INTEGER AS rank, _id, title, points
FROM points p WHERE NOT EXISTS (FROM seen s WHERE s.client_key = p.client_key AND s.idx = p._id) QUALIFY rank <= 10"""

RESPONSE_TIMES_SQL = """
WITH answers AS (SELECT DISTINCT * FROM api_responses),
rows AS (
  SELECT route, received_at::DATE AS day, sent_at, response_bytes, (epoch_us(sent_at) - epoch_us(received_at)) / 1000 AS ms
  FROM (SELECT DISTINCT request_id, route, received_at FROM api_requests) LEFT JOIN answers USING (request_id)
)
SELECT route, day, count(*) AS n_requests, count(*) FILTER (sent_at IS NULL) AS n_unanswered, quantile_disc(ms, 0.5) AS p50_ms,
  quantile_disc(ms, 0.95) AS p95_ms, quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms,
  sum(response_bytes)::BIGINT AS total_bytes, max(response_bytes) AS max_bytes
FROM rows GROUP BY route, day"""

RESPONSE_TIME_BY_LIST_LENGTH_SQL = "WITH " + OPENED_CTE + """
SELECT len(watch_next)::INTEGER AS n_recommendations, count(*) AS n_answers, count(DISTINCT idx) AS n_talks,
  sum(epoch_us(sent_at) - epoch_us(received_at)) / count(*) / 1000 AS avg_ms, avg(response_bytes) AS avg_bytes
FROM answered JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id) JOIN documents ON _id = idx GROUP BY 1"""

TEXT_SEARCH_SQL = r"WITH " + KEYED_CATALOG_CTE + "," + TAG_REQUESTS_CTE + r""",
searches AS (SELECT DISTINCT lower(regexp_replace(tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS search FROM tag_parsed WHERE tag IS NOT NULL),
asked AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+'))) AS word FROM searches),
said AS (SELECT _id, lower(unnest(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+'))) AS word FROM keyed),
postings AS (SELECT _id, word, count(*) AS tf FROM said GROUP BY ALL),
lengths AS (SELECT _id, count(*) AS len FROM said GROUP BY _id),
size AS (SELECT count(*) AS n, avg(len) AS mean FROM lengths),
rarity AS (SELECT word, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM postings, size GROUP BY word, n),
scored AS (
  SELECT search, _id, round(sum(idf * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM asked JOIN postings USING (word) JOIN rarity USING (word) JOIN lengths USING (_id), size GROUP BY search, _id
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, _id)::INTEGER AS rank, _id, score FROM scored QUALIFY rank <= 10"""

SEARCH_CORRECTIONS_SQL = r"WITH " + KEYED_CATALOG_CTE + "," + TAG_REQUESTS_CTE + r""",
counts AS (SELECT tag, count(*) AS n_talks FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM keyed) WHERE tag IS NOT NULL GROUP BY tag),
spelled AS (SELECT *, lower(regexp_replace(tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS text FROM counts),
offered AS (SELECT * FROM spelled QUALIFY row_number() OVER (PARTITION BY text ORDER BY n_talks DESC, tag) = 1),
failed AS (
  SELECT DISTINCT tag AS search, lower(regexp_replace(tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS typed
  FROM tag_parsed WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM counts)
),
-- One character for each code point, since the distance function counts bytes.
letters AS (SELECT letter, chr((row_number() OVER (ORDER BY letter))::INTEGER) AS code FROM (
  SELECT DISTINCT unnest(string_split(text, '')) AS letter FROM (SELECT text FROM offered UNION SELECT typed FROM failed WHERE length(typed) < 100))),
coded AS (
  SELECT text, coalesce((SELECT string_agg(code, '' ORDER BY i) FROM (SELECT unnest(string_split(text, '')) AS letter, generate_subscripts(string_split(text, ''), 1) AS i) JOIN letters USING (letter)), '') AS codes
  FROM (SELECT text FROM offered UNION SELECT typed FROM failed WHERE length(typed) < 100)
),
pairs AS (
  SELECT search, tag, n_talks, levenshtein(a.codes, b.codes) AS distance
  FROM failed JOIN coded a ON a.text = typed JOIN offered o ON abs(length(typed) - length(o.text)) <= 2 JOIN coded b ON b.text = o.text
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY distance, n_talks DESC, tag)::INTEGER AS rank, tag, distance::INTEGER AS distance, n_talks
FROM pairs WHERE distance <= 2 QUALIFY rank <= 3"""

REQUESTS_IN_FLIGHT_SQL = """
WITH served AS (
  SELECT route, epoch_us(received_at) AS a, epoch_us(sent_at) AS b
  FROM (SELECT DISTINCT request_id, route, received_at FROM api_requests) JOIN (SELECT DISTINCT request_id, sent_at FROM api_responses) USING (request_id)
  WHERE sent_at > received_at
),
hourly AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) * 3600000000 AS h FROM served),
clipped AS (SELECT route, h, greatest(a, h) AS a, least(b, h + 3600000000) AS b FROM hourly)
SELECT route, make_timestamp(h) AS hour_start, count(*) AS n_requests,
  max((SELECT count(*) FROM clipped o WHERE o.route = c.route AND o.h = c.h AND o.a <= c.a AND o.b > c.a)) AS peak, sum(b - a)::BIGINT / 1000000 AS busy_s
FROM clipped c GROUP BY route, h"""

CALLER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT client_key, date_trunc('week', received_at)::DATE AS week FROM api_requests WHERE client_key IS NOT NULL),
callers AS (SELECT client_key, min(week) AS cohort_week FROM active GROUP BY client_key),
sizes AS (SELECT cohort_week, count(*) AS size FROM callers GROUP BY cohort_week),
grid AS (SELECT *, unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM active)) // 7 + 1))::INTEGER AS weeks_later FROM sizes)
SELECT g.cohort_week, weeks_later, count(a.client_key) AS n_callers, count(a.client_key) / any_value(size) AS share
FROM grid g LEFT JOIN (active a JOIN callers c USING (client_key)) ON c.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * weeks_later
GROUP BY ALL"""

COMPLETE_WATCH_NEXT_SQL = "WITH " + OPENED_CTE + """,
counted AS (SELECT idx, next_idx, count(*) AS n FROM steps WHERE idx <> next_idx GROUP BY ALL),
suggested AS (SELECT idx, next_idx, row_number() OVER (PARTITION BY idx ORDER BY n DESC, next_idx) AS r FROM counted QUALIFY r <= 10),
asked AS (SELECT k._id, count(request_id) AS n FROM keyed k LEFT JOIN answered ON idx = k._id AND idx <> '100007' GROUP BY k._id),
popular AS (SELECT _id, row_number() OVER (ORDER BY n DESC, _id) AS r FROM asked QUALIFY r <= 40),
offers AS (
  SELECT video_id AS _id, _id AS next_id, 1 AS s, rank AS r FROM ranked
  UNION ALL SELECT idx, next_idx, 2, r FROM suggested
  UNION ALL SELECT k._id, p._id, 3, r FROM keyed k, popular p
),
firsts AS (SELECT _id, next_id, min((s, r)) AS place FROM offers WHERE _id <> next_id GROUP BY ALL),
lists AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY place)::INTEGER AS rank FROM firsts QUALIFY rank <= 10)
SELECT l._id, rank, next_id, title, ['links', 'callers', 'popular'][place[1]] AS source FROM lists l JOIN keyed k ON k._id = next_id"""

RECOMMENDATION_QUALITY_SQL = "WITH " + OPENED_CTE + """,
test AS (SELECT idx, next_idx FROM steps WHERE next_at >= TIMESTAMP '2026-03-01'),
counted AS (SELECT idx, next_idx, count(*) AS n FROM steps WHERE idx <> next_idx AND next_at < TIMESTAMP '2026-03-01' GROUP BY ALL),
asked AS (SELECT idx AS _id, count(*) AS n FROM answered WHERE idx <> '100007' AND received_at < TIMESTAMP '2026-03-01' GROUP BY idx),
offers AS (
  SELECT 'links' AS method, video_id AS idx, _id AS next_idx, row_number() OVER (PARTITION BY video_id ORDER BY rank) AS place FROM ranked WHERE video_id <> _id
  UNION ALL SELECT 'callers', idx, next_idx, row_number() OVER (PARTITION BY idx ORDER BY n DESC, next_idx) FROM counted
  UNION ALL SELECT 'popular', t.idx, _id, row_number() OVER (PARTITION BY t.idx ORDER BY n DESC, _id) FROM (SELECT DISTINCT idx FROM test) t JOIN asked ON _id <> t.idx
),
places AS (
  SELECT m.method, t.idx, o.place FROM (SELECT unnest(['links', 'callers', 'popular']) AS method) m LEFT JOIN test t ON true
  LEFT JOIN offers o ON o.method = m.method AND o.idx = t.idx AND o.next_idx = t.next_idx AND o.place <= 10
)
SELECT method, count(idx) AS n_steps, count(place) AS n_hits, count(place) / nullif(count(idx), 0) AS hit_rate,
  coalesce(sum(1 / place), 0) / nullif(count(idx), 0) AS mean_reciprocal_rank FROM places GROUP BY method"""


def _answers_cte(name: str, catalog: str) -> str:
    """The recommendation documents that the rows of ``catalog`` alone would give, as ``name``."""
    return f"""
{name}_lists AS (
  SELECT b._id AS video_id, any_value(b.tags) AS tags, min(v.related_videos_id_list) AS related_videos_id_list
  FROM {catalog} b LEFT JOIN related_videos e ON b._id = e.id LEFT JOIN inverted v ON e.related_id = v.related_id
  WHERE list_has_any(b.tags, {TOPIC_LIST_SQL}) GROUP BY b._id
),
{name}_scores AS (SELECT video_id, {SCORE_EXPR_SQL} AS score FROM {name}_lists),
{name}_items AS (
  SELECT c.video_id, list(struct_pack(_id := k._id, title := k.title, url := k.url, image_url := k.image_url, n := coalesce(score, 0))
                        ORDER BY coalesce(score, 0) DESC, k._id) AS watch_next
  FROM (SELECT DISTINCT video_id, unnest(related_videos_id_list) AS _id FROM {name}_lists) c JOIN {catalog} k USING (_id)
  LEFT JOIN {name}_scores s ON s.video_id = c._id GROUP BY c.video_id
),
{name} AS (SELECT c.*, coalesce(watch_next, []) AS watch_next FROM {catalog} c LEFT JOIN {name}_items ON video_id = _id)"""


REFRESH_PREVIEW_SQL = "WITH " + KEYED_CATALOG_CTE + "," + INVERT_EDGES_CTE + "," + ID_REQUESTS_CTE + """,
refreshed AS (SELECT * FROM keyed UNION ALL BY NAME SELECT * FROM stored_catalog WHERE _id NOT IN (SELECT _id FROM keyed)),""" + (
    _answers_cte("old", "stored_catalog") + "," + _answers_cte("new", "refreshed")
) + """,
asked AS (SELECT idx, count(*) AS n_requests FROM id_parsed WHERE idx IS NOT NULL GROUP BY idx)
SELECT idx, n_requests, CASE WHEN o._id IS NULL THEN 404 ELSE 200 END AS status_before, CASE WHEN n._id IS NULL THEN 404 ELSE 200 END AS status_after,
  CASE WHEN o._id IS NOT NULL AND n._id IS NOT NULL THEN list_filter([
    CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END, CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
    CASE WHEN o.url IS DISTINCT FROM n.url THEN 'url' END, CASE WHEN o.image_url IS DISTINCT FROM n.image_url THEN 'image_url' END,
    CASE WHEN o.watch_next IS DISTINCT FROM n.watch_next THEN 'watch_next' END], lambda x: x IS NOT NULL) END AS changed_fields,
  CASE WHEN o._id IS NOT NULL THEN len(list_filter(n.watch_next, lambda x: NOT list_contains(list_transform(o.watch_next, lambda y: y._id), x._id))) END AS n_added,
  CASE WHEN n._id IS NOT NULL THEN len(list_filter(o.watch_next, lambda x: NOT list_contains(list_transform(n.watch_next, lambda y: y._id), x._id))) END AS n_dropped
FROM asked LEFT JOIN old o ON o._id = idx LEFT JOIN new n ON n._id = idx"""
