"""Reporting jobs over the catalog and the endpoint event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.functions import requests as req
from lectern.operators import reports as rep
from lectern.operators import search, sessions, similarity
from lectern.operators import serving as srv
from lectern.operators import usage
from lectern.operators.catalog import keyed_catalog
from lectern.plans.catalog import KEYED_CATALOG_CTE
from lectern.plans.serving import SERVING_CTE
from lectern.sources.tables import load_inputs, load_requests, load_stored_catalog


def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    i = load_inputs(spark, source_dir)
    return keyed_catalog(i.talks, i.details, i.images, i.tags)


def _served_by_tag(spark: SparkSession, source_dir: str, keyed: DataFrame) -> DataFrame:
    return srv.serve_talks_by_tag(
        load_requests(spark, source_dir), search.tag_positions(keyed), search.tag_talk_counts(keyed),
        extra=("client_key", "received_at"),
    )


def _successful(spark: SparkSession, source_dir: str, keyed: DataFrame) -> DataFrame:
    return usage.successful_id_requests(load_requests(spark, source_dir), keyed.select("_id"))


def talks_per_speaker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog talks and first publication per speaker."""
    return rep.talks_per_speaker(_keyed(spark, source_dir))


def talks_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog talks and total duration per publication year."""
    return rep.talks_per_year(_keyed(spark, source_dir))


def duration_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk count and length per topic tag."""
    return rep.duration_by_topic(_keyed(spark, source_dir))


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of tags carried by the same talk, with counts and lift."""
    return rep.tag_cooccurrence(_keyed(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, late requests and the largest delay per day (batch)."""
    return usage.late_arrivals(load_requests(spark, source_dir))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per route and day."""
    return usage.delay_quantiles(load_requests(spark, source_dir))


def approx_distinct_clients_per_talk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct callers per successfully requested talk."""
    return usage.approx_distinct_clients(_successful(spark, source_dir, _keyed(spark, source_dir)))


def talk_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful requests and distinct callers per day and talk (batch)."""
    return usage.talk_popularity(_successful(spark, source_dir, _keyed(spark, source_dir)))


def most_requested_talks_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most requested talks of each day."""
    keyed = _keyed(spark, source_dir)
    return usage.most_requested_daily(_successful(spark, source_dir, keyed), keyed)


def unknown_id_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested ids the catalog does not hold, with counts and times."""
    return usage.unknown_ids(
        load_requests(spark, source_dir), _keyed(spark, source_dir).select("_id"), load_stored_catalog(spark, source_dir)
    )


def client_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, routes, errors and first and last request per caller."""
    requests = load_requests(spark, source_dir)
    return usage.client_activity(requests, req.request_status(requests, _keyed(spark, source_dir).select("_id")))


def tag_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most searched normalised tags of each day (batch)."""
    return usage.tag_trends(req.parse_tag_requests(load_requests(spark, source_dir)))


def heavy_hitter_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most searched normalised tags of the whole log."""
    return usage.heavy_hitter_tags(req.parse_tag_requests(load_requests(spark, source_dir)))


def hourly_request_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time requests per hour, route and status (batch)."""
    requests = load_requests(spark, source_dir)
    return usage.hourly_counts(requests, req.request_status(requests, _keyed(spark, source_dir).select("_id")))


def zero_result_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-page searches with no result, and whether a normalised spelling exists."""
    keyed = _keyed(spark, source_dir)
    return usage.zero_result_searches(_served_by_tag(spark, source_dir, keyed), keyed)


def search_page_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, deepest page and requests past the end per searched tag."""
    keyed = _keyed(spark, source_dir)
    return usage.search_page_depth(_served_by_tag(spark, source_dir, keyed), search.tag_talk_counts(keyed))


def search_click_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each search led its caller to open a returned talk within ten minutes."""
    keyed = _keyed(spark, source_dir)
    return usage.search_click_through(_served_by_tag(spark, source_dir, keyed), _successful(spark, source_dir, keyed))


# Reference SQL (DuckDB) over views named after the input tables.

UTC_DAY_SQL = "CAST(timezone('UTC', received_at) AS DATE)"

TALKS_PER_SPEAKER_SQL = "WITH " + KEYED_CATALOG_CTE + r""",
names AS (
  SELECT DISTINCT _id, publishedAt, regexp_replace(name, '^\s+|\s+$', '', 'g') AS speaker
  FROM (SELECT _id, publishedAt, unnest(string_split(speakers, ', ')) AS name FROM keyed WHERE speakers IS NOT NULL)
)
SELECT speaker, count(*)::BIGINT AS n_talks, min(publishedAt) AS first_published
FROM names WHERE speaker <> '' GROUP BY speaker"""

TALKS_PER_YEAR_SQL = "WITH " + KEYED_CATALOG_CTE + """
SELECT CASE WHEN regexp_matches(publishedAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND strftime(TRY_CAST(substr(publishedAt, 1, 10) AS DATE), '%Y-%m-%d') = substr(publishedAt, 1, 10)
            THEN CAST(substr(publishedAt, 1, 4) AS INTEGER) END AS year,
       count(*)::BIGINT AS n_talks,
       sum(CASE WHEN regexp_full_match(duration, '[0-9]+') THEN CAST(duration AS BIGINT) END)::BIGINT AS total_duration_s
FROM keyed GROUP BY 1"""

DURATION_BY_TOPIC_SQL = "WITH " + KEYED_CATALOG_CTE + """,
topics AS (SELECT unnest(['society', 'politics', 'economics', 'health', 'sustainability']) AS topic),
timed AS (SELECT _id, tags, CASE WHEN regexp_full_match(duration, '[0-9]+') THEN CAST(duration AS BIGINT) END AS d FROM keyed)
SELECT t.topic, count(k._id)::BIGINT AS n_talks, count(k.d)::BIGINT AS n_timed,
       avg(k.d)::DOUBLE AS avg_duration_s, max(k.d)::BIGINT AS max_duration_s
FROM topics t LEFT JOIN timed k ON list_contains(k.tags, t.topic) GROUP BY t.topic"""

TAG_COOCCURRENCE_SQL = "WITH " + KEYED_CATALOG_CTE + """,
sets AS (SELECT DISTINCT _id, unnest(tags) AS tag FROM keyed),
clean AS (SELECT * FROM sets WHERE tag IS NOT NULL),
n_all AS (SELECT count(DISTINCT _id) AS n FROM clean),
singles AS (SELECT tag, count(*) AS n FROM clean GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_talks FROM clean a JOIN clean b
          ON a._id = b._id AND a.tag < b.tag GROUP BY 1, 2)
SELECT p.tag_a, p.tag_b, p.n_talks::BIGINT AS n_talks,
       (p.n_talks * (SELECT n FROM n_all) / (sa.n * sb.n))::DOUBLE AS lift
FROM pairs p JOIN singles sa ON sa.tag = p.tag_a JOIN singles sb ON sb.tag = p.tag_b"""

REQUESTS_CTE = """
reqs AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(logged_at) AS logged_at,
         any_value(route) AS route, any_value(client_key) AS client_key
  FROM api_requests GROUP BY request_id
),
delays AS (
  SELECT *, (epoch_us(logged_at) - epoch_us(received_at)) / 1000000.0 AS delay FROM reqs
)"""

LATE_ARRIVALS_SQL = "WITH " + REQUESTS_CTE + f"""
SELECT {UTC_DAY_SQL} AS day, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE delay > 7200)::BIGINT AS n_late, max(delay)::DOUBLE AS max_delay_s
FROM delays GROUP BY 1"""

TALK_POPULARITY_SQL = "WITH " + SERVING_CTE + f"""
SELECT {UTC_DAY_SQL} AS day, idx, count(*)::BIGINT AS n_requests, count(DISTINCT client_key)::BIGINT AS n_clients
FROM id_status WHERE status_code = 200 GROUP BY 1, 2"""

MOST_REQUESTED_TALKS_DAILY_SQL = "WITH " + SERVING_CTE + f""",
counts AS (SELECT {UTC_DAY_SQL} AS day, idx, count(*)::BIGINT AS n_requests
           FROM id_status WHERE status_code = 200 GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, idx ASC) AS rank FROM counts)
SELECT r.day, r.rank::INTEGER AS rank, r.idx, k.title, r.n_requests
FROM ranked r LEFT JOIN keyed k ON k._id = r.idx WHERE r.rank <= 10"""

UNKNOWN_ID_REQUESTS_SQL = "WITH " + SERVING_CTE + """
SELECT idx, count(*)::BIGINT AS n_requests, count(DISTINCT client_key)::BIGINT AS n_clients,
       min(received_at) AS first_at, max(received_at) AS last_at,
       idx IN (SELECT _id FROM stored_catalog) AS in_store
FROM id_status WHERE status_code = 404 GROUP BY idx"""

CLIENT_ACTIVITY_SQL = "WITH " + SERVING_CTE + "," + REQUESTS_CTE + """,
statuses AS (SELECT request_id, status_code FROM id_status UNION ALL SELECT request_id, status_code FROM tag_status)
SELECT r.client_key, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE r.route = '/talk/by-id')::BIGINT AS n_by_id,
       count(*) FILTER (WHERE r.route = '/talks/by-tag')::BIGINT AS n_by_tag,
       count(*) FILTER (WHERE s.status_code = 500)::BIGINT AS n_errors,
       min(r.received_at) AS first_at, max(r.received_at) AS last_at
FROM reqs r LEFT JOIN statuses s USING (request_id) WHERE r.client_key IS NOT NULL GROUP BY r.client_key"""

TAG_TRENDS_SQL = "WITH " + SERVING_CTE + f""",
counts AS (
  SELECT {UTC_DAY_SQL} AS day, lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) AS tag, count(*)::BIGINT AS n_searches
  FROM tag_parsed WHERE tag IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_searches DESC, tag ASC) AS rank FROM counts)
SELECT day, rank::INTEGER AS rank, tag, n_searches FROM ranked WHERE rank <= 20"""

HOURLY_REQUEST_COUNTS_SQL = "WITH " + SERVING_CTE + "," + REQUESTS_CTE + """,
statuses AS (SELECT request_id, status_code FROM id_status UNION ALL SELECT request_id, status_code FROM tag_status)
SELECT time_bucket(INTERVAL 1 HOUR, d.received_at) AS window_start, d.route, s.status_code::INTEGER AS status_code,
       count(*)::BIGINT AS n_requests
FROM delays d JOIN statuses s USING (request_id) WHERE d.delay <= 7200 GROUP BY 1, 2, 3"""

ZERO_RESULT_SEARCHES_SQL = "WITH " + SERVING_CTE + """,
known AS (SELECT DISTINCT unnest(tags) AS known FROM keyed)
SELECT tag, count(*)::BIGINT AS n_requests, count(DISTINCT client_key)::BIGINT AS n_clients,
       lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) IN (SELECT known FROM known WHERE known IS NOT NULL) AS near_match
FROM by_tag WHERE status_code = 200 AND page = 1 AND len(talk_ids) = 0 GROUP BY tag"""

SEARCH_PAGE_DEPTH_SQL = "WITH " + SERVING_CTE + """,
matches AS (SELECT tag, count(*) AS n FROM positions GROUP BY tag)
SELECT b.tag, count(*)::BIGINT AS n_requests, max(b.page)::INTEGER AS max_page,
       count(*) FILTER (WHERE len(b.talk_ids) = 0 AND coalesce(m.n, 0) > 0)::BIGINT AS n_past_end,
       ceil(coalesce(max(m.n), 0) / 4)::BIGINT AS n_pages
FROM by_tag b LEFT JOIN matches m ON m.tag = b.tag WHERE b.status_code = 200 GROUP BY b.tag"""

SEARCH_CLICK_THROUGH_SQL = "WITH " + SERVING_CTE + """
SELECT b.request_id, len(b.talk_ids)::INTEGER AS n_results,
       EXISTS (SELECT 1 FROM id_status o
               WHERE o.status_code = 200 AND o.client_key = b.client_key AND list_contains(b.talk_ids, o.idx)
                 AND o.received_at > b.received_at AND o.received_at <= b.received_at + INTERVAL 10 MINUTE) AS clicked
FROM by_tag b WHERE b.status_code = 200 AND len(b.talk_ids) > 0 AND b.client_key IS NOT NULL"""


def caller_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of 30 idle minutes per caller over the whole log."""
    requests = load_requests(spark, source_dir)
    ids = req.parse_id_requests(requests).select("request_id", "idx")
    events = req.distinct_requests(requests).select("request_id", "client_key", "received_at").join(ids, "request_id", "left")
    return sessions.caller_sessions(events)


CALLER_SESSIONS_SQL = "WITH " + SERVING_CTE + "," + REQUESTS_CTE + """,
ev AS (
  SELECT r.request_id, r.client_key, r.received_at, i.idx FROM reqs r LEFT JOIN id_parsed i USING (request_id)
  WHERE r.client_key IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM ev WINDOW w AS (PARTITION BY client_key ORDER BY received_at, request_id)
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY client_key ORDER BY received_at, request_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps
)
SELECT client_key, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*)::BIGINT AS n_requests, count(DISTINCT idx)::BIGINT AS n_talks
FROM numbered GROUP BY client_key, sid"""


def similar_talks_by_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five talks whose tag sets overlap most with each catalog talk's."""
    return similarity.similar_by_tags(_keyed(spark, source_dir))


SIMILAR_TALKS_BY_TAGS_SQL = "WITH " + KEYED_CATALOG_CTE + """,
sets AS (
  SELECT _id, list_sort(list_distinct(list_filter(tags, lambda t: t IS NOT NULL))) AS s FROM keyed
  WHERE len(list_filter(coalesce(tags, []), lambda t: t IS NOT NULL)) > 0
),
pairs AS (
  SELECT a._id AS a, b._id AS b,
         len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s))) AS j
  FROM sets a JOIN sets b ON a._id <> b._id AND len(list_intersect(a.s, b.s)) > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY j DESC, b ASC) AS rank FROM pairs)
SELECT a AS _id, rank::INTEGER AS rank, b AS similar_id, j::DOUBLE AS similarity FROM ranked WHERE rank <= 5"""
