"""Endpoint jobs over the whole event log: parsing, status, answers, cards, search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import requests as req
from lectern.functions.payloads import related_video_cards
from lectern.operators import recommend as rec
from lectern.operators import search
from lectern.operators import serving as srv
from lectern.operators.catalog import keyed_catalog
from lectern.operators.quality import details_quarantine as _details_quarantine
from lectern.operators.quality import valid_details
from lectern.operators.quality import tag_variants as _tag_variants
from lectern.plans.catalog import KEYED_CATALOG_CTE
from lectern.plans.watch_next import RECOMMENDATION_DOCUMENTS_CTE, catalog_and_lists
from lectern.sources.tables import load_inputs, load_requests


def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    i = load_inputs(spark, source_dir)
    return keyed_catalog(i.talks, i.details, i.images, i.tags)


def documents_for(
    spark: SparkSession, source_dir: str, wanted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keyed catalog, the document of every catalog talk or of the ``wanted`` ones (``_id``), and the lists that documents share."""
    keyed, served = catalog_and_lists(spark, source_dir, wanted)
    shown = keyed if wanted is None else keyed.join(wanted, "_id", "left_semi")
    return keyed, rec.talk_documents(shown, served.talks), rec.nest(served.ranked)


def requested_ids(requests: DataFrame) -> DataFrame:
    """``_id``: every talk id that the log asks for."""
    return req.parse_id_requests(requests).where("idx is not null").select(F.col("idx").alias("_id")).distinct()


def parse_id_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requested id of every distinct id-endpoint event."""
    return req.parse_id_requests(load_requests(spark, source_dir))


def parse_tag_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag, page, page size and offset of every distinct tag-search event."""
    return req.parse_tag_requests(load_requests(spark, source_dir))


def request_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status code and message of every distinct request."""
    return req.request_status(load_requests(spark, source_dir), _keyed(spark, source_dir).select("_id"))


def serve_talk_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every id request answered: status and, when found, the recommendation document."""
    requests = load_requests(spark, source_dir)
    return srv.serve_talk_by_id(requests, *documents_for(spark, source_dir, requested_ids(requests)))


def _search_index(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return search.tag_positions(keyed), search.tag_talk_counts(keyed)


def served_by_tag(requests: DataFrame, keyed: DataFrame) -> DataFrame:
    positions, counts = _search_index(keyed)
    return srv.serve_talks_by_tag(requests, positions, counts)


def serve_talks_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tag search answered: status and, when valid, the requested page of ids."""
    return served_by_tag(load_requests(spark, source_dir), _keyed(spark, source_dir))


def replay_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requests that can be answered, with bodies as the client would write them."""
    return req.replay_requests(load_requests(spark, source_dir))


def quarantine_bad_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    return srv.quarantine_requests(load_requests(spark, source_dir), _keyed(spark, source_dir).select("_id"))


def talk_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client's talk cards for every successful search."""
    keyed = _keyed(spark, source_dir)
    return srv.talk_cards(served_by_tag(load_requests(spark, source_dir), keyed), keyed)


def recommendation_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client's recommendation card for every successful id request."""
    requests = load_requests(spark, source_dir)
    keyed, docs, lists = documents_for(spark, source_dir, requested_ids(requests))
    cards = lists.select("list_id", related_video_cards(F.col("watch_next")).alias("watch_next"))
    return srv.recommendation_cards(srv.serve_talk_by_id(requests, keyed, docs, cards))


def display_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The speaker line and searched-tag label of every talk card."""
    keyed = _keyed(spark, source_dir)
    served = served_by_tag(load_requests(spark, source_dir), keyed)
    return srv.display_labels(srv.talk_cards(served, keyed), served)


def tag_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page of every tag's results at the client's page size."""
    return search.tag_pages(_keyed(spark, source_dir))


def tag_talk_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talks and pages per exact tag."""
    return search.tag_talk_counts(_keyed(spark, source_dir))


def details_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows whose duration or publication time cannot be read, with the reason."""
    return _details_quarantine(load_inputs(spark, source_dir).details)


def split_details(spark: SparkSession, source_dir: str, quarantine_table: str) -> DataFrame:
    """Write detail rows that fail a check to ``quarantine_table``; return the rows that pass, unchanged."""
    details = load_inputs(spark, source_dir).details
    _details_quarantine(details).write.mode("errorifexists").parquet(quarantine_table)
    return valid_details(details)


def split_requests(spark: SparkSession, source_dir: str, quarantine_table: str) -> DataFrame:
    """Write requests that cannot be answered to ``quarantine_table``; return the other requests, unchanged."""
    requests = load_requests(spark, source_dir)
    bad = srv.quarantine_requests(requests, _keyed(spark, source_dir).select("_id"))
    bad.write.mode("errorifexists").parquet(quarantine_table)
    kept = spark.read.parquet(quarantine_table).select("request_id")
    return requests.join(kept, "request_id", "left_anti")


def tag_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags written in several spellings that differ only by case or surrounding space."""
    return _tag_variants(load_inputs(spark, source_dir).tags)


# Reference SQL (DuckDB) over views named after the input tables.

ID_REQUESTS_CTE = """
id_raw AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(client_key) AS client_key,
         any_value(body) AS body, any_value(event_idx) AS event_idx
  FROM api_requests WHERE route = '/talk/by-id' GROUP BY request_id
),
id_json AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb FROM id_raw
),
id_parsed AS (
  SELECT request_id, received_at, client_key,
    CASE WHEN body IS NULL THEN event_idx
         WHEN json_type(jb, '$.idx') = 'VARCHAR' AND json_extract_string(jb, '$.idx') <> ''
           THEN json_extract_string(jb, '$.idx')
         WHEN json_type(jb, '$.idx') IN ('BIGINT', 'UBIGINT') AND json_extract_string(jb, '$.idx') <> '0'
           THEN json_extract_string(jb, '$.idx')
    END AS idx,
    (body IS NULL OR jb IS NOT NULL) AS parse_ok
  FROM id_json
)"""

TAG_REQUESTS_CTE = """
tag_raw AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(client_key) AS client_key,
         coalesce(any_value(body), '{}') AS body
  FROM api_requests WHERE route = '/talks/by-tag' GROUP BY request_id
),
tag_json AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb FROM tag_raw
),
tag_members AS (
  SELECT request_id, received_at, client_key, jb IS NOT NULL AS parse_ok,
    CASE WHEN json_type(jb, '$.tag') = 'VARCHAR' AND json_extract_string(jb, '$.tag') <> ''
         THEN json_extract_string(jb, '$.tag') END AS tag,
    json_type(jb, '$.page') AS page_t, json_extract_string(jb, '$.page') AS page_s,
    json_type(jb, '$.doc_per_page') AS size_t, json_extract_string(jb, '$.doc_per_page') AS size_s
  FROM tag_json
),
tag_numbers AS (
  SELECT request_id, received_at, client_key, parse_ok, tag,
    CASE WHEN NOT parse_ok THEN NULL
         WHEN page_t IS NULL OR page_t = 'NULL' OR (page_t = 'VARCHAR' AND page_s = '') OR (page_t = 'BOOLEAN' AND page_s = 'false') THEN 1
         WHEN page_t <> 'VARCHAR' AND TRY_CAST(page_s AS DOUBLE) = 0 THEN 1
         WHEN page_t IN ('BIGINT', 'UBIGINT') OR (page_t = 'VARCHAR' AND regexp_full_match(page_s, '-?[0-9]+'))
           THEN TRY_CAST(page_s AS INTEGER)
    END AS page,
    CASE WHEN NOT parse_ok THEN NULL
         WHEN size_t IS NULL OR size_t = 'NULL' OR (size_t = 'VARCHAR' AND size_s = '') OR (size_t = 'BOOLEAN' AND size_s = 'false') THEN 10
         WHEN size_t <> 'VARCHAR' AND TRY_CAST(size_s AS DOUBLE) = 0 THEN 10
         WHEN size_t IN ('BIGINT', 'UBIGINT') OR (size_t = 'VARCHAR' AND regexp_full_match(size_s, '-?[0-9]+'))
           THEN TRY_CAST(size_s AS INTEGER)
    END AS doc_per_page
  FROM tag_members
),
tag_parsed AS (
  SELECT request_id, received_at, client_key, tag, page, doc_per_page,
    CASE WHEN coalesce(page >= 1 AND doc_per_page >= 1, false)
         THEN doc_per_page::BIGINT * (page::BIGINT - 1) END AS skip,
    parse_ok, coalesce(page >= 1 AND doc_per_page >= 1, false) AS paging_ok
  FROM tag_numbers
)"""

STATUS_CTE = """
id_status AS (
  SELECT p.*,
    CASE WHEN NOT parse_ok THEN 500 WHEN idx IS NULL THEN 500
         WHEN idx NOT IN (SELECT _id FROM keyed) THEN 404 ELSE 200 END AS status_code,
    CASE WHEN NOT parse_ok THEN 'An error occurred while processing your request.'
         WHEN idx IS NULL THEN 'Could not fetch the talk. idx is null.'
         WHEN idx NOT IN (SELECT _id FROM keyed) THEN 'Talk not found.' END AS message
  FROM id_parsed p
),
tag_status AS (
  SELECT p.*,
    CASE WHEN NOT parse_ok THEN 500 WHEN tag IS NULL THEN 500 WHEN NOT paging_ok THEN 500 ELSE 200 END AS status_code,
    CASE WHEN NOT parse_ok THEN 'Could not fetch the talks.' WHEN tag IS NULL THEN 'Could not fetch the talks. Tag is null.'
         WHEN NOT paging_ok THEN 'Could not fetch the talks.' END AS message
  FROM tag_parsed p
),
positions AS (
  SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS position
  FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM keyed) WHERE tag IS NOT NULL
),
by_tag AS (
  SELECT s.request_id, s.skip, s.status_code::INTEGER AS status_code, s.message, s.tag, s.page, s.doc_per_page, s.client_key,
    s.received_at,
    CASE WHEN s.status_code = 200 THEN coalesce((
      SELECT list(p._id ORDER BY p.position) FROM positions p
      WHERE p.tag = s.tag AND p.position > s.skip AND p.position <= s.skip + s.doc_per_page), []::VARCHAR[]) END AS talk_ids
  FROM tag_status s
)"""

SERVING_CTE = KEYED_CATALOG_CTE + "," + ID_REQUESTS_CTE + "," + TAG_REQUESTS_CTE + "," + STATUS_CTE

PARSE_ID_REQUESTS_SQL = "WITH " + ID_REQUESTS_CTE + "\nSELECT * FROM id_parsed"

PARSE_TAG_REQUESTS_SQL = "WITH " + TAG_REQUESTS_CTE + "\nSELECT * FROM tag_parsed"

REQUEST_STATUS_SQL = "WITH " + SERVING_CTE + """
SELECT request_id, '/talk/by-id' AS route, status_code::INTEGER AS status_code, message FROM id_status
UNION ALL
SELECT request_id, '/talks/by-tag', status_code::INTEGER, message FROM tag_status"""

SERVE_TALKS_BY_TAG_SQL = "WITH " + SERVING_CTE + """
SELECT request_id, status_code, message, tag, page, doc_per_page, talk_ids FROM by_tag"""

QUARANTINE_BAD_REQUESTS_SQL = "WITH " + SERVING_CTE + """,
bad AS (
  SELECT request_id, CASE WHEN NOT parse_ok THEN 'bad_json' ELSE 'missing_idx' END AS reason
  FROM id_status WHERE status_code = 500
  UNION ALL
  SELECT request_id, CASE WHEN NOT parse_ok THEN 'bad_json' WHEN tag IS NULL THEN 'missing_tag' ELSE 'bad_paging' END
  FROM tag_status WHERE status_code = 500
),
raw AS (
  SELECT request_id, any_value(route) AS route, any_value(body) AS body, any_value(event_idx) AS event_idx
  FROM api_requests GROUP BY request_id
)
SELECT r.request_id, r.route, r.body, r.event_idx, b.reason FROM raw r JOIN bad b USING (request_id)"""

TAG_PAGES_SQL = "WITH " + KEYED_CATALOG_CTE + """,
positions AS (
  SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS position
  FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM keyed) WHERE tag IS NOT NULL
)
SELECT tag, position::INTEGER AS position, ((position - 1) // 4 + 1)::INTEGER AS page, _id FROM positions"""

TAG_TALK_COUNTS_SQL = "WITH " + KEYED_CATALOG_CTE + """
SELECT tag, count(*)::BIGINT AS n_talks, ceil(count(*) / 4)::BIGINT AS n_pages
FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM keyed) WHERE tag IS NOT NULL GROUP BY tag"""

TALK_CARDS_SQL = "WITH " + SERVING_CTE + """,
items AS (
  SELECT request_id, unnest(talk_ids) AS _id, generate_subscripts(talk_ids, 1) AS position
  FROM by_tag WHERE status_code = 200
)
SELECT i.request_id, i.position::INTEGER AS position, coalesce(k.title, 'Untitled') AS title,
       coalesce(k.description, 'No details available') AS details, coalesce(k.speakers, '') AS mainSpeaker,
       coalesce(k.url, '') AS url, coalesce(k.duration, '') AS duration, coalesce(k.publishedAt, '') AS publishedAt
FROM items i LEFT JOIN keyed k ON i._id = k._id"""

DISPLAY_LABELS_SQL = "WITH " + SERVING_CTE + """,
items AS (
  SELECT request_id, tag, unnest(talk_ids) AS _id, generate_subscripts(talk_ids, 1) AS position
  FROM by_tag WHERE status_code = 200
)
SELECT i.request_id, i.position::INTEGER AS position, 'by ' || coalesce(k.speakers, '') AS speaker_label,
       '#' || i.tag AS tag_label
FROM items i LEFT JOIN keyed k ON i._id = k._id"""

DETAILS_QUARANTINE_SQL = """
SELECT id, description, duration, publishedAt,
  CASE WHEN duration IS NOT NULL AND NOT regexp_full_match(duration, '[0-9]+') THEN 'bad_duration'
       ELSE 'bad_published' END AS reason
FROM talk_details
WHERE (duration IS NOT NULL AND NOT regexp_full_match(duration, '[0-9]+'))
   OR (publishedAt IS NOT NULL AND NOT (
        regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')
        AND TRY_CAST(substr(publishedAt, 1, 10) AS DATE) IS NOT NULL
        AND strftime(TRY_CAST(substr(publishedAt, 1, 10) AS DATE), '%Y-%m-%d') = substr(publishedAt, 1, 10)
        AND TRY_CAST(substr(publishedAt, 12, 2) AS INTEGER) <= 23
        AND TRY_CAST(substr(publishedAt, 15, 2) AS INTEGER) <= 59
        AND TRY_CAST(substr(publishedAt, 18, 2) AS INTEGER) <= 59))"""

SERVE_BY_ID_CTE = RECOMMENDATION_DOCUMENTS_CTE + "," + ID_REQUESTS_CTE + "," + TAG_REQUESTS_CTE + "," + STATUS_CTE + """,
by_id AS (
  SELECT s.request_id, s.status_code::INTEGER AS status_code, s.message,
    CASE WHEN s.status_code = 200 THEN d._id END AS _id,
    CASE WHEN s.status_code = 200 THEN d.title END AS title,
    CASE WHEN s.status_code = 200 THEN d.description END AS description,
    CASE WHEN s.status_code = 200 THEN d.url END AS url,
    CASE WHEN s.status_code = 200 THEN d.image_url END AS image_url,
    CASE WHEN s.status_code = 200 THEN d.watch_next END AS watch_next
  FROM id_status s LEFT JOIN documents d ON d._id = s.idx
)"""

SERVE_TALK_BY_ID_SQL = "WITH " + SERVE_BY_ID_CTE + "\nSELECT * FROM by_id"

RECOMMENDATION_CARDS_SQL = "WITH " + SERVE_BY_ID_CTE + """
SELECT request_id, _id AS id, title, description,
  (_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL) AS is_valid,
  list_transform(coalesce(watch_next, []), lambda x: struct_pack(id := coalesce(x._id, ''), title := coalesce(x.title, ''),
                 url := coalesce(x.url, ''), imageUrl := x.image_url)) AS watchNext
FROM by_id WHERE status_code = 200"""


def endpoint_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The response envelope (status and JSON or text body) of every distinct request."""
    requests = load_requests(spark, source_dir)
    keyed, docs, lists = documents_for(spark, source_dir, requested_ids(requests))
    texts = lists.select("list_id", F.to_json("watch_next", {"ignoreNullFields": "false"}).alias("watch_next"))
    return srv.response_envelopes(srv.serve_talk_by_id(requests, keyed, docs, texts), served_by_tag(requests, keyed), keyed)


def first_page_of_topic(spark: SparkSession, source_dir: str, tag: str = "society", size: int = 10) -> DataFrame:
    """One search answered the way a single request is: the first page of talks carrying ``tag``, by id.

    The ordered limit is planned as a top-k, so only ``size`` rows per task
    reach the final merge.
    """
    return search.paginate(search.with_tag(_keyed(spark, source_dir), tag), [F.col("_id").asc()], page=1, size=size)


FIRST_PAGE_OF_TOPIC_SQL = "WITH " + KEYED_CATALOG_CTE + """
SELECT * FROM keyed WHERE list_contains(tags, 'society') ORDER BY _id LIMIT 10"""

TAG_VARIANTS_SQL = r"""
WITH named AS (
  SELECT id, tag, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS normalized FROM talk_tags WHERE tag IS NOT NULL
),
spellings AS (SELECT normalized, count(DISTINCT tag) AS k FROM named GROUP BY normalized)
SELECT n.normalized, list_sort(list(DISTINCT n.tag)) AS variants, count(*)::BIGINT AS n_rows,
       count(DISTINCT n.id)::BIGINT AS n_talks
FROM named n JOIN spellings s USING (normalized) WHERE s.k >= 2 GROUP BY n.normalized"""

REPLAY_REQUESTS_SQL = "WITH " + ID_REQUESTS_CTE + "," + TAG_REQUESTS_CTE + """
SELECT request_id, received_at, '/talk/by-id' AS route, to_json(struct_pack(idx := idx))::VARCHAR AS body
FROM id_parsed WHERE parse_ok AND idx IS NOT NULL
UNION ALL
SELECT request_id, received_at, '/talks/by-tag', to_json(struct_pack(tag := tag, page := page, doc_per_page := doc_per_page))::VARCHAR
FROM tag_parsed WHERE paging_ok AND tag IS NOT NULL"""
