"""Watch-next jobs: candidate lists, scores, recommendations and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import recommend as rec
from lectern.operators import related as rel
from lectern.operators.catalog import keyed_catalog
from lectern.plans.catalog import BUILD_CATALOG_CTE, KEYED_CATALOG_CTE
from lectern.sources import documents
from lectern.sources.csv import read_plain_csv, read_quoted_csv
from lectern.sources.tables import (
    DETAIL_COLUMNS, EDGE_COLUMNS, IMAGE_COLUMNS, TAG_COLUMNS, TALK_COLUMNS, load_inputs,
)
from lectern.session import work_path


def build_watch_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watch-next rows: enriched topic talks with the candidate list of each related target, distinct."""
    i = load_inputs(spark, source_dir)
    return rel.build_watch_next(i.talks, i.details, i.images, i.tags, i.related)


def invert_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each related target with the sorted list of talks pointing to it."""
    return rel.invert_edges(load_inputs(spark, source_dir).related)


def watch_next_first_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one watch-next row the id endpoint reads per talk: its tags and smallest list."""
    i = load_inputs(spark, source_dir)
    return rel.watch_next_first_list(i.talks, i.tags, i.related)


def watch_next_list_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List length, distinct sources and element bound of every related target."""
    return rel.watch_next_list_sizes(load_inputs(spark, source_dir).related)


def tag_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted topic score of every watch-next talk."""
    i = load_inputs(spark, source_dir)
    return rec.score_talks(rel.watch_next_first_list(i.talks, i.tags, i.related))


def catalog_and_lists(spark: SparkSession, source_dir: str, wanted: DataFrame | None = None) -> tuple[DataFrame, rec.ServedLists]:
    """The keyed catalog and the ranked recommendations of its talks, or of the ``wanted`` ones (``_id``)."""
    i = load_inputs(spark, source_dir)
    keyed = keyed_catalog(i.talks, i.details, i.images, i.tags)
    return keyed, rec.served_lists(rel.topic_tag_lists(i.talks, i.tags), i.related, keyed, wanted)


def recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked recommendations of every catalog talk (the flagship query)."""
    return catalog_and_lists(spark, source_dir)[1].by_talk()


def recommendation_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id endpoint's response document of every catalog talk."""
    keyed, served = catalog_and_lists(spark, source_dir)
    return rec.attach_lists(rec.talk_documents(keyed, served.talks), rec.nest(served.ranked))


def top_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each talk's title and description with the link and image of its first recommendation."""
    keyed, served = catalog_and_lists(spark, source_dir)
    first = rec.nest(served.ranked.where("rank = 1"))
    return rec.top_recommendation(rec.attach_lists(rec.talk_documents(keyed, served.talks), first))


def dropped_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per talk with a list: listed ids, ids the catalog holds, and ids lost."""
    i = load_inputs(spark, source_dir)
    keyed = keyed_catalog(i.talks, i.details, i.images, i.tags)
    return rec.dropped_candidates(rel.watch_next_first_list(i.talks, i.tags, i.related), keyed)


def related_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out- and in-degree over distinct edges, and whether each id is a listed talk."""
    i = load_inputs(spark, source_dir)
    return rel.related_degree(i.related, i.talks)


def co_related_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of talks sharing related targets, with the number shared."""
    return rel.co_related_pairs(load_inputs(spark, source_dir).related)


def reciprocal_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of talks that name each other as related."""
    return rel.reciprocal_edges(load_inputs(spark, source_dir).related)


def refresh_watch_next_from_csv(
    spark: SparkSession, talks_csv: str, details_csv: str, images_csv: str, tags_csv: str, related_csv: str,
    target_root: str, mode: str = "overwrite", multi_line: bool = False,
) -> str:
    """The whole watch-next job over raw CSV exports; returns the written version or segment."""
    rows = rel.build_watch_next(
        read_quoted_csv(spark, talks_csv, TALK_COLUMNS, multi_line),
        read_quoted_csv(spark, details_csv, DETAIL_COLUMNS, multi_line),
        read_quoted_csv(spark, images_csv, IMAGE_COLUMNS, multi_line),
        read_plain_csv(spark, tags_csv, TAG_COLUMNS, multi_line),
        read_quoted_csv(spark, related_csv, EDGE_COLUMNS, multi_line),
    )
    return documents.write_unkeyed_documents(spark, rows, target_root, mode=mode)


def refresh_watch_next_into(spark: SparkSession, source_dir: str, target_root: str, mode: str = "overwrite") -> DataFrame:
    """Run the watch-next job on ``source_dir`` into the collection at ``target_root``; return the collection."""
    i = load_inputs(spark, source_dir)
    rows = rel.build_watch_next(i.talks, i.details, i.images, i.tags, i.related)
    documents.write_unkeyed_documents(spark, rows, target_root, mode=mode)
    return documents.read_collection(spark, target_root)


def refresh_watch_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watch-next collection after one overwrite run into a fresh folder."""
    return refresh_watch_next_into(spark, source_dir, work_path(spark, "watch-next"))


# Reference SQL (DuckDB) over views named after the input tables.

TOPIC_LIST_SQL = "['society', 'politics', 'economics', 'health', 'sustainability']"

SCORE_EXPR_SQL = """coalesce(list_sum(list_transform(tags, lambda t: CASE t
    WHEN 'society' THEN 10 WHEN 'politics' THEN 9 WHEN 'economics' THEN 8
    WHEN 'sustainability' THEN 8 WHEN 'health' THEN 6 ELSE 0 END)), 0)::BIGINT"""

INVERT_EDGES_CTE = """
inverted AS (
  SELECT related_id, coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []::VARCHAR[]) AS related_videos_id_list
  FROM related_videos GROUP BY related_id
)"""

WATCH_NEXT_CTE = BUILD_CATALOG_CTE + "," + INVERT_EDGES_CTE + f""",
watch_next AS (
  SELECT DISTINCT b._id AS video_id, b.slug, b.speakers, b.title, b.url, b.description, b.duration,
         b.publishedAt, b.image_url, b.tags, v.related_videos_id_list
  FROM built b
  LEFT JOIN related_videos e ON b._id = e.id
  LEFT JOIN inverted v ON e.related_id = v.related_id
  WHERE list_has_any(b.tags, {TOPIC_LIST_SQL})
),
first_list AS (
  SELECT video_id, any_value(tags) AS tags, min(related_videos_id_list) AS related_videos_id_list
  FROM watch_next WHERE video_id IS NOT NULL GROUP BY video_id
)"""

INVERT_EDGES_SQL = "WITH " + INVERT_EDGES_CTE + "\nSELECT * FROM inverted"

BUILD_WATCH_NEXT_SQL = "WITH " + WATCH_NEXT_CTE + "\nSELECT * FROM watch_next"

WATCH_NEXT_FIRST_LIST_SQL = "WITH " + WATCH_NEXT_CTE + "\nSELECT * FROM first_list"

TAG_SCORE_SQL = "WITH " + WATCH_NEXT_CTE + f"\nSELECT video_id, {SCORE_EXPR_SQL} AS score FROM first_list"

RECOMMEND_CTE = KEYED_CATALOG_CTE + "," + INVERT_EDGES_CTE + f""",
watch_next AS (
  SELECT DISTINCT b._id AS video_id, b.slug, b.speakers, b.title, b.url, b.description, b.duration,
         b.publishedAt, b.image_url, b.tags, v.related_videos_id_list
  FROM built b
  LEFT JOIN related_videos e ON b._id = e.id
  LEFT JOIN inverted v ON e.related_id = v.related_id
  WHERE list_has_any(b.tags, {TOPIC_LIST_SQL})
),
first_list AS (
  SELECT video_id, any_value(tags) AS tags, min(related_videos_id_list) AS related_videos_id_list
  FROM watch_next WHERE video_id IS NOT NULL GROUP BY video_id
),
scores AS (SELECT video_id, {SCORE_EXPR_SQL} AS score FROM first_list),
cands AS (
  SELECT DISTINCT video_id, unnest(related_videos_id_list) AS _id FROM first_list
  WHERE video_id IN (SELECT _id FROM keyed) AND related_videos_id_list IS NOT NULL
),
ranked AS (
  SELECT c.video_id,
         row_number() OVER (PARTITION BY c.video_id ORDER BY coalesce(s.score, 0) DESC, c._id ASC)::INTEGER AS rank,
         c._id, k.title, k.url, k.image_url, coalesce(s.score, 0)::BIGINT AS next_video_count
  FROM cands c JOIN keyed k ON c._id = k._id LEFT JOIN scores s ON s.video_id = c._id
)"""

RECOMMEND_SQL = "WITH " + RECOMMEND_CTE + "\nSELECT * FROM ranked"

TOP_RECOMMENDATION_SQL = "WITH " + RECOMMEND_CTE + """
SELECT k._id, k.title, k.description, r.url AS top_url, r.image_url AS top_image_url
FROM keyed k LEFT JOIN ranked r ON r.video_id = k._id AND r.rank = 1"""

DROPPED_CANDIDATES_SQL = "WITH " + KEYED_CATALOG_CTE + "," + INVERT_EDGES_CTE + f""",
watch_next AS (
  SELECT DISTINCT b._id AS video_id, b.tags, v.related_videos_id_list
  FROM built b
  LEFT JOIN related_videos e ON b._id = e.id
  LEFT JOIN inverted v ON e.related_id = v.related_id
  WHERE list_has_any(b.tags, {TOPIC_LIST_SQL})
),
first_list AS (
  SELECT video_id, min(related_videos_id_list) AS related_videos_id_list
  FROM watch_next WHERE video_id IS NOT NULL GROUP BY video_id
),
listed AS (
  SELECT DISTINCT video_id, unnest(related_videos_id_list) AS _id FROM first_list WHERE related_videos_id_list IS NOT NULL
)
SELECT video_id, count(*)::BIGINT AS n_listed,
       count(*) FILTER (WHERE _id IN (SELECT _id FROM keyed))::BIGINT AS n_kept,
       (count(*) - count(*) FILTER (WHERE _id IN (SELECT _id FROM keyed)))::BIGINT AS n_dropped
FROM listed GROUP BY video_id"""

WATCH_NEXT_LIST_SIZES_SQL = """
SELECT related_id, count(id)::BIGINT AS n_sources, count(DISTINCT id)::BIGINT AS n_distinct_sources,
       (count(id) * count(id))::BIGINT AS list_elements
FROM related_videos WHERE related_id IS NOT NULL GROUP BY related_id"""

DISTINCT_EDGES_CTE = """
dedges AS (SELECT DISTINCT id, related_id FROM related_videos WHERE id IS NOT NULL AND related_id IS NOT NULL)"""

RELATED_DEGREE_SQL = "WITH " + DISTINCT_EDGES_CTE + """,
nodes AS (SELECT id FROM dedges UNION SELECT related_id FROM dedges)
SELECT n.id,
  (SELECT count(*) FROM dedges e WHERE e.id = n.id)::BIGINT AS out_degree,
  (SELECT count(*) FROM dedges e WHERE e.related_id = n.id)::BIGINT AS in_degree,
  n.id IN (SELECT id FROM talks WHERE id IS NOT NULL) AS is_listed
FROM nodes n"""

CO_RELATED_PAIRS_SQL = "WITH " + DISTINCT_EDGES_CTE + """
SELECT a.id AS id_a, b.id AS id_b, count(*)::BIGINT AS n_shared
FROM dedges a JOIN dedges b ON a.related_id = b.related_id AND a.id < b.id
GROUP BY a.id, b.id"""

RECIPROCAL_EDGES_SQL = "WITH " + DISTINCT_EDGES_CTE + """
SELECT a.id AS id_a, a.related_id AS id_b
FROM dedges a JOIN dedges b ON a.id = b.related_id AND a.related_id = b.id
WHERE a.id < a.related_id"""

RECOMMENDATION_DOCUMENTS_CTE = RECOMMEND_CTE + """,
documents AS (
  SELECT k._id, k.title, k.description, k.url, k.image_url,
    coalesce((SELECT list(struct_pack(_id := r._id, title := r.title, url := r.url, image_url := r.image_url,
                                      next_video_count := r.next_video_count) ORDER BY r.rank)
              FROM ranked r WHERE r.video_id = k._id), []) AS watch_next
  FROM keyed k
)"""

RECOMMENDATION_DOCUMENTS_SQL = "WITH " + RECOMMENDATION_DOCUMENTS_CTE + "\nSELECT * FROM documents"

REFRESH_WATCH_NEXT_SQL = BUILD_WATCH_NEXT_SQL
