"""Reading the endpoint event log: request arguments, defaults and status.

Bodies are raw JSON text. They are parsed once into a variant, which keeps
JSON types apart (the string ``"0"`` is a valid id, the number ``0`` is a
missing one) and turns truncated text into null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern import DEFAULT_PAGE, DEFAULT_PAGE_SIZE
from lectern.functions.payloads import encode_json

BY_ID = "/talk/by-id"
BY_TAG = "/talks/by-tag"

MSG_ERROR = "An error occurred while processing your request."
MSG_IDX_NULL = "Could not fetch the talk. idx is null."
MSG_NOT_FOUND = "Talk not found."
MSG_TAGS_FAILED = "Could not fetch the talks."
MSG_TAG_NULL = "Could not fetch the talks. Tag is null."


def distinct_requests(requests: DataFrame, route: str | None = None) -> DataFrame:
    """One row per request id; redelivered copies are identical, so any copy will do.

    The route filter runs before the de-duplication so it reaches the scan.
    """
    rows = requests if route is None else requests.where(F.col("route") == F.lit(route))
    return rows.dropDuplicates(["request_id"])


def _with_members(rows: DataFrame, body: Column, names: list[str]) -> DataFrame:
    """Parse ``body`` once; add ``_obj`` and, per member, its JSON type ``_t_<name>`` and text ``_s_<name>``.

    ``_obj`` tells whether the body is one complete JSON object. It is read
    as the first of two list entries, so text after the object shows. Of a
    repeated member the last one counts.
    """
    schema = f"array<struct<{', '.join(f'{name}: variant' for name in names)}>>"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = rows.withColumn("_v", F.from_json(F.concat(F.lit("["), body, F.lit(",null]")), schema, strict))
    complete = (F.size("_v") == 2) & F.get("_v", F.lit(0)).isNotNull() & F.get("_v", F.lit(1)).isNull()
    parsed = parsed.withColumn("_obj", F.coalesce(complete, F.lit(False)))
    members = []
    for name in names:
        member = F.when(F.col("_obj"), F.get("_v", F.lit(0)).getField(name))
        members.append(F.schema_of_variant(member).alias(f"_t_{name}"))
        members.append(F.try_variant_get(member, "$", "string").alias(f"_s_{name}"))
    return parsed.select("*", *members)


def _is_integer(kind: Column) -> Column:
    return (kind == F.lit("BIGINT")) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def parse_id_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """``request_id, received_at, client_key, idx, parse_ok`` for distinct id requests.

    Bodies are parsed before copies are removed: the de-duplication then
    moves the few parsed fields instead of the raw text, and filters on
    parsed values stay above it instead of re-parsing inside the filter.

    A null body means the id came outside it (``event_idx``). Otherwise the
    body must be a complete JSON object; ``idx`` is a JSON string as
    written or a non-zero JSON integer as text; ``""``, ``0``, ``false``,
    ``null`` or a missing member give no id.
    """
    rows = _with_members(requests.where(F.col("route") == F.lit(BY_ID)), F.col("body"), ["idx"])
    kind, text = F.col("_t_idx"), F.col("_s_idx")
    member = (
        F.when((kind == F.lit("STRING")) & (text != F.lit("")), text)
        .when(_is_integer(kind) & (text != F.lit("0")), text)
    )
    parse_ok = F.when(F.col("body").isNull(), F.lit(True)).otherwise(F.col("_obj"))
    idx = F.when(F.col("body").isNull(), F.col("event_idx")).when(parse_ok, member)
    parsed = rows.select("request_id", "received_at", "client_key", idx.alias("idx"), parse_ok.alias("parse_ok"))
    return parsed.dropDuplicates(["request_id"]) if dedupe else parsed


def _paging_value(name: str, default: int) -> Column:
    """A JSON integer or a string of digits (optional leading '-') as INT.

    A missing member, null, ``false``, ``""`` and the number 0 give the default. The string ``"0"`` is a value.
    """
    kind, text = F.col(f"_t_{name}"), F.col(f"_s_{name}")
    is_text = kind == F.lit("STRING")
    readable = _is_integer(kind) | (is_text & text.rlike(r"^-?[0-9]+\z"))
    no_value = is_text & (text == F.lit("")) | (kind == F.lit("BOOLEAN")) & (text == F.lit("false"))
    zero = ~is_text & (text.try_cast("double") == 0.0)
    missing = kind.isNull() | (kind == F.lit("VOID")) | F.coalesce(no_value | zero, F.lit(False))
    return F.when(missing, F.lit(default)).when(readable, text.try_cast("int"))


def parse_tag_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Tag, page, page size and offset of each distinct tag-search request.

    A null body reads as an empty object. ``tag`` is a non-empty JSON string
    as written. ``page`` defaults to 1 and ``doc_per_page`` to 10; ``skip``
    is ``doc_per_page * (page - 1)`` when both are at least 1.
    """
    rows = _with_members(
        requests.where(F.col("route") == F.lit(BY_TAG)), F.coalesce(F.col("body"), F.lit("{}")), ["tag", "page", "doc_per_page"]
    )
    parse_ok = F.col("_obj")
    tag = F.when(parse_ok & (F.col("_t_tag") == F.lit("STRING")) & (F.col("_s_tag") != F.lit("")), F.col("_s_tag"))
    page = F.when(parse_ok, _paging_value("page", DEFAULT_PAGE))
    size = F.when(parse_ok, _paging_value("doc_per_page", DEFAULT_PAGE_SIZE))
    out = rows.select(
        "request_id", "received_at", "client_key",
        tag.alias("tag"), page.alias("page"), size.alias("doc_per_page"), parse_ok.alias("parse_ok"),
    )
    if dedupe:
        out = out.dropDuplicates(["request_id"])
    paging_ok = F.coalesce((F.col("page") >= 1) & (F.col("doc_per_page") >= 1), F.lit(False))
    skip = F.when(paging_ok, F.col("doc_per_page").cast("bigint") * (F.col("page").cast("bigint") - 1))
    return out.select(
        "request_id", "received_at", "client_key", "tag", "page", "doc_per_page",
        skip.alias("skip"), "parse_ok", paging_ok.alias("paging_ok"),
    )


def id_status(parsed: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Add ``found``, ``status_code`` and ``message`` to parsed id requests.

    ``catalog_ids`` holds one ``_id`` per row. Requests are matched to the
    catalog by a left join on the requested id; a very popular id is split
    over several tasks by adaptive execution.
    """
    ids = catalog_ids.select(F.col("_id").alias("idx"), F.lit(True).alias("found"))
    joined = parsed.join(ids, "idx", "left")
    code = (
        F.when(~F.col("parse_ok"), F.lit(500))
        .when(F.col("idx").isNull(), F.lit(500))
        .when(F.col("found").isNull(), F.lit(404))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(~F.col("parse_ok"), F.lit(MSG_ERROR))
        .when(F.col("idx").isNull(), F.lit(MSG_IDX_NULL))
        .when(F.col("found").isNull(), F.lit(MSG_NOT_FOUND))
    )
    return joined.withColumn("status_code", code.cast("int")).withColumn("message", message)


def tag_status(parsed: DataFrame) -> DataFrame:
    """Add ``status_code`` and ``message`` to parsed tag requests (200 even for no match)."""
    code = (
        F.when(~F.col("parse_ok"), F.lit(500))
        .when(F.col("tag").isNull(), F.lit(500))
        .when(~F.col("paging_ok"), F.lit(500))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(~F.col("parse_ok"), F.lit(MSG_TAGS_FAILED))
        .when(F.col("tag").isNull(), F.lit(MSG_TAG_NULL))
        .when(~F.col("paging_ok"), F.lit(MSG_TAGS_FAILED))
    )
    return parsed.withColumn("status_code", code.cast("int")).withColumn("message", message)


def request_status(
    requests: DataFrame, catalog_ids: DataFrame, dedupe: bool = True, with_time: bool = False,
) -> DataFrame:
    """``request_id, route, status_code, message`` for every distinct request.

    ``dedupe=False`` is for input that already holds each request once
    (such as the de-duplicated stream); ``with_time`` keeps ``received_at``.
    """
    extra = ["received_at"] if with_time else []
    by_id = id_status(parse_id_requests(requests, dedupe), catalog_ids).select(
        "request_id", F.lit(BY_ID).alias("route"), "status_code", "message", *extra
    )
    by_tag = tag_status(parse_tag_requests(requests, dedupe)).select(
        "request_id", F.lit(BY_TAG).alias("route"), "status_code", "message", *extra
    )
    return by_id.unionByName(by_tag)


def replay_requests(requests: DataFrame) -> DataFrame:
    """``request_id, received_at, route, body``: canonical bodies of the distinct requests that can be answered.

    Defaults are filled in and members that the endpoints ignore are left
    out, so parsing these bodies gives the values of the original ones.
    """
    by_id = parse_id_requests(requests).where(F.col("parse_ok") & F.col("idx").isNotNull())
    by_tag = parse_tag_requests(requests).where(F.col("paging_ok") & F.col("tag").isNotNull())
    return by_id.select("request_id", "received_at", F.lit(BY_ID).alias("route"), encode_json("idx").alias("body")).unionByName(
        by_tag.select("request_id", "received_at", F.lit(BY_TAG).alias("route"), encode_json("tag", "page", "doc_per_page").alias("body"))
    )


def quarantine_reason() -> Column:
    """Why a request with status 500 cannot be answered."""
    return (
        F.when(~F.col("parse_ok"), F.lit("bad_json"))
        .when(F.col("route") == F.lit(BY_ID), F.when(F.col("idx").isNull(), F.lit("missing_idx")))
        .when(F.col("tag").isNull(), F.lit("missing_tag"))
        .when(~F.col("paging_ok"), F.lit("bad_paging"))
    )
