"""Credentials in text, told apart from widely copied examples by who owns the places they occur in.

Every text is scanned once. The hash of each candidate value is then counted
over the distinct repositories and owners that hold it: a value that only one
owner has looks live, one that many owners have is a sample key, a test
fixture or a checksum of something public. Looser patterns, which alone would
report too much, are reported only where that count says "live".
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.common import documents, hex_digest, written

#: Kind, pattern, group that holds the value, and its least length. "hex" asks for its length in the pattern,
#: which finds the same runs and skips the many short ones.
CERTAIN = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
#: A mixed token without context; it counts only if its characters are as varied as random ones and few owners have it.
LOOSE = ("opaque", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}"), 0, 24)
LEAST_BITS = 4.0
#: A value held by more owners than this is an example that people copy.
MOST_OWNERS = 2

KINDS = [kind for kind, *_ in [*CERTAIN, LOOSE]]


def _bits(value: str) -> float:
    """Entropy per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _random_looking(value: str) -> bool:
    return all(re.search(c, value) for c in ("[a-z]", "[A-Z]", "[0-9]")) and _bits(value) >= LEAST_BITS


def find_candidates(text: str) -> list[dict]:
    """Spans in code points, ends exclusive, by start and then kind; ``value`` is a hash of the credential itself."""
    found = []
    for order, (kind, pattern, group, least) in enumerate([*CERTAIN, LOOSE]):
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least and (kind != "opaque" or _random_looking(value)):
                found.append((m.start(), order, m.end(), hashlib.sha256(value.encode()).digest()[:16]))
    return [{"start": s, "kind": KINDS[k], "end": e, "value": v} for s, k, e, v in sorted(found)]


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("value", pa.binary())])


_FOUND = T.ArrayType(T.StructType().add("start", "long").add("kind", "string").add("end", "long").add("value", "binary"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = pa.array([find_candidates(t.as_py() or "") for t in b.column("text")], pa.list_(_SPAN))
        yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("row", "kept", "owner", "repository")), found], ["row", "kept", "owner", "repository", "found"])


def value_ownership(candidates: DataFrame) -> DataFrame:
    """value, n_owners and n_repositories: how widely each candidate value is held. A null owner or repository counts as one."""
    held = candidates.select("value", F.struct("owner").alias("o"), F.struct("owner", "repository").alias("r")).distinct()
    by_owner = held.groupBy("value", "o").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))


def scan_secrets(docs: DataFrame, keep: list[str], owner: Column, repository: Column, most_owners: int = MOST_OWNERS) -> DataFrame:
    """``kept``, a struct of the columns named by ``keep``, and ``found``, the reported spans, for every document.

    A span has start, end, kind, the hash of its value, that value's number of
    owners and repositories, and ``live``: at most ``most_owners`` have it.
    Spans of the certain kinds are always reported. Null and empty texts have
    none. Repeated rows are documents of their own.
    """
    row = F.monotonically_increasing_id().alias("row")
    rows = docs.select(row, F.struct(*keep).alias("kept"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"), "text")
    out = T.StructType([f for f in rows.schema if f.name != "text"]).add("found", _FOUND)
    scanned = written(rows.mapInArrow(_scan, out), "secret-candidates")
    each = scanned.select("row", "owner", "repository", F.inline("found"))
    judged = each.join(value_ownership(each), "value").withColumn("live", F.col("n_owners") <= most_owners)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", order, "end", "kind", "value", "n_owners", "n_repositories", "live")
    reported = judged.where((F.col("kind") != LOOSE[0]) | F.col("live")).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"))
    none = F.array().cast(reported.schema["found"].dataType)
    # Most documents have no candidate; they stay out of the join.
    bare = scanned.where(F.size("found") == 0).select("kept", none.alias("found"))
    rest = scanned.where(F.size("found") > 0).select("row", "kept").join(reported, "row", "left")
    return bare.unionByName(rest.select("kept", F.coalesce("found", none).alias("found")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans of the certain kinds, all spans, and how many look live.

    A source counts as an owner, and its documents of one language as a repository.
    """
    found = F.col("found")
    certain = F.filter(found, lambda s: s.kind != LOOSE[0])
    counts = [F.array_size(F.expr(f"filter(found, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k, *_ in CERTAIN]
    repository = F.concat_ws("/", "source", "lang")
    return scan_secrets(documents(spark, source_dir), ["doc_id"], F.col("source"), repository).select(
        "kept.doc_id", *counts, hex_digest(_listed(certain)).alias("base_sha256"), _listed(found).alias("spans"),
        F.size(F.filter(found, lambda s: s.live)).cast("long").alias("n_live"),
    )


def mask_live_secrets(docs: DataFrame, owner: Column, repository: Column, mask: str = "[secret]", **options) -> DataFrame:
    """All rows and columns, with each live-looking credential in ``text`` replaced by the mask."""
    scanned = scan_secrets(docs, docs.columns, owner, repository, **options)
    text = F.col("kept.text")

    def step(done: Column, s: Column) -> Column:
        """Overlapping spans share one mask."""
        more = F.concat(done.text, F.substring(text, done.at + 1, s.start.cast("int") - done.at), F.lit(mask))
        return F.struct(F.when(s.start >= done.at, more).otherwise(done.text).alias("text"), F.greatest(done.at, s.end.cast("int")).alias("at"))

    live = F.filter("found", lambda s: s.live)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(live, start, step, lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))))
    fixed = F.when(F.size(live) > 0, masked).otherwise(text)
    return scanned.select(*[(fixed if c == "text" else F.col("kept").getField(c)).alias(c) for c in docs.columns])
