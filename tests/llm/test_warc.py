"""Archives: an exact round trip, revisits, and records that other gzip readers can open one by one."""

import gzip
import hashlib
import io
import json
from pathlib import Path

from pyspark.sql import functions as F

from lectern.llm import warc


def expected(rows):
    first = {}
    for page, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault((html or "").encode(), page)
    out, seen = [], set()
    for page, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        again = len(data) >= 100 and data in seen
        seen.add(data)
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[data] if again else None))
    return sorted(out, key=str)


def test_small_tables(spark, medium_dir):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()]
    assert sorted(map(tuple, warc.archived_pages(spark, medium_dir).collect()), key=str) == expected(rows)


def test_odd_pages(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 30_000
    rows = [(3, long), (2, long), (2, long), (9, None), (8, ""), (None, long), (7, "x" * 99), (6, "x" * 99), (5, "y" * 100), (4, "y" * 100)]
    table = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a/b c\r\nd' url", "1 key")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, warc.archived_pages(spark, str(tmp_path)).collect()), key=str) == expected(rows)
    table.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{tmp_path}/none").count() == 0


def test_members_open_alone(spark, tmp_path):
    pages = spark.createDataFrame([("1", "http://a", "one"), ("2", "http://b", "two")], "key string, url string, html string").coalesce(1)
    captures = warc.write_archives(pages, str(tmp_path / "streams"))
    (archive,) = warc.normalise_archives(captures, str(tmp_path / "streams"), str(tmp_path / "members"), F.col("key")).collect()
    data = Path(tmp_path, "members", f"{archive.archive}.warc.gz").read_bytes()
    index = [json.loads(x) for x in Path(tmp_path, "members", f"{archive.archive}.index").read_text().splitlines()]
    payloads = [next(warc.read_records(io.BytesIO(gzip.decompress(data[e["offset"] : e["offset"] + e["length"]]))))[2] for e in index]
    assert payloads == [b"one", b"two"] and len(list(warc.read_records(io.BytesIO(gzip.decompress(data))))) == 2
