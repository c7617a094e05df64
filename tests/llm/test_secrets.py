"""Secret scan: spans against plain regular expressions, ownership, and masking. All credentials here are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from lectern.llm import secrets

KEY = "AKIA" + "ABCDEFGH12345678"
OWN = "q7RtY2uVbN9xLmK4pWz8SdF1"  # varied enough to look random
ROWS = [
    (1, f"token = 'abc123xyz' and {KEY}", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, f"Password:short PASSWD=longer66 {OWN}", "en", "b"),
    (5, "0123456789abcdef01234567 é api_key: 0123456789abcdef01234567", "en", "c"),
    (5, "0123456789abcdef01234567 é api_key: 0123456789abcdef01234567", "en", "c"),
    (6, "token=shared99", "en", "a"), (7, "token=shared99", "en", "b"), (8, "token=shared99", "en", "c"),
    (9, "paſſword=abcdefgh", "en", "d"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


def check(spark, folder):
    texts = {(r.doc_id, plain_spans(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = secrets.document_secrets(spark, folder).collect()
    assert {(r.doc_id, r.base_sha256) for r in got} == {(i, hashlib.sha256(s.encode()).hexdigest()) for i, s in texts}
    return got


def test_spans_match_plain_expressions(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = check(spark, str(tmp_path))
    assert len(got) == len(ROWS)
    by_id = {r.doc_id: r for r in got}
    assert "opaque" in by_id[4].spans and by_id[4].n_live == 2
    assert by_id[6].n_assign == 1 and by_id[6].n_live == 0  # three owners have it
    assert by_id[9].spans == ""


def test_spans_match_on_the_small_tables(spark, medium_dir):
    check(spark, medium_dir)


def test_live_values_are_masked_and_shared_ones_stay(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("owner", F.lit(7)).withColumn("row", F.lit("x"))
    out = secrets.mask_live_secrets(docs, F.col("source"), F.col("source"))
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[1] == "[secret]' and [secret]" and texts[6] == "token=shared99" and texts[2] is None and texts[3] == ""
    assert texts[5] == "[secret] é [secret]"
    assert out.count() == len(ROWS)


def test_empty_table(spark):
    assert secrets.mask_live_secrets(spark.createDataFrame([], SCHEMA), F.col("source"), F.col("source")).count() == 0
