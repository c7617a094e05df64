"""Benchmark overlap against a brute-force search of all windows."""

import hashlib
import random
import re

from lectern.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if here := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= here
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def check(spark, folder):
    read = lambda t, c: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()]
    want = brute_force(read("documents", ["doc_id", "text"]), read("benchmark", ["item_id", "text"]))
    got = sorted(map(tuple, decontamination.document_contamination(spark, folder).collect()), key=str)
    assert got == want
    return got


def save(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 row", "'k' kept").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_random_texts_over_few_words(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: rng.choice(["", " ", "é, "]).join(rng.choice(["A ", "b ", "cé-", "7."]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 6, 9, 10, 11, 25]))) for i in range(12)] + [(3, "Zz one two three"), (3, "Zz one two three"), (None, None)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(7, None), (7, ""), (None, "x zz! ONE two, three y"), (8, "word " * 20_000)]
    save(spark, str(tmp_path), docs, items)
    assert any(r[2] for r in check(spark, str(tmp_path)))


def test_white_space_beyond_ascii_belongs_to_words(spark, tmp_path):
    alone = "one two three four five. \u00a0 six seven eight nine"  # ten words, one of them a no-break space
    inside = "ten eleven «\u00a0mot\u00a0» twelve a\u3000b\u2003c thirteen"  # six words
    items = [(1, alone), (2, f"p q r s t {inside} u v w x y")]
    docs = [(1, f"before {alone} after"), (2, f"k l m n o {inside} f g h i j")]
    save(spark, str(tmp_path), docs, items)
    assert [r[1:4] for r in check(spark, str(tmp_path))] == [(12, 10, 1), (16, 0, 0)]


def test_small_tables(spark, medium_dir):
    assert sum(r[5] for r in check(spark, medium_dir)) > 3


def test_filter_keeps_clean_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k", "x"), (2, None, "y"), (3, "clean text", None)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, "B c d e f g h i j K")], "item_id long, text string")
    assert sorted(decontamination.without_benchmark_text(docs, items).collect()) == sorted(docs.where("doc_id > 1").collect())
    assert decontamination.without_benchmark_text(docs, items.limit(0)).count() == 3
    assert decontamination.without_benchmark_text(docs.limit(0), items).count() == 0
