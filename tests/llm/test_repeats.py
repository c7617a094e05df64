"""Repeat removal against a dictionary of all 100-byte strings, and the suffix order against plain sorting."""

import hashlib
import random

import numpy as np
import pytest

from lectern.llm import repeats


def brute_force(docs):
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            piece = hashlib.md5(data[i : i + 100]).digest()
            if piece in seen:
                gone[i : i + 100] = True
            seen.add(piece)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def test_suffix_order():
    rng = np.random.default_rng(1)
    for text in (b"", b"a", b"banana" * 30, b"\0\0\1\0" * 40, b"aaaa" * 50 + b"b", rng.integers(97, 100, 3000, dtype=np.uint8).tobytes()):
        order = repeats.suffix_order(np.frombuffer(text, np.uint8))
        assert sorted(order.tolist()) == list(range(len(text)))
        pieces = [text[i : i + 100] for i in order if i + 100 <= len(text)]
        assert pieces == sorted(pieces)


@pytest.mark.parametrize("crowd", [1_000, 1])
def test_random_documents(spark, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (70, 99, 100, 101, 140, 400)]
    docs = [(i, "".join(rng.choice([*shared, text(rng.randint(0, 90))]) for _ in range(rng.randint(0, 8)))) for i in range(150)]
    docs += [(5, docs[4][1]), (None, docs[4][1]), (200, None), (201, ""), (202, "x" * 3000), (203, "ab" * 1500), (204, "x" * 101)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' row", "1 left").coalesce(1)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, repeats.documents_without_repeats(spark, str(tmp_path)).collect()), key=str) == brute_force(docs)
    assert repeats.remove_repeats(table.limit(0), ["doc_id"]).count() == 0


def test_common_passage_is_not_sorted_by_one_task(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = text(300)
    docs = [(i, text(110) + passage + text(110)) for i in range(1_200)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sort = repeats._repeats_among

    def sort_few(table):
        assert np.unique(table.column("side").to_numpy(), return_counts=True)[1].max() <= 1_000
        return sort(table)

    monkeypatch.setattr(repeats, "_repeats_among", sort_few)
    assert sorted(map(tuple, repeats.documents_without_repeats(spark, str(tmp_path)).collect()), key=str) == brute_force(docs)


def test_small_tables(spark, medium_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, repeats.documents_without_repeats(spark, medium_dir).collect()), key=str) == brute_force(docs)
