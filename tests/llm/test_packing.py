"""Packing: an exact round trip through the tokenizer, gapless sequences, and few of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lectern.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def check(docs, rows, capacity=1024):
    encode = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode
    want = sorted((str(i), [*encode(t or "", add_special_tokens=False).ids, 2]) for i, t in docs)
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[str(r.doc_id)].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    got = []
    for i, pieces in parts.items():
        pieces.sort(key=lambda r: (r.piece, r.start))
        whole = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        got.append((i, whole))
        if len({r.piece for r in pieces}) == len(pieces):
            assert all(r.length == capacity for r in pieces[1:]) and (len(pieces) == 1 or len(whole) > capacity)
            assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    assert [(i, w) for i, w in want if [x for x, _ in want].count(i) == 1] == sorted((i, w) for i, w in got if [x for x, _ in want].count(i) == 1)
    for s in sequences.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(len(w) for _, w in want)
    assert sum(r.length for r in rows) == total
    return len(sequences), -(-total // capacity)


@needs_tokenizer
def test_small_tables(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = packing.pack(docs, FOLDER, with_ids=True).collect()
    used, least = check([(r.doc_id, r.text) for r in docs.collect()], rows)
    assert used <= least * 1.01 + 1


@needs_tokenizer
def test_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "  a  b ", "a \n b\t c", "x  y  z", "<|endoftext|> a", "it's 12 3a!", "é" * 5000, "a" * 9000, "a b " * 3000]
    texts += ["".join(rng.choice(" \n\tab1é'!_　") for _ in range(60)) for _ in range(300)]
    texts += ["x \u00a0 \u00a0 y", "\u00a0 \u00a0", *("".join(rng.choice(" \n\u00a0\u2003a") for _ in range(9)) for _ in range(500))]
    docs = [*enumerate(texts), (None, "no id")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' length", "1 task")
    check(docs, packing.pack(table, FOLDER, with_ids=True).collect())
    assert packing.pack(table.limit(0), FOLDER).count() == 0


def test_plan_is_small_and_tight():
    rng = random.Random(1)
    histogram = {n: rng.randint(1, 10**9) for n in range(1, 1025)}
    plan = packing.plan_sequences(histogram, 1024)
    assert len(plan) < 20_000
    for n, count in histogram.items():
        ranges = sorted((a, b) for length, a, b, *_ in plan if length == n)
        assert ranges[0][0] == 0 and ranges[-1][1] == count and all(x[1] == y[0] for x, y in zip(ranges, ranges[1:]))
    sequences = max(first + -(-(b - a) // each) for _, a, b, first, each, _ in plan)
    apart = sum(c for n, c in histogram.items() if n > 512)  # no two of these share a sequence
    assert sequences <= max(apart, sum(n * c for n, c in histogram.items()) / 1024) * 1.02
