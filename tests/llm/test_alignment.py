"""Token alignment against both tokenizers and a plain merge of their offsets."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lectern.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("sizes", [(0, 5), (1, 1), (70, 5000), (5000, 70), (3000, 3000), (200, 200_000)])
def test_common_offsets(sizes):
    rng = np.random.default_rng(sum(sizes))
    a, b = (np.unique(rng.integers(0, 3 * max(sizes), n)) for n in sizes)
    at_a, at_b = alignment.common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def brute_force(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    out, links = {}, {}
    visible = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
    letters = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in visible)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    for doc, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            a, b = [], []
        ends_a, ends_b = ({e: k for k, e in enumerate(np.cumsum([len(t) for t in tokens]).tolist())} for tokens in (bytes_a[: len(a)], bytes_b[: len(b)]))
        groups, links[doc], x, y = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            links[doc].append((a[i - 1], b[j - 1]))
            x, y = i, j
        out[doc] = (len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(p for own in links.values() for p in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted((doc, n_a, n_b, n, n, sum(counts[p] == most[p[1]] for p in links[doc]), sum(counts[p] for p in links[doc]), digest) for doc, (n_a, n_b, n, digest) in out.items())


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_links_equal_a_plain_merge(spark, medium_dir):
    rng = random.Random(4)
    texts = [None, "", " ", "  a  b ", "a▁b", "<|endoftext|> a </s>", "x     y", "é" * 3000, "\x00 ok", "日本語 text", "same words", "same words"]
    texts += ["".join(rng.choice(" \n\tab1é'!_　 😀") for _ in range(60)) for _ in range(200)]
    texts += [r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").limit(100).collect()]
    docs = list(enumerate(texts))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' links").repartition(4)
    found = alignment.token_links(table, FOLDER)
    assert sorted(map(tuple, found.collect())) == brute_force(docs)
    assert alignment.token_links(table.limit(0), FOLDER).count() == 0
