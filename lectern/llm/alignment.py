"""Align the tokens of two vocabularies over the same texts.

Tokens of both cover the same bytes, so each tokenization is a rising list of
byte offsets where its tokens end. Offsets in both lists cut the text into
groups: the shortest runs of tokens that spell the same bytes. The shorter
list drives the search for them, galloping through the longer one.

Tokens that end together are linked. One of them spells the end of the other,
so the vocabularies bound how many different links there are (about a million
for 50,000 tokens on each side), and their counts over all documents fit in
every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.common import documents, hex_digest, written
from lectern.llm.packing import TokenIds
from lectern.llm.words import text_slices

#: Every so many values one is searched first, and the others start from its place.
STRIDE = 64
SLICE_BYTES = 1 << 20


def gallop(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The place in ``within`` of the first entry that is not below each value; both lists rise.

    Each search starts at a known lower bound, doubles its steps until it has
    passed the value, and then halves the last step.
    """
    if len(values) <= STRIDE:
        low = np.zeros(len(values), dtype=np.int64)
    else:
        low = np.repeat(gallop(values[::STRIDE], within), STRIDE)[: len(values)]
    high, step, going = low.copy(), 1, np.arange(len(values))
    while len(going):
        going = going[high[going] < len(within)]
        going = going[within[high[going]] < values[going]]
        low[going] = high[going] + 1
        high[going] = np.minimum(low[going] + step, len(within))
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = within[middle] < values[going]
        low[going[below]] = middle[below] + 1
        high[going[~below]] = middle[~below]
        going = going[low[going] < high[going]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both rising lists of the offsets that both hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = gallop(short, long)
    found = np.flatnonzero(at < len(long))
    found = found[long[at[found]] == short[found]]
    return (found, at[found]) if short is a else (at[found], found)


class _Vocabulary:
    """Byte lengths and spellings of tokens by id, and their ids as text for writing groups."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.length = np.array([len(t) for t in tokens])
        self.count = len(tokens)


def _first_vocabulary(ids: TokenIds) -> _Vocabulary:
    tokens = [b""] * (max(ids.ranks.values()) + 1)
    for token, i in ids.ranks.items():
        tokens[i] = token
    return _Vocabulary(tokens)


def _second_vocabulary(model) -> _Vocabulary:
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return _Vocabulary([bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else p.replace("▁", " ").encode() for i, p in pieces])


def _joined(values: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The chosen values as one run of bytes, and where each starts and ends."""
    taken = values.take(pa.array(at))
    bounds = np.frombuffer(taken.buffers()[1], dtype=np.int64)[: len(at) + 1]
    return memoryview(taken.buffers()[2] or b"").cast("B"), bounds


def _align(folder: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encode = TokenIds(folder)
        model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        one, two = _first_vocabulary(encode), _second_vocabulary(model)
        # Ids as they stand in a group: followed by a comma, or by the end of the group's half.
        signs = [f"{i}{sign}".encode() for count, last in ((one.count, "|"), (two.count, ";")) for sign in (",", last) for i in range(count)]
        signs = pa.array(signs, pa.large_binary())
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                a = [np.frombuffer(encode.plain(" " + t), dtype="<u4") if t else np.zeros(0, dtype="<u4") for t in texts]
                b = [np.array(ids, dtype="<u4") for ids in model.encode(texts, num_threads=1)]
                spelled, bounds = _joined(two.tokens, np.concatenate(b))
                ends = bounds[np.cumsum([0, *map(len, b)])]
                for i, text in enumerate(texts):
                    if not text or spelled[ends[i] : ends[i + 1]] != b" " + text.encode():
                        a[i], b[i] = a[i][:0], b[i][:0]
                first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
                a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
                last_a, last_b = common_ends(np.cumsum(one.length[a]), np.cumsum(two.length[b]))
                groups = np.searchsorted(last_a, first_a)  # the first group of each document

                # All tokens in the order of the groups: those of A, then those of B.
                group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
                order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
                a_signs, b_signs = a.copy(), b + 2 * one.count
                a_signs[last_a] += one.count
                b_signs[last_b] += two.count
                line, bounds = _joined(signs, np.concatenate([a_signs, b_signs])[order])
                cuts = bounds[first_a + first_b].tolist()
                written_groups = [str(line[x : max(x, y - 1)], "ascii") for x, y in zip(cuts[:-1], cuts[1:], strict=True)]

                links = (a[last_a] * two.count + b[last_b]).astype("<u4")
                per_document = [links[x:y].tobytes() for x, y in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True)]
                arrays = [pa.array(np.diff(first_a)), pa.array(np.diff(first_b)), pa.array(np.diff(groups)), pa.array(written_groups, pa.string()), pa.array(per_document, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return align


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups and links of each document, for the two vocabularies in the folder.

    ``groups`` lists ids like ``a1,a2|b1;a3|b2,b3``. ``links`` holds a
    little-endian 32-bit number for each two tokens that end together: the id
    of the first times the size of the second vocabulary, plus the id of the
    second. Null and empty texts have no tokens, and neither have texts that
    the second vocabulary doesn't spell as written, such as those that hold
    its sign for a space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_align(tokenizer_dir), f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def _distinct_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, counts = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), dtype="<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """link and n: how often each two tokens end together, over all documents."""
    return aligned.select("links").mapInArrow(_distinct_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def _rate(links: np.ndarray, counts: np.ndarray, second: int):
    """Sum of the counts of each document's links, and how many of them are the most frequent of their second token."""
    most = np.zeros(second, dtype=np.int64)
    np.maximum.at(most, links % second, counts)
    best = counts == most[links % second]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.searchsorted(links, np.frombuffer(x.as_py(), dtype="<u4")) for x in batch.column("links")]
            arrays = [pa.array([int(v[at].sum()) for at in own], pa.int64()) for v in (best, counts)]
            rest = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *arrays], [*rest, "n_best", "count_sum"])

    return rate


def token_links(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The aligned documents with n_links, n_best and count_sum, and a digest of their groups.

    ``n_best`` counts the links that are the most frequent ones of their
    second token over all documents, ties included.
    """
    from sentencepiece import SentencePieceProcessor

    second = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")).get_piece_size()
    digest = F.when(F.col("groups") == "", "").otherwise(hex_digest(F.col("groups")))
    aligned = written(align_tokens(docs, tokenizer_dir).withColumn("groups", digest), "token-links")
    table = link_counts(aligned).toArrow().sort_by("link")  # bounded by the vocabularies
    links, counts = table.column("link").to_numpy(), table.column("n").to_numpy()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    rated = aligned.mapInArrow(_rate(links, counts, second), f"{schema}, n_best long, count_sum long")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_token_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents aligned, with the tokenizer files of the folder that TOKENIZER_DIR names."""
    return token_links(documents(spark, source_dir), os.environ["TOKENIZER_DIR"])
