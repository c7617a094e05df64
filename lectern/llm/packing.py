"""Pack tokenized documents into fixed-length training sequences.

Best-fit packing is planned over the histogram of piece lengths instead of
over pieces: however large the corpus, there are at most ``capacity``
different lengths. The plan says which ranks within each length go to which
sequences and offsets, and every piece takes its place by joining on its
length and rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.common import documents, written

CAPACITY = 1024
END_ID = 2
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"[^\S\x00-\x7F]")
#: Words whose ids a worker remembers before it starts over.
REMEMBERED = 500_000


class _WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, encoded on first use."""

    def __init__(self, encode, before: str) -> None:
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(self.encode(self.before + word), dtype="<u4").tobytes()
        return ids


class TokenIds:
    """Ids of the byte-level vocabulary in ``folder`` (``byte_bpe_50k``), as bytes.

    A space between other ASCII characters always starts a new word of this
    vocabulary, so texts are encoded word by word and repeated words only
    once. Texts with runs of spaces or with white space beyond ASCII, such as
    no-break spaces, are encoded whole, and those that spell a special token
    go to the tokenizer itself.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self.first, self.later = _WordIds(self.encode, ""), _WordIds(self.encode, " ")

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        """The ids of a text in which special tokens are ordinary text."""
        if "  " in text or not text.isascii() and WIDE_SPACE.search(text):
            return np.array(self.encode(text), dtype="<u4").tobytes()
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


def piece_starts(n: int, capacity: int) -> list[int]:
    """Where a document of n ids is cut: only the first piece may be shorter than the capacity."""
    return [0, *range(n % capacity or capacity, n, capacity)]


def _cut(folder: str, capacity: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TokenIds(folder), np.array([end_id], dtype="<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, columns = [], defaultdict(list)
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                starts = piece_starts(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                    rows.append(row)
                    for name, value in (("piece", piece), ("start", a), ("length", b - a), ("ids_crc32", zlib.crc32(ids[4 * a : 4 * b])), ("nth", seen[b - a])):
                        columns[name].append(value)
                    if with_ids:
                        columns["ids"].append(ids[4 * a : 4 * b])
                    seen[b - a] += 1
            arrays = [pa.array(v, pa.int32() if k == "piece" else pa.binary() if k == "ids" else pa.int64()) for k, v in columns.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array([task] * len(rows), pa.int64()), *arrays], ["doc_id", "task", *columns])

    return cut


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: (length, first rank, end rank, first sequence, pieces per sequence, offset).

    Runs of neighbouring sequences with the same free space are handled as
    one, so the plan's size depends on the number of lengths alone.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, how many)
    plan, used = [], 0
    for length in sorted(histogram, reverse=True):
        rank, end = 0, histogram[length]
        while rank < end:
            space = next((s for s in range(length, capacity + 1) if free[s]), capacity)
            fit = space // length
            if not free[space]:
                needed = -(-(end - rank) // fit)
                free[space].append((used, needed))
                used += needed
            first, count = free[space].pop()
            take, each = min(count, (end - rank) // fit), fit
            if not take:  # the last few pieces share one sequence that they don't fill
                take, each = 1, end - rank
            plan.append((length, rank, rank + take * each, first, each, capacity - space))
            rank += take * each
            free[space - each * length].append((first, take))
            if count > take:
                free[space].append((first + take, count - take))
    return plan


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and the ids themselves if asked for.

    Every document ends with ``end_id``; a null or empty text is that id
    alone. Repeated documents are packed as often as they occur. ``ids`` are
    unsigned little-endian 32-bit numbers, and ``ids_crc32`` is their checksum.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, task long, piece int, start long, length long, ids_crc32 long, nth long" + ", ids binary" * with_ids
    pieces = written(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_dir, capacity, end_id, with_ids), schema), "token-pieces")

    # Each task has numbered its pieces of a length; the counts of earlier tasks make that a rank over all.
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("task", "length", F.coalesce(earlier, F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, ["task", "length"]).withColumn("rank", F.col("nth") + F.col("shift"))

    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    plan = docs.sparkSession.createDataFrame(plan_sequences(histogram, capacity), "size long, low long, high long, first long, each long, place long")
    place = F.col("rank") - F.col("low")
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.expr("first + (rank - low) div each").alias("sequence_id"),
        (F.col("place") + place % F.col("each") * F.col("length")).alias("offset"), *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 ids, with the tokenizer files of the folder that TOKENIZER_DIR names."""
    return pack(documents(spark, source_dir), os.environ["TOKENIZER_DIR"])
