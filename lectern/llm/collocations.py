"""Phrases whose words stand together more often than their own counts explain.

Counting every phrase of a large corpus moves one row for nearly every word.
Most corpora repeat themselves, so texts are parsed into chunks first:

1. A chunk ends where the hash of the next words says so. Equal passages are
   therefore cut into equal chunks wherever they stand, and every different
   chunk is kept once, with the number of times it occurs. Neighbouring chunks
   share one word less than the longest phrase has, so no phrase is cut apart;
   phrases that start in the shared words belong to the later chunk.
2. The dictionary of chunks lies in blocks. Each block sends the hashes of its
   phrases, with their weighted counts, to where a range of hashes is added up,
   and gets the corpus-wide counts back in the same order.
3. A block then knows the counts of a phrase and of all its parts. One block
   of those that hold a phrase reports it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.common import documents, written
from lectern.llm.words import Words, alphabet, gram_hashes, mix, text_slices, words_of

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST = 3
LEAST = 10
#: Phrases reported for each language.
REPORTED = 2000
#: Mean number of words between two cuts.
CHUNK_WORDS = 16
#: Hashes that one task adds up at a time.
SUMMED_TOGETHER = 1_000_000

_ENDS = b".,;:!?\n\v\f\r"
_WORD = alphabet(b" \t" + _ENDS)
_END = ~alphabet(_ENDS)


def chunk_bounds(words: Words, overlap: int, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and number of own words of each chunk. The words after its own ones start the next chunk too."""
    n = len(words.start)
    if not n:
        return (np.zeros(0, dtype=np.int64),) * 3
    seen = np.concatenate([[0], np.cumsum(_END[words.data])])
    fresh = np.ones(n, dtype=bool)  # words that start a piece
    fresh[1:] = (words.row[1:] != words.row[:-1]) | (seen[words.start[1:]] > seen[words.end[:-1]])
    heads = np.flatnonzero(fresh)
    ends = np.append(heads[1:], n)[np.cumsum(fresh) - 1]  # where each word's piece ends
    grams = gram_hashes(words, overlap)
    at = np.flatnonzero(grams % np.uint64(every) == 0)
    starts = np.union1d(heads, at[at + overlap <= ends[at]])
    following = np.append(starts[1:], n)
    more = following < ends[starts]
    return starts, np.where(more, following + overlap, ends[starts]), following - starts


def _chunks(longest: int, every: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = words_of(part.column("text"), _WORD)
                starts, ends, own = chunk_bounds(words, longest - 1, every)
                data = words.data.tobytes()
                texts = [data[a:b] for a, b in zip(words.start[starts].tolist(), words.end[ends - 1].tolist(), strict=True)]
                arrays = [part.column("lang").take(pa.array(words.row[starts])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(own)]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "chunk", "own"])

    return cut


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks in blocks of one row, each a compressed Arrow stream, with the words of each language."""
    first = TaskContext.get().partitionId() << 32
    parts = (part for batch in batches for part in text_slices(batch, "chunk") if part.num_rows)
    for block, part in enumerate(parts, first):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(part)
        words = pa.array(part.column("own").to_numpy() * part.column("n").to_numpy())
        sizes = pa.table({"lang": part.column("lang"), "words": words}).group_by("lang").aggregate([("words", "sum")])
        sizes = [{"lang": r["lang"], "words": r["words_sum"]} for r in sizes.to_pylist()]
        columns = {"block": [block], "n_words": [int(part.column("own").to_numpy().sum())], "sizes": [sizes], "chunks": [sink.getvalue().to_pybytes()]}
        yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([("block", pa.int64()), ("n_words", pa.int64()), ("sizes", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))), ("chunks", pa.binary())]))


@dataclass
class BlockPhrases:
    """The different phrases of a block: hash in rising order, weighted count, first word and number of words of one occurrence."""

    langs: list[str]
    words: Words
    hashes: list[np.ndarray]
    keys: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    size: np.ndarray

    def __init__(self, chunks: bytes, longest: int) -> None:
        part = pa.ipc.open_stream(chunks).read_all().combine_chunks()
        self.langs = part.column("lang").to_pylist()
        self.words = words = words_of(part.column("chunk").combine_chunks(), _WORD)
        lang_hash = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(self.langs)}
        salt = np.array([lang_hash[lang] for lang in self.langs], dtype=np.uint64)[words.row]
        ends = words.first[words.row + 1]
        own_ends = words.first[:-1] + part.column("own").to_numpy()
        times = np.where(np.arange(len(words.row)) < own_ends[words.row], part.column("n").to_numpy()[words.row], 0)
        self.hashes, places, sizes = [], [], []
        for n in range(1, longest + 1):
            grams = gram_hashes(words, n)
            self.hashes.append(mix(grams ^ salt[: len(grams)]))
            places.append(np.flatnonzero(np.arange(len(grams)) + n <= ends[: len(grams)]))
            sizes.append(np.full(len(places[-1]), n))
        place, size = np.concatenate(places), np.concatenate(sizes)
        every = np.concatenate([h[p] for h, p in zip(self.hashes, places, strict=True)])
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else order
        self.keys, self.place, self.size = every[first], place[order][first], size[order][first]
        self.counts = np.add.reduceat(times[place][order], first) if len(first) else first

    def counts_of(self, totals: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """The corpus-wide counts of the phrases of n words that start at these words."""
        return np.abs(totals[np.searchsorted(self.keys, self.hashes[n - 1][at])])


def rising(keys: np.ndarray) -> bytes:
    """Rising numbers as their differences, highest bytes together, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def risen(data: bytes) -> np.ndarray:
    """The numbers that ``rising`` wrote."""
    return np.cumsum(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _counts(longest: int, parts: int):
    width = np.uint64(2**64 // parts + 1 if parts > 1 else 2**64 - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, chunks in zip(batch.column("block").to_pylist(), batch.column("chunks"), strict=True):
                phrases = BlockPhrases(chunks.as_py(), longest)
                part, first = np.unique(phrases.keys // width, return_index=True)
                bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(phrases.keys)], strict=True))
                columns = [part.astype(np.int64), [block] * len(part), [rising(phrases.keys[a:b]) for a, b in bounds], [phrases.counts[a:b].astype("<i8").tobytes() for a, b in bounds]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["part", "block", "keys", "counts"])

    return count


def _totals(least: int):
    """Counts over all blocks, in the order in which each block sent its hashes: 0 below ``least``, negative for all blocks but one."""

    def add(rows: pa.Table) -> pa.Table:
        keys = [risen(k.as_py()) for k in rows.column("keys")]
        bounds = np.cumsum([0, *map(len, keys)])
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype="<i8")
        _, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.bincount(back, counts).astype(np.int64)  # exact below 2**53
        sums[sums < least] = 0
        totals = -sums[back]
        totals[first] = sums
        out = [totals[a:b].astype("<i8").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "totals": pa.array(out, pa.binary())})

    return add


def _report(longest: int):
    def report(blocks: pa.Table, returned: pa.Table) -> pa.Table:
        out = {"lang": [], "words": [], "phrase": [], "a": [], "l": [], "r": []}
        for chunks in blocks.column("chunks"):
            phrases = BlockPhrases(chunks.as_py(), longest)
            totals = np.frombuffer(b"".join(returned.sort_by("part").column("totals").to_pylist()), dtype="<i8")
            for n in range(2, longest + 1):
                found = np.flatnonzero((totals > 0) & (phrases.size == n))
                at = phrases.place[found]
                out["lang"] += [phrases.langs[r] for r in phrases.words.row[at]]
                out["words"] += [n] * len(at)
                out["phrase"] += [" ".join(phrases.words.texts(i, i + n)) for i in at.tolist()]
                out["a"] += totals[found].tolist()
                out["l"] += np.stack([phrases.counts_of(totals, at, k) for k in range(1, n)], 1).tolist()
                out["r"] += np.stack([phrases.counts_of(totals, at + k, n - k) for k in range(1, n)], 1).tolist()
        return pa.table(out, schema=pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("a", pa.int64()), ("l", pa.list_(pa.int64())), ("r", pa.list_(pa.int64()))]))

    return report


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, every: int = CHUNK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in a language, and the words of each language.

    The first table has lang, words, phrase, a (occurrences), and l and r:
    for each place to cut the phrase, the occurrences of its first part and of
    the rest. The second has lang and n. Phrases don't reach across
    punctuation or line ends. A null language is ``und``, and null texts have
    no words.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = rows.mapInArrow(_chunks(longest, every), "lang string, chunk string, own long")
    chunks = chunks.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("n"))
    blocks = written(chunks.mapInArrow(_block, "block long, n_words long, sizes array<struct<lang: string, words: long>>, chunks binary"), "phrase-chunks")
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + longest * words // SUMMED_TOGETHER
    counts = blocks.select("block", "chunks").mapInArrow(_counts(longest, parts), "part long, block long, keys binary, counts binary")
    totals = counts.groupBy("part").applyInArrow(_totals(least), "block long, part long, totals binary")
    found = blocks.select("block", "chunks").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _report(longest), "lang string, words int, phrase string, a long, l array<long>, r array<long>"
    )
    sizes = blocks.select(F.explode("sizes").alias("s")).groupBy("s.lang").agg(F.sum("s.words").alias("n"))
    return written(found, "frequent-phrases"), sizes


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the phrases that stand out most in each language.

    The score of a cut is 1,000,000 * a * a / (l * r), rounded down, and the
    weakest cut counts, the first of equals. A phrase that stands inside a
    longer one in half of its occurrences or more is left out. Equal scores
    are ranked by occurrences, then by the phrase.
    """
    found, sizes = frequent_phrases(docs, longest, least)
    number = "cast({} as decimal(15, 0))".format
    cuts = F.expr(
        "array_min(transform(sequence(1, words - 1), k -> struct("
        f"(1000000BD * {number('a')} * {number('a')}) div ({number('l[k - 1]')} * {number('r[k - 1]')}) as score, k, l[k - 1] as l, r[k - 1] as r)))"
    )
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    around = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = found.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    scored = scored.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # One language can hold most phrases, so the best are found in shares of it first.
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= reported)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= reported)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language of the documents."""
    return collocations(documents(spark, source_dir))
