"""Repeated passages, removed byte-exactly wherever they occur again.

A byte goes if a SPAN-byte string that covers it also starts earlier, in a
document with a smaller id or earlier in the same one. Every SPAN-byte string
holds an anchor, the GRAM-byte run with the smallest hash in it, and equal
strings hold it at the same place. So:

1. Anchors with equal surroundings are copies of each other; all but the first
   go without a look at the text.
2. Where one anchor has different surroundings, as at the ends of repeated
   passages, a string that some of them share reaches GRAM bytes beyond the
   anchor on one side at least. Surroundings that agree so far on a side are
   brought together and suffix-sorted in two stages: suffixes smaller than their successors are sorted directly, the rest
   are induced by scanning the buckets. Neighbours with a common prefix of SPAN
   bytes are repeats.
3. Where very many surroundings agree on a side, as where a common passage ends,
   their strings are hashed instead and reduced to the first of each before they
   are shuffled, so that no task needs all of these surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.common import broadcast_if_small, documents, written
from lectern.llm.words import mix, text_bytes, text_slices

SPAN = 100
GRAM = 32
#: Surroundings that one suffix sort takes in on average.
SORTED_TOGETHER = 10_000
#: Sides that more surroundings than this agree on are left out of the suffix sort.
CROWD = 1_000

#: Values for the 256 bytes and for the space around a text.
_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 257, dtype=np.uint64)
_OUTSIDE = 256


def _grams(symbols: np.ndarray) -> np.ndarray:
    """A hash of the GRAM symbols from each position on, by doubling."""
    h, size = _SYMBOLS[symbols], 1
    while size < GRAM:
        h = mix(h[:-size] * np.uint64(3) + h[size:])
        size *= 2
    return h


def _smallest(grams: np.ndarray) -> np.ndarray:
    """Where the smallest gram, the leftmost of equals, of the SPAN bytes from each position on is."""
    # The least of a window is that of two overlapping windows of a power of two; ties go to the left one.
    width, at, size = SPAN - GRAM + 1, np.arange(len(grams)), 1
    while 2 * size <= width:
        at = np.where(grams[at[size:]] < grams[at[:-size]], at[size:], at[:-size])
        size *= 2
    left, right = at[: len(grams) - width + 1], at[width - size :]
    return np.where(grams[right] < grams[left], right, left)


def _surroundings(p: int, n: int) -> tuple[int, int]:
    """All SPAN-byte strings of a text of n bytes that have their anchor at p lie in here."""
    return max(0, p - (SPAN - GRAM)), min(n, p + SPAN)


def _anchors(column: pa.Array) -> dict[str, np.ndarray]:
    """Anchors of all texts; neighbours in one text with equal surroundings, as in "aaaa", are one entry.

    owner is the index of the text, at the place of the first anchor of the
    entry, second that of the next one (0 if it is alone) and end the end of the
    last one's surroundings. sides has half a hash for each of the two grams
    beside the anchor.
    """
    raw, bounds = text_bytes(column)
    sizes, before = np.diff(bounds), SPAN - GRAM
    starts = bounds[:-1] + np.arange(len(sizes)) * (before + SPAN) + before
    inside = np.arange(len(raw)) - np.repeat(bounds[:-1], sizes)
    places = inside + np.repeat(starts, sizes)
    symbols = np.full(len(raw) + len(sizes) * (before + SPAN), _OUTSIDE)
    symbols[places] = raw
    grams = _grams(symbols)
    at = np.unique(_smallest(grams)[places[inside + SPAN <= np.repeat(sizes, sizes)]])
    context = np.zeros(len(at), dtype=np.uint64)
    for offset in [*range(-before, SPAN - GRAM, GRAM), SPAN - GRAM]:  # these grams cover the surroundings
        context = mix(context * np.uint64(3) + grams[at + offset])
    sides = (grams[at - GRAM] >> np.uint64(32) << np.uint64(32)) | (grams[at + GRAM] >> np.uint64(32))
    owner, gram = np.searchsorted(starts, at, side="right") - 1, grams[at]
    at = at - starts[owner]
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    second = np.where(last > first, at[np.minimum(first + 1, len(at) - 1)], 0) if len(at) else at
    end = np.minimum(sizes[owner[last]], at[last] + SPAN)
    hashes = {name: h[first].view(np.int64) for name, h in (("gram", gram), ("context", context), ("sides", sides))}
    return {"owner": owner[first], "at": at[first], "second": second, "end": end} | hashes


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, limit=1 << 20):
            found = _anchors(part.column("text"))
            owner = pa.array(found.pop("owner"))
            yield pa.RecordBatch.from_arrays([part.column("row").take(owner), part.column("rank").take(owner), *map(pa.array, found.values())], ["row", "rank", *found])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(SPAN + 16, dtype=np.uint8)]).astype(np.uint64)
    return sum(padded[i : len(text) + SPAN + 8 + i] << np.uint64(56 - 8 * i) for i in range(8))


def _sort_directly(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The starts in the order of the SPAN bytes from each on, eight bytes at a time within ties."""
    words = _words(text)
    group, tied = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    starts = starts.copy()
    for depth in range(0, SPAN, 8):
        key = words[starts[tied] + depth]
        order = np.lexsort((key, group[tied]))
        starts[tied], key, own = starts[tied][order], key[order], group[tied]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    return starts


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All positions in the order of the SPAN bytes from each on, by two-stage sorting."""
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, n)
    after = change[np.searchsorted(change, np.arange(n), side="right")]  # where the run of equal bytes ends
    smaller = np.append(text, 0)[after] > text
    smaller[after == n] = False  # the end of the text is smaller than any byte
    direct = _sort_directly(text, np.flatnonzero(smaller))
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(scanned: np.ndarray) -> None:
        """The position before each scanned one is next in the bucket of its byte, unless sorted directly."""
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                induced[text[part[0]]].append(part)

    for byte in range(256):
        for scanned in induced[byte]:  # grows while runs of the same byte are induced
            induce(scanned)
            out.append(scanned)
        induce(direct[bounds[byte] : bounds[byte + 1]])
        out.append(direct[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(out)


def common_prefix_reaches(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the texts from a and from b on agree in SPAN bytes."""
    words, same, left = _words(text), np.zeros(len(a), dtype=bool), np.arange(len(a))
    for d in [*range(0, SPAN - 8, 8), SPAN - 8]:
        left = left[words[a[left] + d] == words[b[left] + d]]
    same[left] = True
    return same


def _repeats_among(table: pa.Table) -> pa.Table:
    """Byte ranges (row, start, end) of repeated strings among surroundings; each has the rank of its document, its row and place."""
    texts = table.column("text").to_pylist()
    data, sizes = np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = suffix_order(data)
    order = order[order + SPAN <= (firsts + sizes)[owner[order]]]
    equal = np.append(False, common_prefix_reaches(data, order[:-1], order[1:])) if len(order) else np.zeros(0, dtype=bool)
    several = equal | np.append(equal[1:], False)[: len(equal)]
    order, group = order[several], np.cumsum(~equal)[several]
    row, rank, start = (table.column(c).to_numpy()[owner[order]] for c in ("row", "rank", "start"))
    start = start + order - firsts[owner[order]]
    by = np.lexsort((start, row, rank, group))
    group, row, start, rank = group[by], row[by], start[by], rank[by]
    first = np.searchsorted(group, group)
    again = (rank != rank[first]) | (row != row[first]) | (start != start[first])
    row, start = row[again], start[again]
    by = np.lexsort((start, row))
    row, start = row[by], start[by]
    breaks = np.ones(len(row) + 1, dtype=bool)
    breaks[1:-1] = (np.diff(row) != 0) | (np.diff(start) > 1)
    first, last = breaks[:-1], breaks[1:]
    return pa.table({"row": row[first], "start": start[first], "end": start[last] + SPAN})


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = []
        for r in b.to_pylist():
            data = r["text"].encode()
            for p in r["places"]:
                start, end = _surroundings(p["at"], len(data))
                out.append({"side": p["side"], "rank": r["rank"], "row": r["row"], "start": start, "text": data[start:end]})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema({"side": pa.int64(), "rank": pa.int64(), "row": pa.int64(), "start": pa.int64(), "text": pa.binary()}))


def _crowded_repeats(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Byte ranges (row, start, end) of repeated strings around anchors (row, at) with a crowded side, the left (0) or the right (1) one.

    Equal strings that start GRAM bytes or more before the anchor agree on the
    left side, all others on the right one, so each side has its own strings.
    """
    left = F.col("right") == 0
    low = F.greatest(F.lit(0), F.col("at") - F.when(left, SPAN - GRAM).otherwise(GRAM - 1)).alias("low")
    high = F.least(F.when(left, F.col("at") - GRAM).otherwise(F.col("at")), F.octet_length("text") - SPAN).alias("high")
    around = docs.select("row", "rank", "text").join(broadcast_if_small(places.select("row", "at", "right")), "row")
    around = around.select("row", "rank", "at", low, high, F.col("text").cast("binary").alias("data")).where("low <= high")
    around = around.withColumn("data", F.expr(f"substring(data, int(low + 1), int(high - low + {SPAN}))"))
    around = written(around, "crowded-surroundings")

    strings = around.select("row", "rank", "at", "low", "data", F.explode(F.sequence("low", "high")).alias("start"))
    string = F.expr(f"substring(data, int(start - low + 1), {SPAN})")
    strings = strings.select("row", "rank", "at", "start", F.xxhash64(string).alias("hash"), F.xxhash64(F.lit(1), string).alias("more"))
    firsts = strings.groupBy("hash", "more").agg(F.min(F.struct("rank", "row", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = written(firsts.where("n > 1").select("hash", "more", "first"), "crowded-strings")
    again = strings.join(broadcast_if_small(firsts), ["hash", "more"]).where((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
    # All of these strings hold the anchor, so together they are one range.
    return again.groupBy("row", "at").agg(F.min("start").alias("start"), (F.max("start") + SPAN).alias("end")).drop("at")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = []
        for text, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist(), strict=True):
            data, kept, at, runs, last = (text or "").encode(), [], 0, 0, -1
            for s in sorted(spans or [], key=lambda s: s["start"]):
                runs += s["start"] > last
                if s["start"] > at:
                    kept.append(data[at : s["start"]])
                at = last = max(at, s["end"])
            kept.append(data[at:])
            left = b"".join(kept)
            out.append((len(data), len(data) - len(left), runs, left))
        yield pa.RecordBatch.from_arrays([b.column("kept"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4, [pa.int64()] * 3 + [pa.binary()], strict=True))], ["kept", "n_bytes", "n_removed", "n_spans", "left"])


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (a struct of the columns in ``keep``), n_bytes, n_removed, n_spans and ``left``, the bytes that stay, of every document.

    Documents count in the order of doc_id (null last), repeated ids in the
    order of their rows. Null and empty texts have nothing to remove.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank")
    docs = written(docs.select(F.monotonically_increasing_id().alias("row"), rank, F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text")), "repeat-texts")
    found = docs.select("row", "rank", "text").mapInArrow(_find_anchors, "row long, rank long, at long, second long, end long, gram long, context long, sides long")
    # Most anchors occur once; they are shuffled this one time.
    times = F.sum(F.when(F.col("second") > 0, 2).otherwise(1)).over(Window.partitionBy("gram"))
    found = written(found.withColumn("times", times).where("times > 1").drop("times"), "repeated-anchors")
    firsts = written(found.groupBy("gram", "context", "sides").agg(F.min(F.struct("rank", "row", "at")).alias("first")), "first-anchors")

    original = (F.col("row") == F.col("first.row")) & (F.col("at") == F.col("first.at"))
    copies = found.join(firsts.select("gram", "context", "first"), ["gram", "context"]).where(~original | (F.col("second") > 0))
    copies = copies.select("row", F.greatest(F.lit(0), F.when(original, F.col("second")).otherwise(F.col("at")) - (SPAN - GRAM)).alias("start"), "end")

    half = F.lit(0xFFFFFFFF)
    beside = F.array(F.xxhash64("gram", F.shiftright("sides", 32), F.lit("left")), F.xxhash64("gram", F.col("sides").bitwiseAND(half), F.lit("right")))
    meet = firsts.select("first.row", "first.at", F.posexplode(beside).alias("right", "side"))
    meet = written(meet.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("side"))).where("n > 1"), "meeting-anchors")
    few, crowded = meet.where(F.col("n") <= CROWD), meet.where(F.col("n") > CROWD)
    places = few.groupBy("row").agg(F.collect_list(F.struct("side", "at")).alias("places"))
    around = docs.select("row", "rank", "text").join(places, "row").mapInArrow(_cut_surroundings, "side long, rank long, row long, start long, text binary")
    parts = max(1, few.count() // SORTED_TOGETHER)
    edges = around.groupBy(F.pmod("side", F.lit(parts)).alias("part")).applyInArrow(_repeats_among, "row long, start long, end long")
    if not crowded.isEmpty():
        edges = edges.unionByName(_crowded_repeats(docs, crowded))

    spans = copies.unionByName(edges).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = docs.select("kept").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("left", "binary")
    return docs.join(spans, "row", "left").select("kept", "text", "spans").mapInArrow(_remove, schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = remove_repeats(documents(spark, source_dir), ["doc_id"])
    return found.select("kept.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
