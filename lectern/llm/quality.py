"""Text quality from compressed sizes.

Text compresses better with a dictionary built from text of its own kind.
Two zstandard dictionaries, of good and of bad labelled text, compress every
document piece by piece; the normalised difference of the two sizes, together
with the size itself, goes through a logistic curve fitted on labelled
documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.common import documents, written
from lectern.sources.tables import read_table

#: Bytes compressed at a time, so that the dictionaries matter in every part of a long text.
PIECE = 2048
DICTIONARY_BYTES = 32 << 10
#: Labelled documents of either class that a fit reads at most, and pieces for each dictionary.
SAMPLE_DOCUMENTS = 4000
SAMPLE_PIECES = 3000


@dataclass
class QualityModel:
    """The two dictionaries and the logistic curve over ``features``."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kinds = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
        return [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False) for d in kinds]

    def features(self, text: str | None) -> tuple[float, float]:
        """The size with the bad dictionary less that with the good one, over their sum, and the log of the compressed share."""
        data = (text or "").encode()
        good, bad = (sum(len(c.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) for c in self.compressors)
        return ((bad - good) / (bad + good), float(np.log((bad + good) / 2 / len(data)))) if data else (0.0, 0.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; higher is better text."""
        found = np.array([self.features(t.as_py()) for t in texts]).reshape(-1, 2)
        return _logistic(_design(found) @ self.weights)


def _design(features: np.ndarray) -> np.ndarray:
    gain, share = 10 * features[:, 0], features[:, 1]
    return np.stack([np.ones(len(gain)), gain, share, share**2, gain * share], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_curve(features: np.ndarray, good: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic regression by damped Newton steps."""
    x = _design(features)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (good - p) - ridge * w)
        w += step / max(1.0, np.abs(step).max())
    return w


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES] or b"\n" * 8


def in_held_out_fold(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels no fit reads; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labelled documents outside the held-out fold.

    ``labels`` has doc_id and quality (1 good, 0 bad; other rows are left
    out). At most SAMPLE_DOCUMENTS documents of each class are read, picked by
    a hash of their id. Half of them give the dictionaries, the other half the
    curve. Without labels every document scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~in_held_out_fold()).select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS) for q in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")  # bounded by the limits
    texts = texts.orderBy(F.xxhash64("doc_id", "text")).limit(2 * SAMPLE_DOCUMENTS)
    sample = written(texts.withColumn("for_curve", F.xxhash64("doc_id", F.lit("half")) % 2 == 0), "quality-sample")

    cut = "transform(sequence(0, length(text) div {0}), i -> substring(text, int(i * {0} + 1), {0}))".format(PIECE)
    pieces = sample.where(~F.col("for_curve")).select("doc_id", "quality", F.posexplode(F.expr(cut)).alias("at", "piece")).where("piece <> ''")
    good, bad = (
        [r.piece.encode() for r in pieces.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id", "at")).limit(SAMPLE_PIECES).collect()]
        for q in (1, 0)
    )
    model = QualityModel(_dictionary(good), _dictionary(bad))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([model.features(t.as_py()) for t in b.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), b.column("quality").cast(pa.int32())], ["gain", "share", "quality"])

    rows = sample.where("for_curve").select("text", "quality").mapInArrow(measure, "gain double, share double, quality int").collect()
    table = np.array([tuple(r) for r in rows]).reshape(-1, 3)
    model.weights = _fit_curve(table[:, :2], table[:, 2])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row; null and empty texts get the score of a text that tells nothing."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(b.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose text scores at least the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.score(b.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) for every document."""
    docs = documents(spark, source_dir)
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
