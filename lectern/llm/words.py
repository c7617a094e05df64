"""Words of Arrow text columns, found and hashed with numpy over the UTF-8 bytes.

A word is a run of word bytes. Every byte of a non-ASCII character is a word
byte in the alphabets used here, so byte runs and character runs agree.
Working memory is about 40 bytes for each byte of text, and callers hand over
slices of a few megabytes (``text_slices``); a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def alphabet(excluded: bytes) -> np.ndarray:
    """A table over all byte values: True for those that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


LETTERS_AND_DIGITS = alphabet(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
NOT_SPACE = alphabet(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash step, modulo 2**64."""
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows without gaps, and the n + 1 row boundaries; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts together stay within the limit, or single rows beyond it."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


@dataclass
class Words:
    """Words in row order: byte range, row and hash of each; ``first`` has the n + 1 word boundaries of the rows."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def texts(self, a: int, b: int) -> list[str]:
        """Words a to b. They can hold white space beyond ASCII, such as no-break spaces."""
        return [bytes(self.data[s:e]).decode() for s, e in zip(self.start[a:b], self.end[a:b], strict=True)]


def words_of(column: pa.Array, table: np.ndarray) -> Words:
    """All words of the rows, with A-Z in lower case."""
    raw, bounds = text_bytes(column)
    data = _FOLD[raw]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = bounds[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]  # a word that runs on into the next row ends at the boundary
    begins[joints] = ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if len(start):
        length = end - start
        flat = data[inside[1:-1]]
        at = np.cumsum(length) - length
        place = np.arange(len(flat)) - np.repeat(at, length)
        hashes = mix(np.add.reduceat(_BYTE_VALUES[flat] * powers(int(length.max()))[place], at) + length.astype(np.uint64))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, start, end, row, hashes, first)


def gram_hashes(words: Words, n: int) -> np.ndarray:
    """A hash for the n words from each word on; the last n - 1 of all words have none. Callers skip those that leave their row."""
    count = max(0, len(words.hash) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = (out + words.hash[i : i + count]) * _STEP
    return mix(out)
