"""Word boundaries and word-sequence hashes for whole Arrow batches of texts.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. All texts of a slice are hashed together with numpy, so no
Python code runs per word. Hashes of word sequences are polynomials modulo 2**64:
prefix sums give the hash of any run of words in constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES, SLICE_ROWS = 1_000_000, 10_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = 1 << max(16, (count - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 1 << 23:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _run_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = _powers_of(_BASE_INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return sums


@dataclass
class Words:
    """Words of several texts, one after the other."""

    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # words before each text, then all words
    hashes: np.ndarray
    byte_sums: np.ndarray  # prefix sums that any run of bytes is hashed from

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether its text has that many."""
        total = len(self.hashes)
        first = np.arange(total)
        last = np.minimum(first + length, total)
        fits = first + length <= np.repeat(self.bounds[1:], self.counts)
        return _run_hashes(_prefix_sums(self.hashes), first, last), fits

    def beginnings(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word."""
        return _run_hashes(self.byte_sums, self.starts, np.minimum(self.starts + length, self.ends))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` with about ``limit`` bytes of text and ``rows`` rows at most, one at least."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(sizes, before + limit, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text or binary column and each value's first byte there; null is an empty text."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def read_words(texts: pa.Array, letters_only: bool = False) -> Words:
    """Words of every text of an Arrow column; a null or blank text has none.

    With ``letters_only`` words are runs of lower-case ASCII letters and other alphabets.
    """
    data, at = text_bytes(texts)
    inside = ((data - np.uint8(97)) < 26) | (data > 127) if letters_only else (data != 32) & ((data - np.uint8(9)) > 4)
    filled = np.flatnonzero(np.diff(at))
    first, last = at[:-1][filled], at[1:][filled] - 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[first] = inside[first]
    closes[:-1] &= ~inside[1:]
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = _prefix_sums(data.astype(np.uint64) + np.uint64(1))
    return Words(starts, ends, np.searchsorted(starts, at), _run_hashes(sums, starts, ends), sums)


def text_key(docs: DataFrame) -> Column:
    """A number that equal texts share; null is an empty text."""
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def map_texts(
    frame: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = SLICE_ROWS
) -> DataFrame:
    """Apply ``function`` to pieces of every Arrow batch that hold a bounded amount of ``column`` and at most ``rows`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column, rows=rows):
                yield function(piece)
        # Workers outlive their tasks; what this one no longer needs goes back to the machine.
        _powers.clear()
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)
