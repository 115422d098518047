"""Words of an Arrow batch of texts as numpy arrays, without a Python object per word.

Word classes here are sets of bytes: every byte of a multi-byte UTF-8 character is a word byte, so
splitting bytes splits characters correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words where only white space does: space and the controls 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that separate words where all ASCII but letters and digits does.
NON_ALPHANUMERIC = np.zeros(256, bool)
NON_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Words of a batch in reading order: ``begin`` and ``end`` are byte offsets into ``data``,
    ``first`` holds each text's first word, with one entry more than there are texts."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        if not len(self.begin):
            return np.zeros(0, np.uint64)
        length = self.end - self.begin
        start = np.cumsum(length) - length
        inside = np.arange(int(length.sum())) - np.repeat(start, length)
        terms = _CODES[self.data[inside + np.repeat(self.begin, length)]] * powers(_BASE, int(length.max()))[inside]
        return mix(np.add.reduceat(terms, start))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Splits a string array at ``separators``; null texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    if lower:
        data = LOWER_ASCII[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    begin = np.flatnonzero(begins)
    return Words(data, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes, by doubling; shorter than the input by length - 1."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    n = len(hashes) - length + 1
    out, done, block, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            out = mix(out * np.uint64(_BASE) + block[done : done + n])
            done += size
        if done == length:
            return out
        block = mix(block[:-size] * np.uint64(0xD6E8FEB86659FD93) + block[size:])
        size *= 2


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000):
    """Cuts a batch into runs of whole rows holding about ``max_bytes`` of ``column``, or one longer row."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
