"""Document fingerprints from prefix hashes.

A text's prefix array holds the polynomial hash of each of its prefixes, modulo two primes.  Two
entries give the hash of any span, so spans of any texts compare in constant time and the longest
common extension of two places is found by binary search.

A fingerprint samples the array at lengths that grow by a constant factor, from the start and,
over the reversed text, from the end.  Two fingerprints show how much of the texts' beginnings and
ends agree.  Lengths are in code points.  A null text counts as empty; equal texts have equal
fingerprints.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (911_382_323, 972_663_749)
#: Sampled lengths per doubling of the length.
PER_DOUBLING = 4


@cache
def _powers(prime: int, base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        step = min(done, size - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += step
    return out


@cache
def sampled_lengths(limit: int) -> np.ndarray:
    """Lengths up to ``limit`` at which a fingerprint samples the prefix array."""
    count = PER_DOUBLING * max(limit, 1).bit_length() + 1
    lengths = np.unique(np.round(2 ** (np.arange(count) / PER_DOUBLING)).astype(np.int64))
    return lengths[lengths <= limit]


class PrefixHashes:
    """The prefix array of one text."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        room = 1 << max(10, self.size.bit_length())
        self.powers = [_powers(p, b, room) for p, b in zip(PRIMES, BASES)]
        values = codes.astype(np.uint64) + np.uint64(1)
        # terms are below 2**31, so sums stay exact for texts of up to 2**33 characters
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[: self.size] % np.uint64(prime)) % np.uint64(prime)])
            for power, prime in zip(self.powers, PRIMES)
        ]

    @classmethod
    def of(cls, text: str | None) -> PrefixHashes:
        return cls(_codes(text))

    def prefix(self, lengths: np.ndarray) -> np.ndarray:
        """62-bit hashes of the prefixes of these lengths."""
        return self.sums[0][lengths] << np.uint64(31) | self.sums[1][lengths]

    def same_span(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``other_start``."""
        for k, prime in enumerate(PRIMES):
            here = (int(self.sums[k][start + length]) - int(self.sums[k][start])) % prime
            there = (int(other.sums[k][other_start + length]) - int(other.sums[k][other_start])) % prime
            if here * pow(BASES[k], other_start, prime) % prime != there * pow(BASES[k], start, prime) % prime:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` in ``other``."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same_span(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _codes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)


def fingerprint(text: str | None) -> str:
    """Hexadecimal: length, hash of the whole text, then 16 bits of every sampled prefix from the start
    and from the end in turn."""
    codes = _codes(text)
    forward, backward = PrefixHashes(codes), PrefixHashes(codes[::-1])
    lengths = sampled_lengths(1 << 40)[: np.searchsorted(sampled_lengths(1 << 40), len(codes), "right")]
    samples = np.stack([forward.prefix(lengths), backward.prefix(lengths)], axis=1)
    folded = ((samples * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2")
    return f"{len(codes):010x}{int(forward.prefix(np.array([len(codes)]))[0]):016x}{folded.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """The part of the longer text, 0 to 1, that agrees with the other from the start or from the end.

    The longest sampled prefix that agrees is found by binary search, so the part is up to a fifth
    too low, never too high but by a hash collision.
    """
    if a[:26] == b[:26]:
        return 1.0
    longest, shortest = max(int(a[:10], 16), int(b[:10], 16)), min(int(a[:10], 16), int(b[:10], 16))
    lengths, total = sampled_lengths(1 << 40), 0
    for side in (26, 30):
        low, high = 0, (min(len(a), len(b)) - 26) // 8
        while low < high:
            middle = (low + high + 1) // 2
            at = side + 8 * (middle - 1)
            low, high = (middle, high) if a[at : at + 4] == b[at : at + 4] else (low, middle - 1)
        total += int(lengths[low - 1]) if low else 0
    return min(total, shortest) / longest


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` plus ``name``, the fingerprint of ``text``."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())

    return documents.select(*[F.col(c) for c in documents.columns if c != name], prints(F.col(text)).alias(name))


def with_likeness(documents: DataFrame, one: str, other: str, name: str = "likeness") -> DataFrame:
    """``documents`` plus ``name``, the likeness of two columns of fingerprints; null if one is null."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([None if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())

    return documents.select(*[F.col(c) for c in documents.columns if c != name], compared(F.col(one), F.col(other)).alias(name))
