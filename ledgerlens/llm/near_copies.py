"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: each bit is the majority of that bit over the hashes of
its word shingles.  Fingerprints that differ in a few bits are found with deletion variants: the 64
bits are cut into so few segments that in one of them two linked fingerprints differ in at most one
bit.  Each segment is indexed once per bit with that bit masked out, so linked fingerprints share an
index entry; an equality join on the entries finds the candidates and counting the differing bits
verifies them.

Equal fingerprints are collapsed before the join, so a group of exact copies is one row there,
however large.  An index entry holds about 21 bits, so a fingerprint meets about 64 / 2**21 of all
distinct fingerprints as candidates.

Null texts and texts without words have fingerprint 0 and are linked like any other.  Rows that
repeat an id are each fingerprinted; rows with a null id join groups but never name one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER_ASCII
from ledgerlens.operators.graph import connected_components

BITS = 64
SEED = 42
_LOWER = LOWER_ASCII.tobytes()


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of one text over XXH64 hashes of its word shingles, as an unsigned integer."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, count = b" ".join(words), len(words) - shingle_words + 1
    if count <= 1:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[: count - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(begins.tolist(), ends[shingle_words - 1 :].tolist())), np.uint64, count
    )
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """``documents`` plus ``name``: the fingerprint as a signed 64-bit integer."""
    kept = [F.col(c) for c in documents.columns if c != name]

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return documents.select(*kept, simhash(F.col(text)).alias(name))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Bit ranges, the fewest in which ``max_distance`` differing bits leave one with at most one."""
    count = max_distance // 2 + 1
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    return list(zip(cuts, cuts[1:]))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and bit: its segment with that bit masked out."""
    entries = []
    for low, high in _segments(max_distance):
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            masked = F.col("fingerprint").bitwiseAND(F.lit(_signed(segment & ~(1 << bit))))
            entries.append(F.struct(F.lit(bit).alias("bit"), masked.alias("rest")))
    return fingerprints.select("node", "fingerprint", F.explode(F.array(*entries)).alias("entry")).select(
        "node", "fingerprint", "entry.*"
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs of distinct ``fingerprints`` (columns ``node``, ``fingerprint``) at most
    ``max_distance`` bits apart: ``src``, ``dst`` and ``distance``.  No link is left out; one that
    agrees in several segments appears once for each."""
    index = _variants(fingerprints, max_distance)
    left = index.select(F.col("bit").alias("left_bit"), "rest", F.col("node").alias("src"), F.col("fingerprint").alias("a"))
    right = index.select("bit", "rest", F.col("node").alias("dst"), F.col("fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # equal segments share every variant: they count only at the segment's first bit
    firsts = [low for low, _ in _segments(max_distance)]
    own = F.getbit(differing, F.col("left_bit")) == 1
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance) & (own | F.col("left_bit").isin(firsts))
    return left.join(right, (left.left_bit == right.bit) & (left.rest == right.rest) & near).select(
        "src", "dst", F.bit_count(differing).alias("distance")
    )


def _components(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``print``, each fingerprint of ``distinct``, and ``component_id``, the smallest node linked to it."""
    links = fingerprint_links(distinct.select("node", "fingerprint"), max_distance).select("src", "dst").distinct()
    return distinct.join(connected_components(links), "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )


def near_copy_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per row of ``documents``: its id, ``fingerprint`` and ``component_id``, the smallest
    id among the documents reachable over links, itself included."""
    prints = with_fingerprints(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words)
    prints = prints.select("doc_id", "fingerprint").checkpoint(eager=True)
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint(eager=True)
    groups = _components(distinct, max_distance)
    return prints.join(groups, prints.fingerprint == groups.print, "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the smallest id.

    A row without an id stays only if no row of its group has one.  Of rows that repeat an id, with the
    same text or with others, one stays for each group.
    """
    # equal rows have equal keys; columns of maps cannot be hashed
    key = F.xxhash64(*[documents[name] for name, kind in documents.dtypes if "map<" not in kind])
    rows = with_fingerprints(documents.select(key.alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words)
    copies = rows.groupBy("key", "doc_id", "fingerprint").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies")).alias("first")
    distinct = copies.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")).checkpoint(eager=True)
    groups = _components(distinct, max_distance)
    kept = distinct.join(groups, distinct.fingerprint == groups.print).groupBy("component_id").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.key").alias("_kept"), "first.copies").checkpoint(eager=True)
    single, repeated = kept.where("copies = 1"), kept.where("copies > 1").select("_kept")
    result = documents.join(single, key == single["_kept"], "left_semi")
    if repeated.isEmpty():
        return result
    return result.union(documents.join(repeated, key == repeated["_kept"]).dropDuplicates(["_kept"]).select(*[documents[c] for c in documents.columns]))
