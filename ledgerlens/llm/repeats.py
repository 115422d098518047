"""Removal of passages that repeat anywhere in a corpus, by a suffix tree grown in Spark.

A passage of ``length`` words repeats if it is a node of the corpus's suffix tree with two leaves
or more.  The tree is partitioned by prefixes of two lengths.  First come short prefixes, and only at
anchors: the anchor of a window is the run of ``PREFIX`` words in it with the smallest hash, so equal
windows have equal anchors at equal places.  An anchor that no other place shares is a leaf by itself
and its windows cannot repeat.  Only below shared anchors are prefixes extended to the full length,
where a node with two leaves is a repeat.  Every node is one group of an aggregation that combines
counts before the shuffle, so a passage shared by any number of documents takes no more memory than
another.

Words are runs between white space, compared unchanged.  Anchors are told apart by 48 bits, since two that are
taken for one only mean that more windows are extended; full passages by 88 bits.  Null texts have no words.
Rows that repeat an id are separate texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WHITE_SPACE, Words, mix, slices, split_words, window_hashes

PREFIX = 8
_SECOND = np.uint64(0xA0761D6478BD642F)
_PLACE = np.uint64((1 << 28) - 1)


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows inside one text, the number of that text, their anchors and word hashes."""
    hashes = words.hashes()
    text_no = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.arange(max(0, len(hashes) - length + 1))
    starts = starts[text_no[starts] == text_no[starts + length - 1]]
    runs = window_hashes(hashes, PREFIX)
    least = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)
    size, wanted = 1, length - PREFIX + 1
    while size < wanted and len(starts):
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchors = (least[starts] & _PLACE).astype(np.int64) if len(starts) else starts
    return starts, text_no[starts], anchors, hashes


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of a list column; null lists are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.array([0 if not x.is_valid else len(x) for x in column], np.int64)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _unshared(places: DataFrame, name: str, *node: str) -> DataFrame:
    """Per text, the places whose ``node`` stands nowhere else; a row counts ``weight`` times."""
    # of a single row, the exclusive or is the value itself; it needs no more than a number per group
    own = [F.bit_xor(c).alias(c) for c in ("text_key", "place")]
    # the count stands last: next to other small numbers it takes almost no room in the shuffle
    single = places.groupBy(*node).agg(*own, F.sum("weight").alias("n")).where("n = 1")
    return single.groupBy("text_key").agg(F.collect_list("place").alias(name))


def _shared_windows(part: pa.RecordBatch, length: int):
    """Windows below shared anchors: words, first words, text numbers and word hashes."""
    words = split_words(part.column("text"), WHITE_SPACE)
    starts, text_no, anchors, hashes = _windows(words, length)
    rows, places = _lists(part.column("single_anchors"))
    shared = ~np.isin(anchors, words.first[rows] + places)
    return words, starts[shared], text_no[shared], hashes


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """One row per row of ``documents``: its id, ``n_words``, ``n_removed`` and ``kept``, the words
    outside every window of ``length`` words that also starts anywhere else, joined by one space."""
    if length <= PREFIX:
        raise ValueError(f"length must exceed {PREFIX} words")
    texts = documents.select(F.xxhash64(text).alias("text_key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def anchors(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), WHITE_SPACE)
                _, text_no, at, hashes = _windows(words, length)
                at, first = np.unique(at, return_index=True)
                runs = window_hashes(hashes, PREFIX)
                yield _places(part, runs[at] >> np.uint64(16), text_no[first], at - words.first[text_no[first]])

    def deep(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts, text_no, hashes = _shared_windows(part, length)
                # windows of a text with copies are never single, so nobody asks where they stand
                once = pc.equal(part.column("weight"), 1)
                part = part.set_column(part.schema.get_field_index("text_key"), "text_key", pc.if_else(once, part.column("text_key"), 0))
                places = np.where(once.to_numpy(zero_copy_only=False)[text_no], starts - words.first[text_no], 0)
                found = _places(part, window_hashes(hashes, length)[starts], text_no, places)
                # 24 bits of a second hash of the same words
                check = (window_hashes(mix(hashes + _SECOND), length)[starts] >> np.uint64(40)).astype(np.int32)
                found = found.append_column("check", pa.array(check))
                yield found.append_column("weight", part.column("weight").take(pa.array(text_no)))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts, text_no, _ = _shared_windows(part, length)
                rows, places = _lists(part.column("single_windows"))
                repeated = starts[~np.isin(starts, words.first[rows] + places)]
                change = np.zeros(len(words.begin) + 1, np.int64)
                np.add.at(change, repeated, 1)
                np.add.at(change, repeated + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed)), _joined(words, kept)],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    place = "node long, text_key long, place int"
    found = texts.select("text_key", "text").mapInArrow(anchors, place).withColumn("weight", F.lit(1))
    single_anchors = _unshared(found, "single_anchors", "node").checkpoint(eager=True)
    # equal texts are read once below; twice the weight says that all their windows repeat
    distinct = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.least(F.count("*"), F.lit(2)).cast("int").alias("weight"))
    windows = distinct.join(single_anchors, "text_key", "left").mapInArrow(deep, f"{place}, check int, weight int")
    single_windows = _unshared(windows, "single_windows", "node", "check").checkpoint(eager=True)
    # one join with the texts, so that Spark can split a text with very many copies over several tasks
    places = single_anchors.join(single_windows, "text_key", "full")
    marked = texts.join(places, "text_key", "left").select("doc_id", "text", "single_anchors", "single_windows")
    schema = f"doc_id {documents.schema[doc_id].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return marked.mapInArrow(cut, schema)


def _places(part: pa.RecordBatch, nodes: np.ndarray, text_no: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    keys = part.column("text_key").to_numpy(zero_copy_only=False)[text_no]
    columns = [pa.array(nodes.view(np.int64)), pa.array(keys, pa.int64()), pa.array(places.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["node", "text_key", "place"])


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    sizes = np.where(kept, words.end - words.begin + 1, 0)
    ends = np.cumsum(sizes)
    inside = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    last = inside == np.repeat(sizes, sizes) - 1
    source = np.repeat(words.begin, sizes) + inside
    line = np.where(last, np.uint8(32), words.data[np.minimum(source, max(len(words.data) - 1, 0))]) if len(source) else np.zeros(0, np.uint8)
    bounds = np.concatenate([[0], ends])[words.first]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(line.tobytes()))
    return pc.utf8_rtrim(texts, " ").cast(pa.string())
