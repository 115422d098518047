"""Aligns the tokens that two tokenizers make of the same text.

Tokens are compared by the bytes they cover.  Every token points to the token overlapping it that
reaches farthest to the right.  Following these pointers, doubled in length until nothing changes,
leads all tokens of a group to the same last token.  Groups are thus the shortest stretches that
both tokenizers end at the same byte.

Two tokens of different tokenizers are *linked* where their bytes overlap.  ``with_link_counts`` tells
how common each text's links are in the whole corpus, which shows the token of one vocabulary that
usually stands for one of the other.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_counts import byte_symbols
from ledgerlens.llm.words import slices
from ledgerlens.session import fresh_folder

#: How byte-level vocabularies split a text before pairs of bytes are merged.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = (
    "doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, "
    "slice long, links array<int>, slice_pairs array<long>, slice_counts array<long>"
)


class Strings:
    """Byte strings by number, joined for whole arrays of numbers at once."""

    def __init__(self, entries: list[bytes]):
        self.length = np.array([len(e) for e in entries], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.data[np.arange(int(length.sum())) + np.repeat(shift, length)]


#: Token numbers in decimal, with room for a mark.
DECIMALS = Strings([b"%d," % i for i in range(1 << 17)])


class ByteLevel:
    """A byte-level vocabulary, from the content of its JSON file."""

    def __init__(self, content: str):
        parsed, symbols = json.loads(content), byte_symbols()
        special = {token["content"] for token in parsed.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        spelled = {i: piece for piece, i in ranks.items()}
        self.strings = Strings([spelled.get(i, b"") for i in range(max(spelled) + 1)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) for text in texts]


class Pieces:
    """A vocabulary of word pieces, from the content of its model file.  It puts a space before a text itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        spelled = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            spelled.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.strings = Strings(spelled)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.model.encode(text), np.int64) for text in texts]


def last_of_group(first_ends: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    """For every token, those of the first tokenizer before those of the second, the number of the last
    token of its group.  Tokens are given by where they end; both tokenizers cover the same bytes."""
    n = len(first_ends)
    over_first, over_second = np.searchsorted(second_ends, first_ends), np.searchsorted(first_ends, second_ends)
    # of two tokens that end together, the first tokenizer's counts as the farther one
    farther = second_ends[over_first] > first_ends
    points = np.concatenate([np.where(farther, n + over_first, np.arange(n)), over_second])
    while not np.array_equal(doubled := points[points], points):
        points = doubled
    return points


def _align(texts: list[str | None], first: ByteLevel, second: Pieces) -> dict[str, np.ndarray | list]:
    """Tokens, groups and links of each text."""
    count = len(texts)
    full = [i for i, text in enumerate(texts) if text]
    kept, ours, theirs = [], [], []
    for i, a, b in zip(full, first.encode([texts[i] for i in full]), second.encode([texts[i] for i in full])):
        content = b" " + texts[i].encode()
        if first.strings.join(a).tobytes() == content == second.strings.join(b).tobytes():
            kept.append(i), ours.append(a), theirs.append(b)
    n_first, n_second = np.zeros(count, np.int64), np.zeros(count, np.int64)
    n_first[kept], n_second[kept] = [len(a) for a in ours], [len(b) for b in theirs]
    none = [np.zeros(0, np.int64)]
    a, b = np.concatenate(ours or none), np.concatenate(theirs or none)
    text_of_a, text_of_b = np.repeat(np.arange(count), n_first), np.repeat(np.arange(count), n_second)
    a_ends, b_ends = np.cumsum(first.strings.length[a]), np.cumsum(second.strings.length[b])

    last = last_of_group(a_ends, b_ends)
    closing = np.flatnonzero(last[: len(a)] == np.arange(len(a)))
    group = np.searchsorted(closing, last)
    n_groups = np.bincount(text_of_a[closing], minlength=count)

    # written as a1,a2|b1;a3|b2,b3: every number is followed by the mark that its successor asks for
    side = np.concatenate([2 * group[: len(a)], 2 * group[len(a) :] + 1])
    order = np.argsort(side, kind="stable")
    side, numbers = side[order], np.concatenate([a, b])[order]
    marks = np.where(np.diff(side, append=-1) == 0, ord(","), np.where(side % 2 == 0, ord("|"), ord(";")))
    written = DECIMALS.join(numbers)
    stops = np.cumsum(DECIMALS.length[numbers])
    written[stops - 1] = marks
    text_stops = np.concatenate([[0], stops])[np.cumsum(n_first + n_second)]
    spelled = written.tobytes()
    groups = [spelled[s : max(s, e - 1)].decode() for s, e in zip([0, *text_stops[:-1]], text_stops)]

    # the overlap of two tokens ends where one of them does; if both do, it is counted at the first
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    alone = a_ends[over_b] != b_ends
    pairs = np.concatenate([a << 32 | b[over_a], a[over_b[alone]] << 32 | b[alone]])
    owner = np.concatenate([text_of_a, text_of_b[alone]])
    pairs = pairs[np.argsort(owner, kind="stable")]
    return {"n_first": n_first, "n_second": n_second, "n_groups": n_groups, "n_links": np.bincount(owner, minlength=count), "groups": groups, "pairs": pairs}


def align_tokens(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None, max_bytes: int = 1_000_000) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``; other columns are left out) with its numbers of
    tokens under a byte-level vocabulary (first) and a vocabulary of word pieces (second), of groups and of links.

    ``groups`` lists the token numbers of both, as ``a1,a2|b1;a3|b2,b3``.  Texts are encoded after a space, and
    the names of special tokens in them are plain text.  A text has no tokens, zeros and an empty ``groups``
    if it is null or empty, or if a tokenizer does not keep its bytes.

    The last four columns serve ``with_link_counts``: ``links`` holds places in ``slice_pairs``, the distinct linked
    pairs of about ``max_bytes`` of text, which only the first row of each slice carries.

    The arguments are paths of vocabulary files that the calling process can read.  By default they are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first_content = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second_content = file.read()
    # two vocabulary files of a few megabytes
    contents = documents.sparkSession.sparkContext.broadcast((first_content, second_content))

    def aligned(batches):
        first, second = ByteLevel(contents.value[0]), Pieces(contents.value[1])
        number = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(batch, "text", max_bytes)):
            found = _align(part.column("text").to_pylist(), first, second)
            distinct, at, times = np.unique(found.pop("pairs"), return_inverse=True, return_counts=True)
            rows = part.num_rows
            starts = np.concatenate([[0], np.cumsum(found["n_links"])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()), *[pa.array(column) for column in found.values()],
                    pa.array(np.full(rows, number)), pa.ListArray.from_arrays(starts, at.astype(np.int32)),
                    _first_row(distinct, rows), _first_row(times, rows),
                ],
                ["doc_id", *found, "slice", "links", "slice_pairs", "slice_counts"],
            )
            number += 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def _first_row(values: np.ndarray, rows: int) -> pa.Array:
    """Lists of which the first holds all values and the others are empty."""
    return pa.ListArray.from_arrays(pa.array([0, *[len(values)] * rows], pa.int32()), pa.array(values, pa.int64()))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` without its last four columns and with two new ones.  ``count_sum`` adds up, over
    the links of a text, how many links of the whole corpus join the same two tokens.  ``n_best`` is the number of
    links for which no other token is joined to the same second token more often.

    Each slice of texts meets the counts of its own pairs only, so nothing is sent to all tasks.
    """
    spark = aligned.sparkSession
    folder = fresh_folder(spark, "aligned-tokens")
    aligned.write.parquet(folder)
    stored = spark.read.parquet(folder)
    # read anew, because both sides of the cogroup may not come from the same table
    pairs = spark.read.parquet(folder).where(F.size("slice_pairs") > 0).select(
        "slice", F.posexplode(F.arrays_zip("slice_pairs", "slice_counts")).alias("at", "entry")
    ).select("slice", "at", F.col("entry.slice_pairs").alias("pair"), F.col("entry.slice_counts").alias("times"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn(
        "best", F.col("total") == F.max("total").over(Window.partitionBy(second))
    )
    known = pairs.select("slice", "at", "pair").join(totals, "pair").select("slice", "at", "total", "best")
    kept = [c for c in stored.columns if c not in ("slice", "links", "slice_pairs", "slice_counts")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name in kept)

    def summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        at = counts.column("at").to_numpy()
        total[at], best[at] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        links = texts.column("links").combine_chunks()
        places, lengths = links.flatten().to_numpy(), links.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        out = texts.select(kept)
        for name, values in (("n_best", best), ("count_sum", total)):
            running = np.concatenate([[0], np.cumsum(values[places])])
            out = out.append_column(name, pa.array(running[ends] - running[ends - lengths]))
        return out

    return (
        stored.select("slice", "links", *kept).groupBy("slice").cogroup(known.groupBy("slice"))
        .applyInArrow(summed, f"{schema}, n_best long, count_sum long")
    )
