"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts.  Both hold the ordinary vocabulary; the
toxic one also holds the word parts that toxic texts use much more often than ordinary ones.  A document is cut
into windows of whole words and each window is compressed with either dictionary.  A window that the
toxic dictionary makes shorter contains toxic wording; most others come out equally long, because
everything else stands at the same place in both dictionaries.  The share of such windows is a document's
evidence, so one doubtful word in a long text counts little.  Calibration on labelled texts turns it into a probability.

Null texts and texts without letters have no evidence and get the lowest score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import NON_ALPHANUMERIC, slices, split_words

PART = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """``toxic`` and ``ordinary`` are dictionary contents.  A document is as likely toxic as not if the share
    of its windows with toxic wording is ``threshold``."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 1.0
    window_bytes: int = 64

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        # the ordinary dictionary has a blank in place of the toxic parts, so all else costs the same
        for content in (b"\n" * len(self.toxic) + self.ordinary, self.toxic + self.ordinary):
            settings = zstandard.ZstdCompressionParameters.from_level(
                6, source_size=self.window_bytes, dict_size=len(content), min_match=5, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            out.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The share of each text's windows that hold toxic wording, counting one window more than there are."""
        words = split_words(pa.array([(t or "").lower() for t in texts.to_pylist()], pa.string()), NON_ALPHANUMERIC)
        if not len(words.begin):
            return np.zeros(len(texts))
        # words with one space before each, so that windows do not depend on punctuation
        sizes = words.end - words.begin + 1
        ends = np.cumsum(sizes)
        source = np.arange(int(ends[-1])) - np.repeat(ends - sizes, sizes) - 1 + np.repeat(words.begin, sizes)
        line = np.where(np.diff(np.repeat(np.arange(len(sizes)), sizes), prepend=-1) > 0, np.uint8(32), words.data[source])
        text_no = np.repeat(np.arange(len(texts)), np.diff(words.first))
        text_start = (ends - sizes)[words.first[:-1].clip(max=len(sizes) - 1)][text_no]
        window = (ends - sizes - text_start) // self.window_bytes
        first = np.flatnonzero(np.diff(window + text_no * (int(window.max()) + 1), prepend=-1))
        begins = (ends - sizes)[first]
        stops = np.append(begins[1:], ends[-1])
        segments = np.stack([begins, stops - begins], axis=1).astype(np.uint64)
        frames = zstandard.BufferWithSegments(line.tobytes(), segments.tobytes())
        ordinary, toxic = (_lengths(c.multi_compress_to_buffer(frames)) for c in self._compressors)
        found = np.bincount(text_no[first], ordinary > toxic, len(texts))
        return found / (np.bincount(text_no[first], minlength=len(texts)) + 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(4 - 4 * self.evidence(texts) / self.threshold))


def _lengths(frames: zstandard.BufferWithSegmentsCollection) -> np.ndarray:
    return np.fromiter((len(frames[i]) for i in range(len(frames))), np.int64, len(frames))


def _parts(word: str) -> set[str]:
    word = " " + word
    return {word[i : i + PART] for i in range(len(word) - PART + 1)} or {word}


def toxic_fragments(toxic: list[str], ordinary: list[str], ratio: float = 5.0) -> list[str]:
    """Word parts typical of ``toxic`` texts, most telling first.

    A part qualifies if its share of all words in toxic texts is ``ratio`` times its share in ordinary ones.  Parts
    are taken greedily.  Words that a part explains no longer count for others, so endings that merely
    follow a telling stem are left out; and texts count half as much for each part already taken
    from them, so the other words of widely copied toxic texts are left out too.  Parts stop at a weight
    of three texts and half a hundredth of all.  Each part grows to what nine tenths of its words share.
    """
    places: dict[str, set[int]] = defaultdict(set)
    in_toxic: Counter[str] = Counter()
    for i, text in enumerate(toxic):
        for word in _WORD.findall(text.lower()):
            places[word].add(i)
            in_toxic[word] += 1
    in_ordinary: Counter[str] = Counter()
    for word, count in Counter(w for text in ordinary for w in _WORD.findall(text.lower())).items():
        for part in _parts(word):
            in_ordinary[part] += count
    words, ordinary_words = in_toxic.total(), max(sum(len(_WORD.findall(text)) for text in ordinary), 1)
    holders: dict[str, set[str]] = defaultdict(set)
    for word in places:
        for part in _parts(word):
            holders[part].add(word)
    least = max(3, 0.005 * len(toxic))
    telling = {
        part: held for part, held in holders.items()
        if (count := sum(in_toxic[w] for w in held)) >= least and count / words >= ratio * (in_ordinary[part] + 1) / ordinary_words
    }
    weight = np.ones(len(toxic))
    fragments: list[str] = []
    while telling:
        texts = {part: set().union(*(places[w] for w in held)) for part, held in telling.items() if held}
        worth = {part: float(weight[list(found)].sum()) for part, found in texts.items()}
        # among equals the part at the start of a word goes first: stems stand before endings
        part = max(worth, key=lambda p: (worth[p], p[0] == " ", p), default="")
        if not part or worth[part] < least:
            break
        held = set(telling[part])
        fragments.append(_extended(part, {w: len(places[w]) for w in held}))
        weight[list(texts[part])] /= 2
        telling = {p: h - held for p, h in telling.items() if worth.get(p, 0) >= least}
    return fragments


def _extended(part: str, held: dict[str, int]) -> str:
    total = sum(held.values())
    while True:
        longer: Counter[str] = Counter()
        for word, n in held.items():
            text, at = " " + word, (" " + word).find(part)
            if at > 0:
                longer[text[at - 1 : at + len(part)]] += n
            if at >= 0 and at + len(part) < len(text):
                longer[text[at : at + len(part) + 1]] += n
        if not longer or longer.most_common(1)[0][1] < 0.9 * total:
            return part
        part = longer.most_common(1)[0][0]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_toxic: int = 2_000, max_ordinary: int = 6_000, max_characters: int = 20_000_000,
) -> ToxicityModel:
    """Makes the dictionaries and the calibration from labelled ``documents``.

    ``labels`` has a row per labelled id.  About ``max_toxic`` and ``max_ordinary`` of them are chosen
    by a hash of the id, or as many as have ``max_characters`` in all; so what is broadcast and what reaches the
    driver is bounded.  Whole texts are read.  Without toxic or without ordinary texts, nothing is found toxic.
    """
    texts = documents.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    sizes = {
        r.toxic: (r.texts, r.characters) for r in
        texts.select("id", F.char_length("text").alias("n")).join(rows, "id").groupBy("toxic").agg(F.count("*").alias("texts"), F.sum("n").alias("characters")).collect()
    }
    steps = 1_000_000
    limits = {}
    for kind, most in ((1, max_toxic), (0, max_ordinary)):
        count, characters = sizes.get(kind, (0, 0))
        limits[kind] = int(steps * min(1.0, most / max(count, 1), max_characters / 2 / max(characters, 1)))
    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(steps))
    chosen = rows.where(F.when(F.col("toxic") == 1, chance < limits[1]).otherwise(chance < limits[0]))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic").toArrow().to_pylist()
    toxic, ordinary = (sorted({r["text"] for r in sample if r["toxic"] == k}) for k in (1, 0))
    fragments = toxic_fragments(toxic, ordinary)
    common: Counter[str] = Counter()
    for content in ordinary:
        common.update(set(_WORD.findall(content.lower())))
    usual = [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:2_000] if not any(f.strip() in w for f in fragments)]
    # what is most frequent stands last, where references to it are shortest
    model = ToxicityModel("".join(f + "\n" for f in reversed(fragments)).encode(), "".join(" " + w for w in reversed(usual)).encode())
    model.threshold = _threshold(model.evidence(pa.array([r["text"] for r in sample], pa.string())), np.array([r["toxic"] for r in sample], bool))
    return model


def _threshold(evidence: np.ndarray, labels: np.ndarray) -> float:
    """Where the fewest errors are made, counting either label as a half of all errors."""
    if labels.all() or not labels.any():
        return 1.0
    levels = np.unique(np.append(evidence, 0))
    missed = np.searchsorted(np.sort(evidence[labels]), levels[1:]) / labels.sum()
    flagged = 1 - np.searchsorted(np.sort(evidence[~labels]), levels[1:]) / (~labels).sum()
    if not len(missed):
        return 1.0
    best = int(np.argmin(missed + flagged))
    return float(levels[best] + levels[best + 1]) / 2


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``documents`` plus ``name``: the probability from 0 to 1 that the text is toxic."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part.column("text")) for part in slices(batch, "text"))]))

    return documents.select(*[F.col(c) for c in documents.columns if c != name], toxicity(F.col(text)).alias(name))
