"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of every letter after up to three letters of its own
word.  All models share sorted arrays of hashed n-grams, with one column of log-probabilities per
language, so a text looks each of its n-grams up once for all languages.  The language with the lowest
cross-entropy per letter wins.  A text is rejected if even that cross-entropy is above the language's
limit.  Limits are calibrated on labelled texts the models were not fitted on: they lie between what
texts of the language have and what texts of unknown languages would have.

Null texts and texts without a letter get the language ``und`` and are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import slices

UNDETERMINED = "und"
ORDER = 4
_BITS = np.uint64(16)
_SPACE = 32
#: Resolution of rejection limits, in nats per letter.
_STEP = 0.01
#: How far a text of one letter may exceed the limit, as a part of its language's mean cross-entropy.
_SPREAD = 0.7
#: The limit of a language that has no other to be held against, as a multiple of that mean.
_ALONE = 1.5


@cache
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def letter_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at every letter and at every end of a word, and the number of its text.

    An n-gram holds the low 16 bits of four characters; those before the word's start are 0.
    """
    joined = "\n".join((t or "").lower().replace("\n", " ") for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    text_no = np.cumsum(codes == 10) - (codes == 10)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, codes, _SPACE)[keep].astype(np.uint64) & np.uint64(0xFFFF)
    inside = letter[keep]
    grams, back, before = symbols.copy(), np.ones(len(symbols), bool), symbols
    for n in range(1, ORDER):
        before = np.concatenate([[np.uint64(_SPACE)], before[:-1]]) if len(before) else before
        grams |= np.where(back, before, np.uint64(0)) << (_BITS * np.uint64(n))
        back = back & (np.concatenate([np.zeros(n, bool), inside[:-n]]) if len(inside) > n else np.zeros(len(inside), bool))
    return grams, text_no[keep]


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams by language.

    ``keys[n]`` are the sorted n-grams of order n + 1 and ``scores[n]`` their log-probabilities;
    ``contexts[n]`` and ``backoffs[n]`` are the sorted contexts of that order and the log-weights of
    the next lower order after them.  ``limits`` and ``spreads`` bound the cross-entropy of texts of
    each language: limit + spread / sqrt(letters).
    """

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: np.ndarray
    limits: np.ndarray
    spreads: np.ndarray

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row per n-gram, a column per language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(grams), len(self.languages)))
        grams = grams & np.uint64((1 << (16 * order)) - 1)
        at, found = _find(self.keys[order - 1], grams)
        out = self.scores[order - 1][at]
        missed = np.flatnonzero(~found)
        if len(missed):
            rest = grams[missed]
            lower = np.array(self.log_probabilities(rest, order - 1))
            if order > 1:
                where, known = _find(self.contexts[order - 1], rest >> _BITS)
                lower += np.where(known[:, None], self.backoffs[order - 1][where], 0)
            out[missed] = lower
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability per letter for every text and language, and the letter counts."""
        grams, text_no = letter_ngrams(texts)
        counts = np.bincount(text_no, minlength=len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(grams), 1 << 19):
            part = slice(start, start + (1 << 19))
            scores = self.log_probabilities(grams[part])
            for k in range(len(self.languages)):
                total[:, k] -= np.bincount(text_no[part], scores[:, k], len(texts))
        return total / np.maximum(counts, 1)[:, None], counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, values, len(unique))


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Models from each language's n-grams of full order with their counts.

    Lower orders count the different letters seen before an n-gram instead of its occurrences.
    """
    languages = sorted(counts)
    alphabet = len(np.unique(np.concatenate([g & np.uint64(0xFFFF) for g, _ in counts.values()]))) + 1
    unseen = np.full(len(languages), -np.log(alphabet))
    levels: list[list[tuple[np.ndarray, np.ndarray]]] = []
    for language in languages:
        grams, number = counts[language]
        level = [_sum_by(grams, number)]
        for order in range(ORDER - 1, 0, -1):
            longer = level[0][0]
            level.insert(0, _sum_by(longer & np.uint64((1 << (16 * order)) - 1), np.ones(len(longer))))
        levels.append(level)
    model = LanguageModel(languages, [], [], [], [], unseen, np.full(len(languages), np.inf), np.zeros(len(languages)))
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([level[order - 1][0] for level in levels]))
        contexts = np.unique(keys >> _BITS)
        scores, backoffs = np.zeros((len(keys), len(languages))), np.zeros((len(contexts), len(languages)))
        lower = np.exp(model.log_probabilities(keys, order - 1))
        for k, level in enumerate(levels):
            grams, number = level[order - 1]
            once, twice = np.sum(number == 1), np.sum(number == 2)
            discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)
            own, total = _sum_by(grams >> _BITS, number)
            _, kinds = _sum_by(grams >> _BITS, np.ones(len(grams)))
            at, known = _find(own, keys >> _BITS)
            here, seen = _find(grams, keys)
            kept = np.where(seen, number[here] - discount, 0) / total[at]
            scores[:, k] = np.log(np.where(known, kept + discount * kinds[at] / total[at] * lower[:, k], lower[:, k]))
            at, known = _find(own, contexts)
            backoffs[:, k] = np.log(np.where(known, discount * kinds[at] / total[at], 1))
        if order == 1:
            model.unseen = unseen + backoffs[0]
        model.keys.append(keys)
        model.scores.append(scores.astype(np.float32))
        model.contexts.append(contexts)
        model.backoffs.append(backoffs.astype(np.float32))
    return model


def _without_languages() -> LanguageModel:
    none = np.zeros(0)
    return LanguageModel([], [], [], [], [], none, none, none)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", max_characters: int = 1_500_000) -> LanguageModel:
    """Fits and calibrates models on a sample of ``labelled`` texts with a non-null language.

    The sample holds whole texts, chosen by a hash of the text, of about ``max_characters`` per
    language; so the n-gram tables that reach the driver have a size that does not grow with the
    corpus.  A fifth of the sample only calibrates the rejection limits.  Without any labelled text that has
    letters, the model knows no language and rejects every text.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    )
    sizes = {r.language: r.size for r in rows.groupBy("language").agg(F.sum(F.length("text")).alias("size")).collect()}
    if not any(sizes.values()):
        return _without_languages()
    steps = 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(steps, int(steps * max_characters / max(n, 1)) + 1))])
    chance = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(steps))
    sample = rows.where(chance < share[F.col("language")]).withColumn("fit", F.pmod(F.xxhash64("text", F.lit(2)), F.lit(5)) > 0)
    sample = sample.checkpoint(eager=True)

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, text_no = letter_ngrams(part.column("text").to_pylist())
                names = np.array(part.column("language").to_pylist(), object)
                for name in set(names):
                    unique, number = np.unique(grams[(names == name)[text_no]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(unique), pa.string()), pa.array(unique.view(np.int64)), pa.array(number)],
                        ["language", "gram", "number"],
                    )

    def table(part: DataFrame) -> pa.Table:
        grams = part.select("language", "text").mapInArrow(count, "language string, gram long, number long")
        return grams.groupBy("language", "gram").agg(F.sum("number").alias("number")).toArrow()

    grams = table(sample.where("fit"))
    if not len(grams):
        grams = table(sample)
    names = np.array(grams["language"].to_pylist(), object)
    codes, numbers = grams["gram"].to_numpy().view(np.uint64), grams["number"].to_numpy()
    if not len(names):
        return _without_languages()
    model = build_model({name: (codes[names == name], numbers[names == name]) for name in set(names)})
    calibrate(model, sample.where("NOT fit"))
    return model


def calibrate(model: LanguageModel, sample: DataFrame) -> None:
    """Sets each language's rejection limit where it best parts its own texts in ``sample`` from others.

    The others are texts of the other languages that would be taken for this one if their own language
    were unknown.  The limit has the fewest errors, counting either kind as a half of all; it lies in the
    middle where several do equally well.  Few letters say little, so short texts may exceed the limit.
    Texts that look like another language than their label are left out.
    """
    names = model.languages

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                entropies, letters = model.cross_entropies(part.column("text").to_pylist())
                label = np.array([names.index(x) if x in names else -1 for x in part.column("language").to_pylist()], np.int64)
                right = (letters > 0) & (entropies.argmin(1) == label)
                entropies, label = entropies[right], label[right]
                own = np.arange(len(names)) == label[:, None]
                nearest = np.arange(len(names)) == np.where(own, np.inf, entropies).argmin(1)[:, None]
                kind = np.where(own, 0, np.where(nearest, 1, 2))
                columns = [np.tile(np.arange(len(names)), len(label)), kind.ravel(), np.round(entropies / _STEP).astype(np.int64).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k", "kind", "step"])

    # counts by step of cross-entropy: what reaches the driver does not grow with the number of texts
    steps = sample.mapInArrow(score, "k long, kind long, step long").groupBy("k", "kind", "step").count().toArrow()
    k, kind, step, count = (steps[name].to_numpy() for name in ("k", "kind", "step", "count"))
    for language in range(len(names)):
        own, nearest, other = ((k == language) & (kind == x) for x in range(3))
        if not own.any():
            continue
        mean = float(np.average(step[own], weights=count[own])) * _STEP
        # a language that is no other's nearest is held against all texts of the others
        others = nearest if nearest.any() else other
        model.limits[language] = _parting(step[own], count[own], step[others], count[others]) * _STEP if others.any() else _ALONE * mean
        model.spreads[language] = _SPREAD * mean
    known = np.isfinite(model.limits)
    if known.any():
        model.limits[~known], model.spreads[~known] = np.median(model.limits[known]), np.median(model.spreads[known])


def _parting(own: np.ndarray, n_own: np.ndarray, others: np.ndarray, n_others: np.ndarray) -> float:
    """The middle of the limits with the smallest sum of the shares of ``own`` above and ``others`` up to them."""
    limits = np.arange(min(own.min(), others.min()), max(own.max(), others.max()) + 1)
    above = 1 - np.bincount(own - limits[0], n_own, len(limits)).cumsum() / n_own.sum()
    below = np.bincount(others - limits[0], n_others, len(limits)).cumsum() / n_others.sum()
    best = limits[above + below <= (above + below).min() + 1e-9]
    return (best[0] + best[-1] + 1) / 2


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` plus ``language_found``, ``language_score`` (the winner's posterior probability
    under equal priors), ``language_rejected``, ``cross_entropy`` and ``letters``."""
    added = T.StructType.fromDDL(
        "language_found string, language_score double, language_rejected boolean, cross_entropy double, letters long"
    )
    names = added.fieldNames()
    kept = documents.drop(*names)
    schema = T.StructType([*kept.schema.fields, *added.fields])

    def score(batches):
        for batch in batches:
            for part in slices(batch, text):
                found = score_texts(part.column(text).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], [*part.schema.names, *names])

    return kept.mapInArrow(score, schema)


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple:
    if not model.languages:
        letters = np.bincount(letter_ngrams(texts)[1], minlength=len(texts))
        nothing = np.zeros(len(texts))
        return [UNDETERMINED] * len(texts), nothing, np.ones(len(texts), bool), nothing, letters
    entropies, letters = model.cross_entropies(texts)
    best = np.argmin(entropies, axis=1)
    lowest = entropies[np.arange(len(texts)), best]
    margins = (lowest[:, None] - entropies) * letters[:, None]
    posterior = 1 / np.exp(np.maximum(margins, -700)).sum(1)
    limit = model.limits[best] + model.spreads[best] / np.sqrt(np.maximum(letters, 1))
    empty = letters == 0
    found = np.where(empty, UNDETERMINED, np.array(model.languages, object)[best])
    return found.tolist(), np.where(empty, 0.0, posterior), empty | (lowest > limit), lowest, letters
