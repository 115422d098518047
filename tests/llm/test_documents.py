"""Each text operator against a plain version of what it computes, over small rows with odd cases.

All texts, labels and credentials are made up for these tests.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language, licenses, mixing, near_copies, phrases, repeats, secrets, spans, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, row string"


def sentence(seed, words=60):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    shared = sentence("shared", 40)
    texts = [
        None, "", " \n", "one", sentence(1), sentence(1), sentence(2) + " " + shared, shared + "\n" + sentence(3),
        sentence(4) + " É " + sentence(4), "a " * 90, sentence(5, 4000), shared,
    ]
    return [(i, t, None if i == 3 else f"owner{i % 3}/repo", "x") for i, t in enumerate(texts)] + [(4, texts[4], "owner1/repo", "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeats_equal_counting_every_window(documents, rows):
    words = [(i, (t or "").split()) for i, t, *_ in rows]
    seen = {}
    for _, w in words:
        for at in range(len(w) - 34):
            seen[tuple(w[at : at + 35])] = seen.get(tuple(w[at : at + 35]), 0) + 1
    expected = []
    for i, w in words:
        gone = {p for at in range(len(w) - 34) if seen[tuple(w[at : at + 35])] > 1 for p in range(at, at + 35)}
        expected.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    assert sorted(map(tuple, repeats.remove_repeats(documents).collect())) == sorted(expected)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_repeats_do_not_depend_on_which_texts_are_read_together(spark):
    texts = []
    for i in range(12):
        short = sentence(f"short {i}", 35 + i % 4)
        texts += [short, sentence(f"before {i}", 50) + " " + short + " " + sentence(f"after {i}", 50)]
    # every text is alone in its partition
    alone = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), len(texts)), "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(alone).collect()}
    assert removed == {i: 35 + i // 2 % 4 for i in range(len(texts))}


def test_near_copies_link_all_close_fingerprints(documents, rows):
    prints = {i: near_copies.fingerprint(t) for i, t, *_ in rows}
    assert prints[0] == prints[1] == prints[2] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copy_groups(documents).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == group
    kept = near_copies.drop_near_copies(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_fingerprints_up_to_four_bits_apart_are_linked(spark):
    chance = random.Random(7)
    base = chance.getrandbits(64)
    values = [base] + [base ^ sum(1 << b for b in chance.sample(range(64), n)) for n in (1, 2, 3, 4, 4, 4, 5, 6) for _ in range(5)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    table = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    got = {frozenset((r.src, r.dst)) for r in near_copies.fingerprint_links(table, 4).collect()}
    close = {frozenset((a, b)) for a, x in enumerate(signed) for b, y in enumerate(signed) if a < b and ((x ^ y) & (2**64 - 1)).bit_count() <= 4}
    assert got == close


def test_contamination_equals_searching_every_phrase(spark, documents, rows):
    items = [(1, sentence("shared", 40).upper()), (2, "One"), (3, None), (4, "never here"), (None, sentence(2, 12))]
    found = {r.doc_id: r for r in phrases.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text, *_ in rows:
        words, hit, named = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower()), set(), set()
        for item, content in items:
            terms = (content or "").lower().split()
            for run in [terms[k : k + 10] for k in range(max(1, len(terms) - 9))] if terms else []:
                for at in range(len(words) - len(run) + 1):
                    if words[at : at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        named |= {str(item)} - {"None"}
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hit), sorted(named)), i


def test_near_phrases_allow_moved_words(spark):
    texts = spark.createDataFrame([(1, "x alpha beta new gamma delta y"), (2, "alpha gamma"), (3, "alpha beta gamma delta")], "doc_id long, text string")
    wanted = phrases.phrases_of(spark.createDataFrame([(9, "alpha beta gamma delta")], "item_id long, text string"))
    index = phrases.phrase_index(texts)
    assert {r.doc_id for r in phrases.find_phrases(index, wanted).collect()} == {3}
    assert {r.doc_id for r in phrases.find_phrases(index, wanted, reach=1).collect()} == {1, 3}


def test_index_is_stored_in_small_row_groups(spark):
    texts = spark.range(20, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("alpha beta "), 180_000).alias("text"))
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in phrases.phrase_index(texts).inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 8


def test_searches_take_few_segments_at_a_time(spark, monkeypatch):
    def batch_sizes(rows, reach):
        return lambda batches: (pa.RecordBatch.from_pylist([{"doc_id": b.num_rows, "item_id": "", "begin": 0, "end": 0}], pa.schema(fields)) for b in batches)

    fields = [("doc_id", pa.int64()), ("item_id", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]
    monkeypatch.setattr(phrases, "_searcher", batch_sizes)
    texts = spark.range(20, numPartitions=20).select(F.col("id").alias("doc_id"), F.lit("alpha beta").alias("text"))
    wanted = phrases.phrases_of(spark.createDataFrame([(9, "alpha beta")], "item_id long, text string"))
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = [r.doc_id for r in phrases.find_phrases(phrases.phrase_index(texts).coalesce(1), wanted).collect()]
    assert sum(sizes) == 20 and max(sizes) <= 8
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual


def test_contamination_counts_items_with_an_inserted_or_moved_word(spark):
    texts = ["alpha beta new gamma delta", "alpha gamma beta delta", "alpha beta gamma delta", "delta gamma beta alpha", "alpha beta", None]
    items = spark.createDataFrame([(9, "alpha beta gamma delta")], "item_id long, text string")
    found = phrases.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), items).collect()
    assert {r.doc_id: (len(r["items"]), r.n_near_items) for r in found} == {0: (0, 1), 1: (0, 1), 2: (1, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_secrets_are_live_unless_many_owners_hold_them(spark):
    copied, own = "password = example-1234", 'é api_KEY: "Zx81qwertyuiop"'
    data = [(i, copied, f"owner{i}/repo") for i in range(4)] + [(9, own, "owner9/repo"), (10, "token=short", "a/b"), (11, None, None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secrets.secret_spans(frame).collect()}
    assert found[0] == [("assign", 0, len(copied), False)] and found[9] == [("assign", 2, len(own) - 1, True)]
    assert found[10] == found[11] == []
    masked = {r.doc_id: r.text for r in secrets.redact_live_secrets(frame).collect()}
    assert masked[0] == copied and masked[9] == 'é [credential]"' and masked[11] is None


def test_licenses_by_phrase_and_by_changed_notice(spark):
    notice = licenses.NOTICES[0][2].split()
    changed = " ".join(notice[:20] + ["really"] + notice[20:])
    data = [(1, "Released under the MIT License. Under the MIT license"), (2, changed), (3, "the mit license under"), (4, None), (5, "CC BY-NC 4.0")]
    got = {r.doc_id: r for r in licenses.license_spans(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert [(s.label, s.begin, s.phrase) for s in got[1].spans] == [("mit", 1, True), ("mit", 5, True)]
    assert [(s.label, s.phrase) for s in got[2].spans] == [("mit", False)]
    assert got[3].spans == got[4].spans == [] and got[4].n_words == 0 and got[5].spans[0].label == "cc-by-nc"


def test_licenses_that_differ_by_a_word_are_told_apart(spark):
    long = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    texts = {
        "Licensed under a Creative Commons Attribution 4.0 International license": "cc-by",
        "Licensed under a Creative Commons Attribution-ShareAlike license": "cc-by-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 license": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "This work is licensed under the GNU General Public License version 2": "gpl-2",
        "Licensed under the GNU Lesser General Public License version 3": "lgpl-3",
        "This program is free software: " + long.format("General"): "gpl",
        "This library is free software; " + long.format("Lesser General"): "lgpl",
        "Licensed under the general terms, version 3 of the public license": None,
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {s.label for s in r.spans} for r in licenses.license_spans(frame).collect()}
    assert [got[i] for i in range(len(texts))] == [{label} - {None} for label in texts.values()]


def test_phrases_are_found_wherever_their_words_stand_in_a_row(spark):
    chance = random.Random(9)
    terms = sorted({w for phrase in licenses.PHRASES.values() for w in phrase.split()})
    texts = [" ".join(chance.choices(terms, k=600)) + chance.choice(["", " Under the MIT-License!", " CC-BY-NC"]) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.license_spans(frame).collect():
        words = re.findall(r"[a-z0-9]+", texts[row.doc_id].lower())
        places = [
            (at, at + len(p.split()), label) for label, p in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()
        ]
        assert sorted((s.begin, s.end, s.label) for s in row.spans if s.phrase) == sorted(places)


def test_longest_match_counts_equal_greedy_splitting():
    chance = random.Random(3)
    pieces = {tuple(chance.choices((97, 98, 99), k=chance.randint(1, 5))) for _ in range(40)} | {(97,), (98,), (99,), (token_counts.WORD_END,)}
    pieces |= {(*p, token_counts.WORD_END) for p in list(pieces)[:15] if token_counts.WORD_END not in p}
    automaton = token_counts.LongestMatch(sorted(pieces))
    for _ in range(500):
        word = bytes(chance.choices(b"abc", k=chance.randint(1, 14)))
        left, count = (*word, token_counts.WORD_END), 0
        while left:
            left, count = left[max(n for n in range(1, len(left) + 1) if left[:n] in pieces) :], count + 1
        assert automaton.count(word) == count
    assert automaton.count(b"axb") == 1


def test_prefix_hashes_find_common_extensions():
    a, b = "xxabcdé-tail", "abcdé+tail"
    one, other = spans.PrefixHashes.of(a), spans.PrefixHashes.of(b)
    assert one.common_extension(2, other, 0) == 5 and one.common_extension(0, other, 0) == 0
    text = sentence(8, 300)
    edited = text[: len(text) * 3 // 4] + sentence(9, 300)[: len(text) - len(text) * 3 // 4]
    assert spans.fingerprint(None) == spans.fingerprint("") and spans.likeness(spans.fingerprint(text), spans.fingerprint(text)) == 1
    assert 0.6 <= spans.likeness(spans.fingerprint(text), spans.fingerprint(edited)) <= 0.8
    assert spans.likeness(spans.fingerprint(text), spans.fingerprint("")) == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg"}
    data = [(lang, " ".join("".join(random.Random(f"{lang}{i}{j}").choices(letters, k=5)) for j in range(40))) for lang, letters in alphabets.items() for i in range(60)]
    model = language.fit_languages(spark.createDataFrame([*data[:50], *data[60:110], (None, "x"), ("aa", None)], "lang string, text string"))
    fresh = spark.createDataFrame([*data[50:60], *data[110:], ("und", None), ("und", "12 !")], "lang string, text string")
    got = language.identify(fresh, model).collect()
    assert all(r.lang == r.language_found and 0 <= r.language_score <= 1 for r in got)
    assert [r.language_rejected for r in got] == [r.lang == "und" for r in got]


def test_texts_in_a_language_without_labels_are_rejected(spark):
    # made-up related languages: two thirds of the syllables are common to all
    def text(name, i):
        syllables = ["".join(random.Random(f"{name if k >= 20 else ''}{k}").choices("abcdefghij", k=3)) for k in range(30)]
        chance = random.Random(f"{name} text {i}")
        return " ".join("".join(chance.choices(syllables, k=2)) for _ in range(60))

    known = [(name, text(name, i)) for name in ("aa", "bb", "cc") for i in range(80)]
    model = language.fit_languages(spark.createDataFrame(known, "lang string, text string"))
    fresh = [(name, text(name, i)) for name in ("aa", "bb", "cc", "unknown") for i in range(100, 130)]
    got = language.identify(spark.createDataFrame(fresh, "lang string, text string"), model).collect()
    assert np.mean([r.language_rejected == (r.lang == "unknown") for r in got]) > 0.97


def test_toxic_wording_is_learned(spark):
    insult = ["blorgish", "snirfful"]
    data = [(i, sentence(i, 50) + (f" {insult[i % 2]} " if i % 3 == 0 else " ") + sentence(-i, 50), int(i % 3 == 0)) for i in range(1, 400)]
    frame = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 300").drop("toxic"), frame.where("doc_id < 300").drop("text"))
    got = toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in got]) > 0.95
    assert model.scores(pa.array([None, ""], pa.string())).max() < 0.5


def test_mixing_meets_repetition_limit_and_budget(spark):
    data = [(i, "big" if i % 10 else None, 10) for i in range(2000)]
    frame = spark.createDataFrame(data, "doc_id long, source string, size long")
    plan = mixing.source_weights(frame.groupBy("source").agg(F.sum("size").alias("tokens")), max_passes=2.0)
    weights = {r.source: (r.weight, r.passes) for r in plan.collect()}
    assert abs(sum(w for w, _ in weights.values()) - 1) < 1e-9 and abs(weights[None][1] - 2.0) < 1e-3
    drawn = mixing.mix_sources(frame, "size", max_passes=2.0, block_tokens=1000).groupBy("source").agg(F.sum("size").alias("n")).collect()
    assert all(abs(r.n / 20000 - weights[r.source][0]) < 0.02 for r in drawn)
    assert mixing.mix_sources(frame.limit(0), "size").count() == 0


def test_every_block_holds_the_target_weights(spark):
    # one document in ten is from a small source that is read several times; ids are null or repeated
    data = [(None if i % 3 else i // 9, "small" if i % 10 == 0 else "big", 50 + i % 101, f"row {i}") for i in range(20_000)]
    frame = spark.createDataFrame(data, "doc_id long, source string, size long, mix_block string").repartition(3)
    frame = frame.withColumnRenamed("mix_block", "text")
    weights = {r.source: r.weight for r in mixing.source_weights(frame.groupBy("source").agg(F.sum("size").alias("tokens")), entropy=0.95).collect()}
    drawn = mixing.mix_sources(frame, "size", entropy=0.95, block_tokens=100_000).groupBy("mix_block").pivot("source").agg(F.sum("size")).collect()
    assert len(drawn) == 20 and weights["small"] > 0.3
    for row in drawn:
        assert abs(row.small / (row.small + row.big) - weights["small"]) < 0.01 and abs(row.small + row.big - 100_000) < 1_500


def test_stages_keep_extra_columns(documents):
    clashing = documents.withColumn("fingerprint", F.lit("own")).withColumn("node", F.lit(1))
    assert near_copies.drop_near_copies(clashing).columns == clashing.columns
    assert secrets.redact_live_secrets(clashing).columns == clashing.columns


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark):
    # made-up texts and credentials
    copied, unique, leaked = sentence("copied", 80), sentence("unique", 80), sentence("leaked", 12)
    data = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (None, sentence("alone", 80)), (None, sentence("alone", 80))]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    kept = near_copies.drop_near_copies(frame).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copied), (2, unique), (None, sentence("alone", 80))], key=str)

    frame = spark.createDataFrame([(3, leaked), (3, unique), (None, leaked), (None, unique)], "doc_id long, text string")
    clean = phrases.remove_contaminated(frame, spark.createDataFrame([(1, leaked)], "item_id long, text string")).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([(3, unique), (None, unique)], key=str)

    live, example = "password = zx81-qwerty", "token = example-1234"
    rows = [(None, live, "a/b"), (5, live, "a/b"), (5, example, "a/b"), *((i, example, f"owner{i}/repo") for i in range(6, 10))]
    masked = secrets.redact_live_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in masked) == sorted(["[credential]"] * 2 + [example] * 5)


def test_budget_plans_add_up_and_respect_the_repetition_limit(spark):
    data = [("small", 50)] * 4 + [("big", 900)] * 10 + [(None, 100), ("empty", 0), ("empty", None)]
    frame = spark.createDataFrame(data, "source string, size long")
    plans = mixing.budget_plan(frame, "size", budgets=(0.5, 2.0), max_passes=4.0).collect()
    assert {(r.budget_tokens, r.source, r.documents, r.tokens) for r in plans} == {
        (budget, *row) for budget in (4650, 18600) for row in [("small", 4, 200), ("big", 10, 9000), (None, 1, 100)]
    }
    for budget in (4650, 18600):
        rows = [r for r in plans if r.budget_tokens == budget]
        assert abs(sum(r.weight for r in rows) - 1) < 1e-9 and abs(sum(r.planned_tokens for r in rows) - budget) <= 3
        assert max(r.passes for r in rows) <= 4.0 and max(r.passes for r in rows) > 3.9
    assert mixing.budget_plan(frame.limit(0), "size").count() == 0


def test_secrets_equal_searching_each_kind(spark):
    # made-up fragments around the borders of each kind
    parts = ["password", "API_KEY", "apikey", "Secret", "token", "'", '"', " ", "  ", ":", "=", "abcdefg", "h1+/_.", "é", "AKIA", "ABCDEFGH1234", "0a" * 15, "0f", "F", "\n"]
    chance = random.Random(11)
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(800))]
    patterns = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    expected = {
        i: sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in patterns.items() for m in re.finditer(pattern, t or "") if len(m[group]) >= least)
        for i, t in enumerate(texts)
    }
    found = secrets.secret_spans(spark.createDataFrame([(i, t, "a/b") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    got = {r.doc_id: sorted((s.start, s.end, s.kind) for s in r.spans if s.kind in secrets.BASE_KINDS) for r in found.collect()}
    assert got == expected and {kind for spans in got.values() for *_, kind in spans} == set(patterns)
