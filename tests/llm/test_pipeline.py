"""The whole corpus pipeline over small tables with odd rows.  All texts are made up."""

import random

import pytest

import corpus_pipeline
from ledgerlens.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, letters, words=80):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(words))


def folder(spark, path, rows):
    spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", sentence("exam", "abcdef", 30)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_stages_in_order(spark, tmp_path):
    clean = [(i, sentence(i, "abcdefgh" if i % 2 else "rstuvwxyz"), "low" if i % 2 else "high", f"team{i % 3}/repo") for i in range(1, 121)]
    copy, exam, other = clean[0][1], sentence("exam", "abcdef", 30), sentence("other", "жзийклмн")
    odd = [(500, copy, "low", "team9/repo"), (501, "before " + exam + " after", "low", None), (502, other, None, "team1/repo"), (503, None, None, None), (504, "", "low", None)]
    secret = "password = 'Zx81kQpL09aT'"
    live = [(None, sentence("null id", "abcdefgh"), "low", None), (7, sentence("same id", "abcdefgh") + " " + secret, "low", "team1/repo")]
    drawn = corpus_pipeline.run(spark, folder(spark, tmp_path, clean + odd + live)).collect()
    texts = {r.text for r in drawn}
    assert not any(exam in t for t in texts) and other not in texts and "" not in texts
    assert not any("Zx81kQpL09aT" in t for t in texts) and any("[credential]" in t for t in texts)
    assert len({r.doc_id for r in drawn if r.text == copy}) == 1
    # sources above their weight are not read whole
    assert len({t for _, t, *_ in clean} - texts) <= 20


@pytest.mark.parametrize("rows", [[], [(1, "no language is known here", None, "a"), (None, None, None, None)]])
def test_pipeline_without_labelled_texts_keeps_nothing(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, rows)).count() == 0


def test_language_model_without_texts_rejects_all(spark):
    frame = spark.createDataFrame([(1, "some text", None), (2, "", "en")], "doc_id long, text string, lang string")
    found = language.identify(frame, language.fit_languages(frame)).collect()
    assert [(r.language_found, r.language_score, r.language_rejected) for r in found] == [("und", 0.0, True)] * 2
