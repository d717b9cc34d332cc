"""The stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, keep_known_languages

LETTERS = {"aa": "abcde", "bb": "fghij"}


def text(lang: str, seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(6)) for _ in range(words))


def test_stages_keep_clean_documents_and_the_columns(spark):
    shared = text("aa", 999, 70)
    rows = [(i, text(lang, i, 120), lang, "s") for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, rows[3][1], "bb", "s"), (101, rows[4][1] + " more", "aa", None), (102, None, None, None), (103, "12 34", None, "s"),
             (104, f"{text('aa', 104, 90)} {shared}", "aa", "s"), (105, f"{shared} {text('aa', 105, 90)}", "aa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == {*range(40), 100, 101, 104, 105}
    assert kept[1] == kept[2] == {*range(40), 104, 105}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert shared in texts[104] and texts[105].strip() == text("aa", 105, 90) and texts[0] == rows[0][1]
    assert {r["doc_id"] for r in STAGES[-1][1](spark, docs, "").collect()} == kept[2]
    empty = docs.where("false")
    for _, stage in STAGES:
        assert stage(spark, empty, "").count() == 0


def test_documents_stay_if_none_has_a_language(spark):
    rows = [(0, "some words", None), (1, "été", None), (2, "12 34", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == {0, 1}
