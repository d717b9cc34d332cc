"""Clashing column names, large numbers and characters that only look like letters; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_one_of_similar
from flightdeck.llm.language_id import identify_language, letter_runs, train_language_models
from flightdeck.llm.sharding import assign_shards
from flightdeck.llm.top_k import top_products


def test_numbers_are_no_letters(spark):
    assert letter_runs("x½² ①Ⅷ été 𐄇𝔘 3a_b") == ["x", "été", "𝔘", "a", "b"]
    rows = [(i, "some words of this language", "en") for i in range(8)] + [(8, "½ ² ①", None), (9, None, None), (10, "Ⅷ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(df, train_language_models(df)).collect()}
    assert found[8] == found[9] == found[10] == ("und", 0.0) and found[0][0] == "en"


def test_shards_depend_on_the_key_alone(spark):
    df = spark.range(50).select(F.col("id"), F.lit("same").alias("_key"), F.lit(1).alias("shard"), F.col("id").alias("slot"))
    plain = {r.id: r.shard for r in assign_shards(spark.range(50), "id").collect()}
    assert len(set(plain.values())) > 10
    assert {r.id: (r.shard, r["_key"]) for r in assign_shards(df, "id").collect()} == {i: (s, "same") for i, s in plain.items()}
    assert sorted(r.shard for r in assign_shards(df, "slot").collect()) == sorted(plain.values())
    assert assign_shards(df.limit(0), "id").count() == 0


def test_products_too_large_to_be_exact_are_refused(spark):
    df = spark.createDataFrame([(0, [2.0 ** 24] * 4), (1, [2.0 ** 24] * 4)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        top_products(df, F.col("id") == 0)


def test_different_texts_with_one_id_both_stay(spark):
    words = [" ".join(f"{a}{i}" for i in range(90)) for a in "abc"]
    rows = [(1, words[0], 5), (1, words[1], 5), (2, words[2], 5), (2, words[2], 5), (3, words[0], 5), (None, words[0], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = keep_one_of_similar(spark, docs, "").cache()
    want = sorted([(1, words[0]), (1, words[1]), (2, words[2]), (None, words[0])], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want
    assert sorted(((r.doc_id, r.text) for r in cut_repeated_passages(spark, kept, "").collect()), key=str) == want
