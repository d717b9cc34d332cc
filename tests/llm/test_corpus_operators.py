"""Corpus operators against brute force, round trips and held-out texts, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm.byte_pair import encode_texts
from flightdeck.llm.fingerprints import fingerprint_edits, likeness
from flightdeck.llm.jaccard_join import similar_documents
from flightdeck.llm.language_id import identify_language, sample_per_language, train_language_models
from flightdeck.llm.packing import pack_documents
from flightdeck.llm.sharding import assign_shards, slot_owners
from flightdeck.llm.top_k import top_products
from flightdeck.llm.web_archive import read_archive, write_archive
from flightdeck.session import work_path

WORD = re.compile(r"[^ \t-\r]+")
ODD_TEXTS = [None, "", "   \n\t ", "one", "Two words", "é" * 3000, "a b c d e", "<|endoftext|> x  y\r\n", "𝔘     z"]


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}{'.' if rng.random() < 0.1 else ''}" for _ in range(words))


def table(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)


def lowered(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_fingerprints_estimate_the_common_shingles(spark):
    base = prose(1, 2000)
    texts = [*ODD_TEXTS, base, base, base[:len(base) * 9 // 10] + prose(2, 200)]
    rows = {r["doc_id"]: r for r in fingerprint_edits(table(spark, texts)).withColumn(
        "near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        assert rows[i]["edited_text"] == text[:len(text) - half] + following[:half]
        assert rows[i]["n_chars"] == len(text)
    n = len(ODD_TEXTS)
    assert rows[n]["fingerprint"] == rows[n + 1]["fingerprint"] and rows[n + 1]["near_next"] == 1

    def shingles(text):
        words = lowered(text)
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    a, b = shingles(texts[n + 1]), shingles(texts[n + 2])
    assert rows[n + 2]["near_next"] == pytest.approx(len(a & b) / len(a | b), abs=0.12)


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}

    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate([*letters] * 30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = train_language_models(df.where("doc_id < 60"))
    got = {r["doc_id"]: r for r in identify_language(df, models).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["accepted"] for i, _, lang in rows)
    odd = identify_language(table(spark, [None, "", "123 !?", "zzzz vvvv xxxx wwww qqqq"]), models).collect()
    assert sorted(r["lang_pred"] for r in odd if r["doc_id"] < 3) == ["und"] * 3
    assert not any(r["accepted"] for r in odd)
    assert train_language_models(df.where("false")) is None


def test_copies_of_a_text_count_once_in_the_language_sample(spark):
    rows = [(f"text {i}", "aa") for i in range(60) for _ in range(1 + 50 * (i % 2))]
    sample = sample_per_language(spark.createDataFrame(rows, "text string, lang string"), 40, "text", "lang").collect()
    assert len({r["text"] for r in sample}) == len(sample) == 40


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    texts = [*ODD_TEXTS, prose(3, 300), "I'll  can't \n\n naïve 123,456 " * 5, "  lead", "trail  "]
    for row in encode_texts(table(spark, texts), path).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded_sha256"] == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 12)) * rng.choice([0.1, 1, 5], size=(300, 1))
    vectors[50:60] = vectors[40]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [float("nan")] * 12), (1040, [None, *[1.0] * 11])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    whole = np.floor(vectors * 64).astype(np.int64)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_products(df, F.col("id") % 20 == 0).collect())) == expected
    assert top_products(df.where("false"), F.col("id") % 20 == 0).count() == 0


def test_archived_pages_come_back_whole(spark):
    pages = [None, "", "short", "short", "é" * 100_000, "é" * 100_000, "\r\n\r\nWARC/1.1\r\n", prose(4, 9000)]
    df = spark.createDataFrame([(i, f"http://site/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    path = work_path(spark, "test-archive")
    write_archive(df.repartition(3), path, segment_bytes=10_000)
    rows = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    assert len(rows) == len(pages)
    for i, page in enumerate(pages):
        data = (page or "").encode()
        last = max(j for j, p in enumerate(pages) if (p or "") == (page or ""))
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i]["payload_length"] == len(data)
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
        assert rows[i]["payload"] is None if i != last else bytes(rows[i]["payload"]) == data


def test_shards_are_even_and_stay_when_one_is_added(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = slot_owners(names), slot_owners([*names, "s10"])
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.2 * len(before)
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "z")], "doc_id long, slot string")
    rows = assign_shards(df, "doc_id", names).collect()
    assert len(rows) == 4 and len({r["shard"] for r in rows if r["doc_id"] == 1}) == 1


def test_packing_places_every_piece_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    texts = [*ODD_TEXTS, *(prose(i, 20 + 37 * i) for i in range(40))]
    rows = pack_documents(table(spark, texts), path, sequence_tokens=512).collect()
    pieces: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == pieces.get(r["sequence_id"], 0)
        pieces[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(pieces.values()) <= 512
    assert len(pieces) <= math.ceil(sum(pieces.values()) / 512) + 1
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert own == [(n, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
                       for n, at in enumerate(range(0, len(ids), 512))]


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    texts: list = [*ODD_TEXTS, "", "one", "a b c d e"]
    for seed in range(12):
        base = prose(seed, rng.choice([6, 12, 40, 150, 700])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = lowered(t)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}
    assert similar_documents(table(spark, [])).count() == 0
