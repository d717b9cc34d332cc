"""Runs of repeated words against a search of all stretches, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from flightdeck.llm.periodic_runs import CommonLengths, find_runs, repeated_runs, run_digests


def brute_runs(words):
    """(start, length, period) by looking at every period and every maximal stretch that keeps it."""
    found = {}
    for p in range(1, len(words)):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_an_exhaustive_search(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randrange(1, 12)):
        words = [rng.randrange(1, 2 + rng.choice([1, 1, 3, 50])) for _ in range(rng.randrange(0, 60))]
        if rng.random() < 0.7:
            words += [rng.randrange(1, 4) for _ in range(rng.randrange(1, 15))] * rng.randrange(3, 9)
            words += words[-rng.randrange(1, 9):]
        texts.append(words)
    got = find_runs([np.array(t, dtype=np.int64) for t in texts])
    assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in brute_runs(t)]


def test_common_lengths_equal_a_plain_comparison():
    rng = random.Random(5)
    words = np.array([rng.randrange(2, 4) for _ in range(150)] + [2, 3] * 40 + [1])
    a = np.array([i for i in range(len(words)) for _ in range(20)])
    b = np.array([rng.randrange(len(words)) for _ in a])
    a, b = a[a != b], b[a != b]
    want = [next(n for n in range(len(words)) if words[i + n] != words[j + n]) for i, j in zip(a, b)]
    assert CommonLengths(words)(a, b).tolist() == want


def test_digests_and_collapsed_texts(spark):
    texts = ["a  b a b\ta b a b a", None, "", "one one", "x x x x x x", "no run at all here", "\u00a0 é é\né é é é \u2003 z",
             "A a A a A a A a " + "t u v " * 5, "long " * 50_000 + "end", "x x x x x x"]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in run_digests(repeated_runs(df)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 50_000, 1)] if i == 8 else brute_runs(words)
        r = got[i if i != 3 else None]
        assert r.n_runs == len(runs)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        dropped = {k for start, length, p in runs for k in range(start + p, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
    assert repeated_runs(df.limit(0)).count() == 0
