"""Personal data and the words that reveal it, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flightdeck.llm.disclosure import base_spans, passes_luhn, private_spans, sanitised, span_digests

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@pytest.mark.parametrize("seed", range(20))
def test_patterns_equal_plain_searches(seed):
    rng = random.Random(seed)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "x@y.z", "1", "23", "255", "256", "4111 1111 1111 1111", "é", "\n",
              "+1 (555) 010-0199", "10.0.0.1", "0000", "@@", "%"]
    for _ in range(300):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        assert base_spans(text) == plain_spans(text), text


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_a_word_that_comes_with_one_entity_alone_reveals_it(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    texts = [prose(60) for _ in range(150)]
    texts += [f"{prose(30)} Quillfeather, {prose(3)} jo@example.org {prose(30)}" for _ in range(6)]
    texts += [f"{prose(20)} Quillfeather! {prose(20)}"]
    # Copies prove nothing: the words around this address stay.
    texts += [f"{prose(40)} +1 555 010 0199 onlyhere {prose(40)}"] * 30
    # Long texts, odd ones, and numbers without end.
    odd = [None, "", " \n", "9" * 200_000, "a" * 100_000 + "@", "x " * 100_000 + "4111-1111-1111-1111"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts + odd)] + [(None, "jo@example.org", "", 0), (0, texts[0], "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string, id int").repartition(4)
    got = private_spans(df).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts + odd):
        base = [(s.start, s.kind, s.end) for s in by_id[i].base]
        assert base == [(a, ("email", "ip", "card", "phone")[k], b) for a, k, b in plain_spans(text or "")] if i < len(texts) else True
        terms = [(text[s.start:s.end]) for s in by_id[i].spans if s.kind == "term"]
        assert [t.strip(",!") for t in terms] == (["Quillfeather"] if "Quillfeather" in (text or "") else []), i
    last = by_id[len(texts) + 5]
    assert [(s.start, s.kind, s.end) for s in last.base] == [(200_000, "card", 200_019)]
    assert by_id[None].base[0].kind == "email"
    digests = {r.doc_id: r for r in span_digests(private_spans(df)).collect()}
    for i in (0, 152, 170, len(texts), len(texts) + 5):
        r = digests[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.kind == k for s in by_id[i].base) for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{s.kind}:{s.start}:{s.end}" for s in by_id[i].base).encode()).hexdigest()
        assert r.spans == ",".join(f"{s.kind}:{s.start}:{s.end}" for s in by_id[i].spans)
    text = texts[156]
    assert "Quill" not in sanitised(text, [tuple(s) for s in by_id[156].spans])
    assert private_spans(df.limit(0)).count() == 0


def test_replacements():
    assert sanitised("call 1999 or a@b.c now", [(5, "term", 9), (13, "email", 18)]) == "call #### or <email> now"
