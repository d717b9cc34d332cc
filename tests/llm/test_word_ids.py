"""Token ids of words put together from their parts, against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from flightdeck.llm.packing import WordIds, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rng = random.Random(2)
    pieces = ["the", "The", "ÉTÉ", "été", "e\u0301te\u0301", "ﬁn", "İs", "ΟΔΟΣ", "ß", "don't", "'s", "'", ".", ",", "((", "-", "<|endoftext|>",
              "<|", "|>", "x1", "²", "\u0338", "漢字", "ñandú", "...", "_", "!", "\u00a0", "𝔘", "ǅ", "\x1c", "Ōe"]
    words = WordIds(VOCABULARY)
    assert words.parts_letters
    for _ in range(3000):
        text = "".join(rng.choice(pieces) + rng.choice(["", "", " ", "\n"]) for _ in range(rng.randrange(12)))
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(words.document(text), dtype="<u4").tolist() == want, text


def test_best_fit_places_every_piece_in_the_tightest_open_sequence():
    rng = random.Random(4)
    for _ in range(60):
        capacity = rng.randrange(5, 40)
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(60))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(capacity - length)
        plan = plan_sequences({n: lengths.count(n) for n in set(lengths)}, capacity)
        used: dict[int, list[tuple[int, int]]] = {}
        for length, _, pieces, each, sequence, offset in plan.tolist():
            for i in range(pieces):
                used.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
        assert sum(map(len, used.values())) == len(lengths)
        assert len(used) == len(rooms)
        assert sorted(capacity - sum(n for _, n in held) for held in used.values()) == sorted(rooms)
        for held in used.values():
            at = 0
            for offset, length in sorted(held):
                assert offset == at
                at += length
