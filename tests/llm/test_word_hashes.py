"""Hashes of words, which are not kept."""

from __future__ import annotations

from flightdeck.llm.words import WordHashes


def test_equal_words_have_equal_hashes_and_none_is_kept():
    hashes = WordHashes()
    first, empty, again = hashes.of([b"word", b"", b"word"]).tolist()
    assert first == again != empty
    assert len(hashes.of([])) == 0
    assert not isinstance(hashes, dict) and not vars(hashes)
