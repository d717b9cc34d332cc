"""Words and word shingles of texts, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space, with A to Z
lower-cased. A shingle is five successive words; a text with fewer words has
one shingle, all of them, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

SHINGLE_WORDS = 5
CHARS_AT_ONCE = 1_000_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes:
    """Hashes of words. None is remembered: a table of many words takes longer to look up than a word to hash."""

    @staticmethod
    def of(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all their bits; a one-to-one map."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` successive word hashes; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = mix(total + words[i:i + count] * _MULTIPLIERS[i % len(_MULTIPLIERS)] + np.uint64(i)) \
            if i >= len(_MULTIPLIERS) else total + (words[i:i + count] ^ (words[i:i + count] >> np.uint64(29))) * _MULTIPLIERS[i]
    return mix(total)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words))))


def in_chunks(texts: Iterable[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Successive texts (null as empty) in lists of about `chars` characters; no text is cut."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
