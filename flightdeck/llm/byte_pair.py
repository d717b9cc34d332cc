"""Byte-pair encoding by guess and check, and decoding.

A text is split into words by the tokenizer's pattern. Each word is first cut
greedily into the longest vocabulary tokens. A cut is the true encoding
exactly if every two adjacent tokens stay apart when merged on their own, so
all adjacent pairs of a batch are checked together, each distinct pair once.
Only words with a failing pair go through the exact merges. Words are encoded
once and remembered, within a fixed number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.words import in_chunks
from flightdeck.sources.tables import read_table

CACHED_WORDS = 1_000_000
SHORT_WORD = 48
NO_MERGE = 1 << 62

# White space as the tokenizer's pattern knows it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = frozenset(c for c in map(chr, range(0x3001)) if regex.match(f"[{_SPACE}]", c))
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Token ids of texts and back, for a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_symbols()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * self.size
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(symbols[c] for c in token)
        self.ids = {b: i for i, b in enumerate(self.token_bytes) if b}
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        # The longest token that begins with the given three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        # For a pair of adjacent tokens, the merge's rank and, in the last digits, the merged token.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] * self.size + ids[right]] = (rank + 1) * self.size + ids[left + right]
        self.decimal = [str(i) for i in range(self.size)]
        self.words: dict[str, tuple[int, ...]] = {}
        self.spaced: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}
        self.splitter = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the adjacent pair of lowest rank is merged until none is left."""
        ids = [self.ids[word[i:i + 1]] for i in range(len(word))]
        if len(ids) <= SHORT_WORD:
            return self._merge_short(ids)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (found := self.merges.get(ids[i] * self.size + ids[j])):
                heapq.heappush(heap, (found, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            found, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = found % self.size, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [i for i in ids if i >= 0]

    def _merge_short(self, ids: list[int]) -> list[int]:
        """The same merges with a plain search for the lowest rank, faster for few bytes."""
        size, merges, none = self.size, self.merges.get, NO_MERGE
        found = [merges(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) < none:
            i = found.index(best)
            ids[i:i + 2] = [best % size]
            del found[i]
            if i < len(found):
                found[i] = merges(ids[i] * size + ids[i + 1], none)
            if i:
                found[i - 1] = merges(ids[i - 1] * size + ids[i], none)
        return ids

    def guess(self, word: bytes) -> list[int]:
        """The word cut into the longest tokens from left to right."""
        out, at = [], 0
        while at < len(word):
            for end in range(min(len(word), at + self.reach.get(word[at:at + 3], 2)), at, -1):
                if (token := self.ids.get(word[at:end])) is not None:
                    break
            out.append(token)
            at = end
        return out

    def _stays_apart(self, key: int) -> bool:
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= 4 * CACHED_WORDS:
                self.pairs.clear()
            left, right = divmod(key, self.size)
            known = self.pairs[key] = self.merge(
                self.token_bytes[left] + self.token_bytes[right]) == [left, right]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Encodes the words that are not remembered yet."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = list(words)
        if not new:
            return
        data = [w.encode() for w in new]
        guesses = [self.guess(w) for w in data]
        lengths = np.fromiter(map(len, guesses), dtype=np.int64, count=len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), dtype=np.int64, count=int(lengths.sum()))
        word_of = np.repeat(np.arange(len(guesses)), lengths)
        inside = word_of[1:] == word_of[:-1]
        keys, where = np.unique((tokens[:-1] * self.size + tokens[1:])[inside], return_inverse=True)
        apart = np.fromiter(map(self._stays_apart, keys.tolist()), dtype=bool, count=len(keys))
        failed = np.unique(word_of[1:][inside][~apart[where]])
        for i in failed.tolist():
            guesses[i] = self.merge(data[i])
        self.words.update(zip(new, map(tuple, guesses)))

    def _learn_spaced(self, runs: set[str]) -> None:
        """Encodes runs of text between two spaces, each with the space before it."""
        new = [r for r in runs if r not in self.spaced]
        if len(self.spaced) + len(new) > CACHED_WORDS:
            self.spaced.clear()
            new = list(runs)
        words = [_WORD.findall(" " + r) for r in new]
        self.learn(set(chain.from_iterable(words)))
        known = self.words.__getitem__
        self.spaced.update((r, tuple(chain.from_iterable(map(known, w)))) for r, w in zip(new, words))

    def _encode_plain(self, texts: list[str]) -> list[list[int]]:
        """Token ids of texts without special tokens.

        A space opens a new word unless white space stands before it, so a
        text can be cut at its spaces and each distinct run encoded once.
        Texts where that does not hold are split by the pattern as a whole.
        """
        runs = [t.split(" ") for t in texts]
        distinct = set(chain.from_iterable(r[1:-1] for r in runs))
        loose = {r for r in distinct if not r or r[-1] in _SPACES}
        whole = [len(r) < 3 or not r[0] or r[0][-1] in _SPACES
                 or bool(loose) and not loose.isdisjoint(r[1:-1]) for r in runs]
        self._learn_spaced(distinct - loose)
        ends = [[_WORD.findall(t)] if w else [_WORD.findall(r[0]), _WORD.findall(" " + r[-1])]
                for t, r, w in zip(texts, runs, whole)]
        self.learn(set(chain.from_iterable(chain.from_iterable(ends))))
        known, spaced = self.words.__getitem__, self.spaced.__getitem__
        out = []
        for run, end, is_whole in zip(runs, ends, whole):
            ids = list(chain.from_iterable(map(known, end[0])))
            if not is_whole:
                ids.extend(chain.from_iterable(map(spaced, run[1:-1])))
                ids.extend(chain.from_iterable(map(known, end[1])))
            out.append(ids)
        return out

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; a special token's string in a text gives that token."""
        parts = [self.splitter.split(t) if self.splitter else [t] for t in texts]
        encoded = iter(self._encode_plain([p for ps in parts for p in ps[::2]]))
        out = []
        for ps in parts:
            ids = next(encoded)
            for special in ps[1::2]:
                ids.append(self.special[special])
                ids.extend(next(encoded))
            out.append(ids)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return BytePairEncoder(path)


def encode_texts(df: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encodes and decodes every whole text, in one pass and without a shuffle.

    Returns the id column, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded text) and, if wanted, ids. One row
    per row of `df`, repeated ones too; a null text counts as empty, which has
    no tokens. `vocabulary` is a file that every executor can open.
    """
    kind = df.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            at = 0
            for texts in in_chunks(v.as_py() for v in batch.column(1)):
                counts, ids_sha, text_sha, kept = [], [], [], []
                for ids in coder.encode_batch(texts):
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(",".join(map(coder.decimal.__getitem__, ids)).encode()).hexdigest())
                    text_sha.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                    if with_ids:
                        kept.append(ids)
                columns = [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()),
                           pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
                names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)
                at += len(texts)

    schema = f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return df.select(F.col(id_column), F.col(text_column)).mapInArrow(
        run, schema + (", ids array<int>" if with_ids else ""))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(read_table(spark, sf_dir, "documents"), vocabulary, with_ids=False)
