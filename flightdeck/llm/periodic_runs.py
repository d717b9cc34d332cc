"""Stretches of text that repeat themselves word for word at least four times.

How far two places of a text agree is answered by a difference cover: a few
places of every thirteen are samples, chosen so that any two places reach samples
of both within twelve equal steps. Only the suffixes at samples are sorted. Two
places are compared word by word up to their samples; from there on, the least
common length between neighbours in the sorted order answers, from a sparse
table. A run of period p, four periods long, covers a point of every grid of
step 2p with another period of it to the right. So points of these grids, of
which there are few, find all runs: each is extended to both sides as far as the
texts a period apart agree.

Texts are worked on in batches, laid end to end with a word between them that
occurs nowhere else, so that short texts cost no more than long ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import in_chunks

LEAST_WORDS = 6
LEAST_PERIODS = 4
COVER = np.array([0, 1, 3, 9])
MODULUS = 13

_WORD = re.compile(rb"[^ \t-\r]+")


def _steps_to_samples() -> np.ndarray:
    """For each two remainders, after how many equal steps both are in the cover."""
    ahead = np.isin((np.arange(MODULUS)[:, None] + np.arange(MODULUS)) % MODULUS, COVER)
    return (ahead[:, None] & ahead[None]).argmax(axis=2)


STEPS = _steps_to_samples()


class CommonLengths:
    """How many words two places of a sequence have in common from there on. Its last word must be its only one of that kind."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(MODULUS, words.dtype)])
        places = np.flatnonzero(np.isin(np.arange(len(words)) % MODULUS, COVER))
        index = np.full(len(words) + MODULUS, -1)
        index[places] = np.arange(len(places))
        levels = self._names(places, index)
        self.rank = np.zeros(len(words), dtype=np.int64)
        self.rank[places] = levels[-1][:-1] - 1
        order = places[np.argsort(levels[-1][:-1])]
        self.table = [self._common(order[:-1], order[1:], index, levels)]
        while 2 ** len(self.table) <= len(self.table[0]):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _names(self, places: np.ndarray, index: np.ndarray) -> list[np.ndarray]:
        """Order-keeping names of the 13, 26, 52, ... words from each sample on, until all differ; the last name is that of no words."""
        windows = self.words[places[:, None] + np.arange(MODULUS)].astype(np.int64)
        # Several words are sorted as one number, as many as fit.
        bits = int(self.words.max()).bit_length()
        packed = []
        for i in range(0, MODULUS, 63 // bits):
            packed.append(np.zeros(len(places), dtype=np.int64))
            for word in windows.T[i:i + 63 // bits]:
                packed[-1] = packed[-1] << bits | word
        order = np.lexsort(packed[::-1])
        new = np.zeros(len(places), dtype=bool)
        for key in packed:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        names = np.empty(len(places) + 1, dtype=np.int64)
        names[order], names[-1] = np.cumsum(new) + 1, 0
        levels, width = [names], MODULUS
        while levels[-1].max() < len(places):
            names, ahead = levels[-1], places + width
            following = index[np.minimum(ahead, len(index) - 1)]
            pairs = names[:-1] * (len(places) + 2) + names[following]
            levels.append(np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0))
            width *= 2
        return levels

    def _common(self, a: np.ndarray, b: np.ndarray, index: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words from each two samples on."""
        length = np.zeros(len(a), dtype=np.int64)
        for i in reversed(range(len(levels))):
            names = levels[i]
            here, there = (names[index[np.minimum(at + length, len(index) - 1)]] for at in (a, b))
            length += (MODULUS << i) * ((here == there) & (here > 0))
        return length + self._compared(a + length, b + length, np.full(len(a), MODULUS))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from each two places on, at most so many, word by word."""
        length = np.zeros(len(a), dtype=np.int64)
        open_ = np.flatnonzero(most > 0)
        for step in range(MODULUS):
            open_ = open_[self.words[a[open_] + step] == self.words[b[open_] + step]]
            length[open_] += 1
            open_ = open_[most[open_] > step + 1]
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each two different places on."""
        steps = STEPS[a % MODULUS, b % MODULUS]
        length = self._compared(a, b, steps)
        far = np.flatnonzero(length == steps)
        low, high = (self.rank[at[far] + steps[far]] for at in (a, b))
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp(high - low)[1] - 1
        for i in np.unique(level):
            of = np.flatnonzero(level == i)
            length[far[of]] += np.minimum(self.table[i][low[of]], self.table[i][high[of] - 2 ** int(i)])
        return length


def _candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods at which the words a period apart agree, at the point and at two places after it."""
    at, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for p in range(1, longest // LEAST_PERIODS + 1):
        # So many words in a row agree with those a period later.
        agreeing = max(LEAST_WORDS, LEAST_PERIODS * p) - p
        step = 2 * p
        last = agreeing - step
        grid = np.flatnonzero(words[:-p:step] == words[p::step]) * step
        for offset in (last, last // 2):
            grid = grid[grid < len(words) - p - offset]
            if not len(grid):
                break
            grid = grid[words[grid + offset] == words[grid + offset + p]]
        if len(grid):
            at.append(grid)
            periods.append(np.full(len(grid), p))
    return np.concatenate(at), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """All runs of texts of word numbers from 1 on: rows of text, start, length and smallest period, in this order."""
    sizes = np.array([len(t) for t in texts])
    none = np.empty((0, 4), dtype=np.int64)
    if not len(sizes) or sizes.max() < LEAST_WORDS:
        return none
    words = np.concatenate([np.append(t, 0) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    words[starts[1:] - 1] = -np.arange(1, len(texts) + 1)
    at, periods = _candidates(words, int(sizes.max()))
    if not len(at):
        return none
    # Only texts with a candidate are looked at further.
    text = np.searchsorted(starts, at, side="right") - 1
    held = np.unique(text)
    lengths = sizes[held] + 1
    moved = np.concatenate([[0], np.cumsum(lengths)])
    parts = np.concatenate([words[starts[t]:starts[t + 1]] for t in held])
    parts[moved[1:] - 1] = 0
    parts += len(held)
    parts[moved[1:] - 1] = np.arange(1, len(held) + 1)
    at += (moved[:-1] - starts[held])[np.searchsorted(held, text)]
    inside = at + periods < len(parts)
    at, periods = at[inside], periods[inside]
    after = CommonLengths(parts)(at, at + periods)
    # Backwards the same holds for the reversed words; a first word of its own ends them.
    mirrored = np.concatenate([parts[::-1], [0]])
    size = len(parts)
    before = CommonLengths(mirrored)(size - at, size - at - periods)
    start, stop = at - before, at + periods + after
    runs = np.stack([start, stop, periods])[:, stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)]
    # The same stretch has been found with multiples of its period, too.
    runs = runs[:, np.lexsort(runs[[2, 1, 0]])]
    first = np.ones(runs.shape[1], dtype=bool)
    first[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    start, stop, periods = runs[:, first]
    text = np.searchsorted(moved, start, side="right") - 1
    found = np.stack([held[text], start - moved[text], stop - start, periods], axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run (start, length, period) repeats."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def repeated_runs(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, all runs and the collapsed text of every row.

    A run is a stretch of words with a smallest period, at least six words and
    four periods long, that no neighbouring word extends. `runs` lists start
    (from 0), length and period, by start and then period. `collapsed` keeps the
    first period of each run, with one space between words. A null, empty or
    short text has no runs; its words stay. Repeated rows and rows without an
    id are worked on like all others, and so are very long texts, whole. Other
    columns are left out.
    """
    kind = df.schema[id_column].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(v.as_py() for v in batch.column(1)):
                words = [_WORD.findall(t.encode("utf-8", "surrogatepass")) for t in texts]
                numbers: dict[bytes, int] = defaultdict(count(1).__next__)
                found = find_runs([np.fromiter(map(numbers.__getitem__, ws), np.int64, len(ws)) for ws in words])
                edges = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
                for i in np.unique(found[:, 0]).tolist():
                    words[i] = collapse(words[i], found[edges[i]:edges[i + 1], 1:])
                runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(run_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), runs, pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())],
                    names=["id", "runs", "collapsed"])
                at += len(texts)

    return df.select(F.col(id_column).alias("id"), df[text_column].alias("text")) \
        .mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string") \
        .withColumnRenamed("id", id_column)


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts, the longest run and digests of the rows of `repeated_runs`.

    Of runs of equal length the first counts, and of those the one of least
    period. A row without runs has none of its columns.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("_longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(F.col("_longest.length") * 1000 / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
