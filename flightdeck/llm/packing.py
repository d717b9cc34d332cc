"""Packing documents into as few training sequences as possible.

Best-fit decreasing: the longest pieces go first, each into the open sequence
with the least room that still holds it. Which piece goes where depends on
lengths alone, so the plan is made from the number of pieces of each length,
at most one number per length up to the sequence length. A segment tree over
the possible amounts of room finds the tightest open sequence in logarithmic
time, and equal pieces are placed together. The plan names, for the n-th piece
of a length, its sequence and offset; Spark numbers the pieces of each length
in parallel and looks their places up.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from flightdeck.session import work_path
from flightdeck.sources.tables import read_table

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 600_000
END_OF_DOCUMENT = 0
NUMBERING_BLOCKS = 1024


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: its own if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


BYTE_LETTERS = _byte_letters()
# Punctuation that is a token of its own beside letters, and never part of a special token.
_EDGES = b'.,!?;:*#$%&()"-'


class WordIds(dict):
    """Token ids of each word as little-endian 32-bit integers, for the words seen of late.

    The tokenizer drops white space and never joins words across it, so a
    text's ids are those of its words in a row. A vocabulary that lower-cases
    words and parts letters from punctuation also has the ids of a word's parts
    in a row, so punctuation is set apart, and letters in their normal form go
    straight to the merges.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(self.tokenizer.to_str())
        kinds = [[part["type"] for part in (steps[name] or {}).get(parts, [])]
                 for name, parts in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.parts_letters = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self._of_parts(word) if self.parts_letters else None
        if value is None:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            value = np.array(ids, dtype="<u4").tobytes()
        self[word] = value
        return value

    def _of_parts(self, word: bytes) -> bytes | None:
        """The ids of letters with or without punctuation around them; None for any other word."""
        key = word.lower() if word.isascii() else word
        core = key.strip(_EDGES)
        text = core.decode("utf-8", "replace")
        if not text.isalpha():
            return None
        if core != word:
            at = key.index(core)
            before, after = key[:at], key[at + len(core):]
            return (self[before] if before else b"") + self[core] + (self[after] if after else b"")
        if text != text.lower() or not unicodedata.is_normalized("NFC", text):
            return None
        letters = text if word.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
        return np.array([token.id for token in self.merges.tokenize(letters)], dtype="<u4").tobytes()

    def document(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").split()
        return b"".join(map(self.__getitem__, words)) + END_OF_DOCUMENT.to_bytes(4, "little")


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """The word table of a vocabulary file, kept in each Python process."""
    return WordIds(vocabulary)


def token_pieces(df: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids, closed by id 0 and cut only where they exceed one sequence.

    Returns the id column, piece, start, length and ids_crc32. A null or empty
    text is the closing id alone.
    """
    kind = df.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = word_ids(vocabulary), 4 * sequence_tokens
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = words.document(text.as_py())
                rows.extend((row, piece, at // 4, min(width, len(ids) - at) // 4, zlib.crc32(ids[at:at + width]))
                            for piece, at in enumerate(range(0, len(ids), width)))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (2, 3, 4))],
                names=[id_column, "piece", "start", "length", "ids_crc32"])

    return df.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long")


class RoomTree:
    """Segment tree over amounts of room; finds the least amount in use that is large enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = np.zeros(2 * self.leaves, dtype=bool)

    def mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room in use that is at least `length`."""
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing for `counts[length]` pieces of each length.

    Returns rows (length, first, pieces, per_sequence, sequence, offset): the
    pieces numbered `first` to `first + pieces - 1` of that length fill the
    sequences from `sequence` on, `per_sequence` each, from `offset` on.
    """
    tree = RoomTree(capacity)
    open_ranges: dict[int, list[tuple[int, int]]] = {}
    plan: list[tuple[int, int, int, int, int, int]] = []
    opened = 0

    def keep(room: int, sequence: int, number: int) -> None:
        if room and number:
            if not open_ranges.get(room):
                open_ranges[room] = []
                tree.mark(room, True)
            open_ranges[room].append((sequence, number))

    for length in sorted(counts, reverse=True):
        left, done = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                sequence, number = opened, -(-left // (capacity // length))
                opened += number
            else:
                sequence, number = open_ranges[room].pop()
                if not open_ranges[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(number, left // each)
            if full:
                plan.append((length, done, full * each, each, sequence, capacity - room))
                keep(room - each * length, sequence, full)
                left, done = left - full * each, done + full * each
            if full < number and left:
                plan.append((length, done, left, left, sequence + full, capacity - room))
                keep(room - left * length, sequence + full, 1)
                done, left, full = done + left, 0, full + 1
            keep(room, sequence + full, number - full)
    return np.array(plan, dtype=np.int64).reshape(-1, 6)


def number_within_length(pieces: DataFrame, id_column: str) -> DataFrame:
    """Adds `number`, counting the pieces of each length from 0.

    A length may hold most pieces, so they are numbered within blocks of ids,
    each shifted by the pieces in the blocks before it.
    """
    block = F.pmod(F.xxhash64(id_column, "piece"), F.lit(NUMBERING_BLOCKS))
    blocks = pieces.withColumn("_block", block)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")) \
        .select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    order = Window.partitionBy("length", "_block").orderBy(id_column, "piece", "ids_crc32")
    return blocks.withColumn("_row", F.row_number().over(order)).join(shifts, ["length", "_block"]) \
        .withColumn("number", F.col("_shift") + F.col("_row") - 1).drop("_block", "_row", "_shift")


def place_pieces(pieces: DataFrame, plan: np.ndarray, id_column: str) -> DataFrame:
    """Adds sequence_id and offset of each numbered piece."""
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = plan[:, 0] * (1 << 50) + plan[:, 1]
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy(zero_copy_only=False)
            number = batch.column(names.index("number")).to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(starts, length * (1 << 50) + number, side="right") - 1]
            nth = number - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(c for c, n in zip(batch.columns, names) if n != "number"),
                 pa.array(row[:, 4] + nth // row[:, 3]), pa.array(row[:, 5] + nth % row[:, 3] * length)],
                names=[*(n for n in names if n != "number"), "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "number")
    return pieces.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(df: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's pieces with their place: see `token_pieces` for the first columns.

    sequence_id numbers the sequences from 0, and the pieces of a sequence
    follow one another without gaps from offset 0. Repeated rows and null ids
    are packed like all others; an empty table gives no rows. The texts are
    read once: the pieces' lengths are written to the shared work folder.
    """
    spark = df.sparkSession
    path = work_path(spark, "pieces")
    token_pieces(df, vocabulary, sequence_tokens, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, sequence_tokens)
    return place_pieces(number_within_length(pieces, id_column), plan, id_column) \
        .select(id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary)
