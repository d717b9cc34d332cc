"""Document fingerprints by one-permutation MinHash, in DataFrame expressions alone.

A text's five-word shingles are hashed once. The hash's first bits name one of
256 bins and each bin keeps its least hash. An empty bin borrows from another
bin, chosen at random for each empty bin alike in all texts, so fingerprints
of any two texts can be compared. Of every bin only the last four bits are
stored, one hexadecimal digit; the share of equal digits is corrected for
digits that agree by chance.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightdeck.llm.words import SHINGLE_WORDS
from flightdeck.sources.tables import read_table

BIN_BITS = 8
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
BORROW_TRIES = 12
ROWS_PER_RANGE = 1_000
MOST_RANGES = 10_000
RANGES_PER_GROUP = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingle_hashes(text: Column) -> Column:
    """Hashes of the text's five-word shingles; all words in one if there are fewer; none without words."""
    words = F.transform(F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
            at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))) \
            .when(F.size(w) > 0, F.array(F.xxhash64(w))) \
            .otherwise(F.array().cast("array<bigint>"))

    return _let(words, shingles)


def _is_filler(least: Column) -> Column:
    return least.bitwiseAND(F.lit((1 << (64 - BIN_BITS)) - 1)) == F.lit((1 << (64 - BIN_BITS)) - 1)


def _borrowed(bins: Column, i: Column) -> Column:
    """The least hash that an empty bin takes over.

    A few random bins are tried in turn. If all are empty, few bins are full,
    and the full bin that comes first in a random order of its own is taken.
    """
    tries = [_let(F.get(bins, F.xxhash64(i + F.lit(t * BINS)).bitwiseAND(F.lit(BINS - 1)).cast("int")),
                  lambda b: F.when(~_is_filler(b), b)) for t in range(BORROW_TRIES)]
    full = F.filter(bins, lambda b: ~_is_filler(b))
    ordered = F.transform(full, lambda b: F.struct(
        F.xxhash64(i, F.shiftright(b, 64 - BIN_BITS)).alias("order"), b.alias("least")))
    return F.coalesce(*tries, F.array_min(ordered)["least"])


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, one per bin; an empty string for a text without words."""
    # One greatest value for every bin, so that each bin has a first hash.
    fillers = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(
        b.cast("bigint"), 64 - BIN_BITS).bitwiseOR(F.lit((1 << (64 - BIN_BITS)) - 1)))

    def first_of_bins(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (
            F.shiftright(h, 64 - BIN_BITS) != F.shiftright(F.get(hashes, i - 1), 64 - BIN_BITS)))

    def digits(bins: Column) -> Column:
        least = F.transform(bins, lambda b, i: F.when(_is_filler(b), _borrowed(bins, i)).otherwise(b))
        # Hashed anew with the bin's number, so that bins that share a hash do not share chance matches.
        return F.array_join(F.transform(least, lambda b, i: F.hex(
            F.xxhash64(b, i).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))), "")

    def packed(hashes: Column) -> Column:
        ordered = F.sort_array(F.concat(hashes, fillers))
        return F.when(F.size(hashes) > 0, _let(_let(ordered, first_of_bins), digits)).otherwise(F.lit(""))

    return F.lower(_let(_shingle_hashes(text), packed))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1: 1 for equal fingerprints, 0 if one text has no words."""
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    chance = 1.0 / (1 << DIGIT_BITS)
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)) \
        .otherwise(F.greatest(F.lit(0.0), (equal / F.lit(BINS) - chance) / (1 - chance)))


def with_next_row(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds `next_<column>` of the row that follows in descending order of `key`; the first follows the last.

    The keys are cut into ranges of similar size, and rows meet only those of
    their range. A range's greatest row is also sent to the range above, whose
    last row it follows, and the greatest of all to the lowest range. Null keys
    come last; rows of equal keys follow in the order of `columns`.
    """
    n = df.count()
    ranges = max(1, min(MOST_RANGES, n // ROWS_PER_RANGE))
    cuts = df.agg(F.percentile_approx(key, [(i + 1) / ranges for i in range(ranges - 1)] or [1.0], 10 * ranges),
                  F.max(key)).first()
    greatest = cuts[1]
    bounds = sorted({b for b in cuts[0] or [] if b != greatest})
    groups = [bounds[i:i + RANGES_PER_GROUP] for i in range(0, len(bounds), RANGES_PER_GROUP)]
    kind = df.schema[key].dataType.simpleString()
    inner = F.from_json(F.lit(json.dumps([*groups, []])), f"array<array<{kind}>>")
    outer = F.from_json(F.lit(json.dumps([g[-1] for g in groups])), f"array<{kind}>")
    below = F.size(F.filter(outer, lambda b: b < F.col(key)))
    home = F.when(F.col(key).isNull(), F.lit(0)).otherwise(_let(below, lambda g: F.least(
        F.lit(len(bounds)), g * RANGES_PER_GROUP + F.size(F.filter(F.get(inner, g), lambda b: b < F.col(key))))))
    ends_range = F.array_contains(F.get(inner, F.least(below, F.lit(len(groups)))), F.col(key))
    sent = _let(home, lambda h: F.when(F.col(key) == F.lit(greatest), F.array(h, F.lit(-1)))
                .when(ends_range, F.array(h, h + 1)).otherwise(F.array(h)))
    placed = df.select("*", F.posexplode(sent).alias("_guest", "_range")) \
        .withColumn("_range", F.when(F.col("_range") < 0, F.lit(0)).otherwise(F.col("_range")))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).desc_nulls_last(), *columns)
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]) \
        .where(F.col("_guest") == 0).drop("_guest", "_range")


def fingerprint_edits(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, in which the next text's start replaces the last half.

    The next text is that of the next lower id, after the lowest the highest.
    A null text counts as empty. Repeated rows each give a row.
    """
    texts = df.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")) \
        .withColumn("fingerprint", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    return with_next_row(texts, id_column, ["text", "fingerprint"]) \
        .select(id_column, F.length("text").cast("bigint").alias("n_chars"), "fingerprint",
                F.coalesce("next_fingerprint", F.lit("")).alias("next_fingerprint"), edited.alias("edited_text")) \
        .withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its likeness to an edited copy and to the next document."""
    found = fingerprint_edits(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
