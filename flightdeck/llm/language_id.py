"""Language identification with character models per language.

Each language has an interpolated Kneser-Ney model over the characters of its
words. The n-grams of all languages share one sorted array of hashes per
order, so one binary search finds a character's probability in every language.
A text's language is the one that needs the fewest nats per character. The
sharpness of the score and the limit above which a text is rejected as none of
the known languages are set on labelled texts that the models did not see.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightdeck.llm.words import in_chunks, mix
from flightdeck.sources.tables import read_table

ORDER = 4
# At most so many labelled texts of each language are learnt from; the texts
# are chosen by a hash and read whole.
TEXTS_PER_LANGUAGE = 400
DISCOUNT = 0.75
UNKNOWN_CHARACTER = 1e-6
UNDETERMINED = "und"
CACHED_WORDS = 150_000
# A text is rejected if its entropy exceeds its language's mean by so many
# deviations, and by at least this share of the mean.
REJECT_DEVIATIONS = 8.0
REJECT_SHARE = 0.6

_LETTERS = re.compile(r"[^\W\d_]+")
# Characters such as the half sign or a circled one, which word patterns take for letters. Few texts have one beyond U+FFFF.
_OTHER_NUMBERS = [c for c in map(chr, range(0x80, 0x110000)) if c.isalnum() and not c.isalpha() and not c.isdecimal()]
_NUMBERS = re.compile(f"[{''.join(c for c in _OTHER_NUMBERS if c < chr(0x10000))}]")
_ALL_NUMBERS = re.compile(f"[{''.join(_OTHER_NUMBERS)}]")
_RARE = re.compile("[\U00010000-\U0010ffff]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """The runs of letters of a text."""
    if not text.isascii():
        numbers = _ALL_NUMBERS if _RARE.search(text) else _NUMBERS
        if numbers.search(text):
            text = numbers.sub(" ", text)
    return _LETTERS.findall(text)


def _gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the `order` characters that end at each position, for rows of codes."""
    total = np.full(codes.shape[0] - order + 1, order, dtype=np.uint64)
    for i in range(order):
        total = mix(total * _STEP + codes[i:i + len(total)])
    return total


def _spread(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words in a row, each word between two marks; each one's word; where a word begins."""
    text = "\x01" + "\x01\x01".join(words) + "\x01"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    return codes, np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass
class LanguageModels:
    """Character models of all languages, and the limits that calibration sets."""

    languages: list[str]
    # For each order: sorted n-gram hashes with log probabilities per language,
    # and sorted context hashes with the log weight left for shorter contexts.
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word in each language, and its number of characters and end mark."""
        codes, word, begin = _spread(words)
        at = np.arange(len(codes))
        real = at > begin
        total = np.zeros((len(codes), len(self.languages)))
        open_ = np.flatnonzero(real)
        for order in range(min(ORDER, len(codes)), 0, -1):
            hashes = _gram_hashes(codes, order)
            fits = open_[open_ - begin[open_] >= order - 1]
            short = open_[open_ - begin[open_] < order - 1]
            keys, values = self.grams[order - 1]
            slot, found = _find(keys, hashes[fits - order + 1])
            total[fits[found]] += values[slot[found]]
            missed = fits[~found]
            if order > 1:
                keys, values = self.contexts[order - 1]
                slot, known = _find(keys, _gram_hashes(codes, order - 1)[missed - order + 1])
                total[missed[known]] += values[slot[known]]
            else:
                total[missed] += np.log(UNKNOWN_CHARACTER)
            open_ = np.concatenate([short, missed]) if order > 1 else missed[:0]
        scores = np.add.reduceat(total, np.unique(begin), axis=0)
        return scores, np.bincount(word[real], minlength=len(words)).astype(np.float64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slot = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return slot, keys[slot] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def _count_grams(rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: n-gram hashes, those of their contexts and of their ends, and counts.

    As Kneser-Ney asks, an n-gram of the highest order, or one that begins a
    word, counts by its uses; any other by how many characters precede it.
    """
    codes, word, begin = _spread(rows["word"].tolist())
    uses = rows["n"].to_numpy(dtype=np.float64)[word]
    depth = np.arange(len(codes)) - begin
    out = []
    for order in range(1, ORDER + 1):
        end = np.flatnonzero((depth > 0) & (depth >= order - 1))
        hashes = _gram_hashes(codes, order)[end - order + 1]
        keys, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(where, weights=uses[end], minlength=len(keys))
        if order < ORDER:
            inner = np.flatnonzero(depth[end] >= order)
            longer = _gram_hashes(codes, order + 1)[end[inner] - order]
            distinct = inner[np.unique(longer, return_index=True)[1]]
            preceding = np.bincount(where[distinct], minlength=len(keys))
            counts = np.where(preceding > 0, preceding, counts)
        if order > 1:
            context = _gram_hashes(codes, order - 1)[end[first] - order + 1]
            rest = _gram_hashes(codes, order - 1)[end[first] - order + 2]
        else:
            context = rest = np.zeros(len(keys), dtype=np.uint64)
        out.append((keys, context, rest, counts))
    return out


def fit_models(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Models from the columns lang, word and n, the number of the word's uses in the sample."""
    models = LanguageModels(languages)
    tables = [_count_grams(counts[counts["lang"] == lang]) for lang in languages]
    for order in range(1, ORDER + 1):
        parts = [t[order - 1] for t in tables]
        keys, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
        context = np.concatenate([p[1] for p in parts])[first]
        rest = np.concatenate([p[2] for p in parts])[first]
        contexts = np.unique(context)
        seen = np.zeros((len(keys), len(languages)))
        left = np.ones((len(contexts), len(languages)))
        for i, (k, c, _, n) in enumerate(parts):
            slot = np.searchsorted(contexts, c)
            total = np.bincount(slot, weights=n, minlength=len(contexts))
            discount = np.minimum(DISCOUNT, n)
            seen[np.searchsorted(keys, k), i] = (n - discount) / total[slot]
            taken = np.bincount(slot, weights=discount, minlength=len(contexts))
            left[total > 0, i] = taken[total > 0] / total[total > 0]
        if order == 1:
            shorter = np.full(seen.shape, UNKNOWN_CHARACTER)
        else:
            lower_keys, lower_values = models.grams[-1]
            shorter = np.exp(lower_values[np.searchsorted(lower_keys, rest)])
        values = np.log(seen + left[np.searchsorted(contexts, context)] * shorter)
        models.grams.append((keys, values))
        models.contexts.append((contexts, np.log(left)))
    return models


class TextScorer:
    """Cross-entropy of whole texts per language, with the scores of recent words kept."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(models.languages)))
        self.sizes = np.empty(0)

    def _learn(self, runs: set[str]) -> None:
        new = [r for r in runs if r not in self.places]
        if len(self.places) + len(new) > CACHED_WORDS:
            self.places, new = {}, list(runs)
            self.scores, self.sizes = self.scores[:0], self.sizes[:0]
        if not new:
            return
        # A run between spaces may hold several words, or none.
        words = [letter_runs(r) for r in new]
        flat = [w for ws in words for w in ws]
        run_of = np.repeat(np.arange(len(new)), [len(ws) for ws in words])
        scores = np.zeros((len(new), len(self.models.languages)))
        sizes = np.zeros(len(new))
        if flat:
            word_scores, word_sizes = self.models.word_scores(flat)
            np.add.at(scores, run_of, word_scores)
            np.add.at(sizes, run_of, word_sizes)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.scores = np.concatenate([self.scores, scores])
        self.sizes = np.concatenate([self.sizes, sizes])

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character in each language, and the number of characters; infinite without letters."""
        runs = [t.lower().split() for t in texts]
        self._learn(set().union(*runs))
        total = np.full((len(texts), len(self.models.languages)), np.inf)
        sizes = np.zeros(len(texts))
        for i, run in enumerate(runs):
            if run:
                at = np.fromiter(map(self.places.__getitem__, run), dtype=np.int64, count=len(run))
                sizes[i] = self.sizes[at].sum()
                if sizes[i]:
                    total[i] = -self.scores[at].sum(axis=0) / sizes[i]
        return total, sizes


def calibrate(models: LanguageModels, labels: list[str], texts: list[str]) -> None:
    """Sets the score's sharpness and each language's rejection limits on texts held out from the fit."""
    entropy, sizes = TextScorer(models).entropies(texts)
    keep = sizes > 0
    entropy, sizes = entropy[keep], sizes[keep]
    truth = np.array([models.languages.index(lang) for lang in labels], dtype=np.int64)[keep]

    def loss(sharpness: float) -> float:
        z = -entropy * sharpness
        z = z - z.max(axis=1, keepdims=True)
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]).mean())

    if len(truth):
        models.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)
    models.limits = np.full((len(models.languages), 2), np.inf)
    for i in range(len(models.languages)):
        own = truth == i
        if own.sum() >= 2:
            mean = np.average(entropy[own, i], weights=sizes[own])
            per_character = np.sqrt((sizes[own] * (entropy[own, i] - mean) ** 2).mean())
            models.limits[i] = mean, per_character


def choose_language(models: LanguageModels, entropy: np.ndarray, sizes: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's best language, its score from 0 to 1, and whether it is accepted."""
    best = np.where(np.isfinite(entropy), entropy, 1e9).argmin(axis=1)
    lowest = entropy[np.arange(len(best)), best]
    known = sizes > 0
    gaps = np.where(known[:, None], entropy, 0.0) - np.where(known, lowest, 0.0)[:, None]
    score = np.where(known, 1.0 / np.exp(-gaps * models.sharpness).sum(axis=1), 0.0)
    mean, deviation = models.limits[best].T
    with np.errstate(invalid="ignore"):
        limit = mean + np.maximum(REJECT_SHARE * mean, REJECT_DEVIATIONS * deviation / np.sqrt(np.maximum(sizes, 1)))
    return best, score, known & ~(lowest > limit)


def sample_per_language(df: DataFrame, texts: int, text_column: str, label_column: str) -> DataFrame:
    """At most `texts` different labelled texts of each language, chosen by a hash of the text."""
    order = F.xxhash64(text_column, F.lit(7))
    sizes = df.select(label_column, order.alias("_order")).distinct().groupBy(label_column).agg(F.count(F.lit(1)).alias("_n"))
    share = (order.cast("double") / F.lit(2.0 ** 64)) + 0.5
    # A generous share first, so that the exact choice orders few rows.
    likely = df.join(F.broadcast(sizes), label_column).where(share * F.col("_n") <= 2 * texts + 50) \
        .select(label_column, text_column).distinct()
    rank = F.row_number().over(Window.partitionBy(label_column).orderBy(order, text_column))
    return likely.withColumn("_rank", rank).where(F.col("_rank") <= texts).select(
        F.col(label_column).alias("lang"), F.col(text_column).alias("text"), "_rank")


def train_language_models(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models from rows with a text and a language; None if there is no such row.

    Three quarters of the bounded sample are learnt from, the rest calibrates.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    sample = sample_per_language(known, texts_per_language, text_column, label_column).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "_rank"])
    held = (sample["_rank"] % 4 == 0).to_numpy()
    counts = sample[~held].assign(word=[letter_runs(t.lower()) for t in sample[~held]["text"]]) \
        [["lang", "word"]].explode("word").dropna().groupby(["lang", "word"]).size().reset_index(name="n")
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    models = fit_models(counts, languages)
    held &= sample["lang"].isin(languages).to_numpy()
    calibrate(models, sample[held]["lang"].tolist(), sample[held]["text"].tolist())
    return models


def identify_language(df: DataFrame, models: LanguageModels | None, text_column: str = "text") -> DataFrame:
    """`df` with lang_pred, score and accepted, which replace columns of these names.

    Each whole text is scored by its text alone. A null text, one without a
    letter, or any text when there are no models, gets `und`, score 0 and is
    not accepted. Works in one pass without a shuffle.
    """
    added = ["lang_pred", "score", "accepted"]
    kept = [F.col(c) for c in df.columns if c not in added]
    source = df.select(*kept, F.col(text_column).alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(models) if models else None
        for batch in batches:
            at = 0
            for texts in in_chunks(v.as_py() for v in batch.column(batch.num_columns - 1)):
                if scorer:
                    entropy, sizes = scorer.entropies(texts)
                    best, score, accepted = choose_language(models, entropy, sizes)
                    names = [models.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes)]
                else:
                    names, score, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    names=[*batch.schema.names[:-1], *added])
                at += len(texts)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(run, f"{fields}{', ' if fields else ''}lang_pred string, score double, accepted boolean")


def keep_identified(df: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """The rows of `df` whose text is accepted as one of the languages; its columns stay as they are."""
    at = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(models)
        for batch in batches:
            accepted = [choose_language(models, *scorer.entropies(texts))[2]
                        for texts in in_chunks(v.as_py() for v in batch.column(at))]
            if accepted:
                yield batch.filter(pa.array(np.concatenate(accepted)))

    return df.mapInArrow(run, df.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of documents that the models never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, accepted."""
    documents = read_table(spark, sf_dir, "documents")
    models = train_language_models(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", held_out().alias("held_out"), "text"), models) \
        .select("doc_id", "held_out", "lang_pred", "score", "accepted")
