"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each distinct value is an entity to protect. A word that stands near an entity
in several different texts, and hardly anywhere else, reveals it even where the
value itself is missing. How much it reveals is the pointwise mutual
information of word and entity over all documents, as a share of the
information content of the entity: 1 if the word comes with the entity alone,
0 if it tells nothing. Words above a threshold are removed, too; a number is
only generalised to its length.

The texts are read three times. The first pass gathers the words near entities,
the second counts those that came up often enough in the whole corpus, and the
last finds the revealing ones. A bit filter of the wanted words keeps all
others out of the shuffles; a false match of the filter is sorted out by a join.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.bit_filter import filter_bits
from flightdeck.llm.words import in_chunks, shingle_set
from flightdeck.session import work_path
from flightdeck.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Words at most so far from an entity are near it.
NEAR_WORDS = 10
# A word must stand near an entity in so many different texts, and these must be so large a share of all: copies prove nothing.
LEAST_TEXTS = 3
TEXTS_SHARE = 0.2
# From this share of an entity's information on, a word reveals it.
DISCLOSURE = 0.9
COUNTED_WORDS = 200_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's match can only begin with its first digit; saying so keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EDGES = b".,;:!?\"'()[]{}<>*_$#&%"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters before each @, if a domain follows."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Start, kind (a place in KINDS) and end of all personal data that the patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def term_hash(word: bytes) -> int:
    """A word's hash without the punctuation around it and with A to Z lower-cased; 0 if nothing is left."""
    bare = word.strip(_EDGES).lower()
    return xxhash.xxh3_64_intdigest(bare) - (1 << 63) if bare else 0


def near_terms(text: str, spans: list[Span]) -> dict[int, set[int]]:
    """For each entity of a text, by hash, the words near it that are not part of personal data themselves."""
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    starts = np.array([w[0] for w in words])
    taken = np.zeros(len(words), dtype=bool)
    places = []
    for start, _, end in spans:
        first = int(np.searchsorted(starts, start, side="right")) - 1
        last = int(np.searchsorted(starts, end, side="left"))
        taken[max(first, 0):last] = True
        places.append((max(first, 0), last))
    found: dict[int, set[int]] = {}
    for (start, kind, end), (first, last) in zip(spans, places):
        value = re.sub(r"[ ().-]", "", text[start:end]) if kind > 1 else text[start:end].lower()
        entity = xxhash.xxh3_64_intdigest(f"{KINDS[kind]}:{value}") - (1 << 63)
        around = [*range(max(first - NEAR_WORDS, 0), first), *range(last, min(last + NEAR_WORDS, len(words)))]
        hashes = {term_hash(text[words[i][0]:words[i][1]].encode("utf-8", "surrogatepass")) for i in around if not taken[i]}
        found.setdefault(entity, set()).update(hashes - {0})
    return found


class WantedTerms(dict):
    """Hash of each word that the filter lets through, else 0; remembered for the words seen of late."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def __missing__(self, word: bytes) -> int:
        if len(self) > 2 * COUNTED_WORDS:
            self.clear()
        term = term_hash(word)
        place = term % (64 * len(self.bits))
        value = self[word] = term if int(self.bits[place >> 6]) >> (place & 63) & 1 else 0
        return value


def _scan_entities(texts: DataFrame) -> DataFrame:
    """For each text with personal data: a hash that copies mostly share, and each entity with the words near it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py()
                spans = base_spans(text)
                if spans:
                    words = text.encode("utf-8", "surrogatepass").lower().split()
                    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                    least = int(shingle_set(hashes)[0]) - (1 << 63)
                    rows.extend((least, entity, sorted(terms)) for entity, terms in near_terms(text, spans).items())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["origin", "entity", "terms"])

    return texts.mapInArrow(run, "origin long, entity long, terms array<long>")


def _count_documents(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of `terms` stands."""
    bits = filter_bits(terms, "term")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = WantedTerms(bits), Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                               names=["term", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                counts.update(set(map(wanted.__getitem__, value.as_py().encode("utf-8", "surrogatepass").split())))
                if len(counts) > COUNTED_WORDS:
                    yield flushed()
        yield flushed()

    return texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term")).join(terms, "term", "left_semi")


def revealing_terms(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Words that reveal an entity: `term` (a hash) and `disclosure`, the greatest share of an entity's information."""
    spark = df.sparkSession
    texts = df.select(df[text_column].alias("text")).where("text is not null")
    path = work_path(spark, "entities")
    _scan_entities(texts).write.parquet(path)
    near = spark.read.parquet(path)
    pairs = near.select("origin", "entity", F.explode("terms").alias("term")).groupBy("entity", "term", "origin").count() \
        .groupBy("entity", "term").agg(F.sum("count").alias("together"), F.count("*").alias("origins")) \
        .where((F.col("origins") >= LEAST_TEXTS) & (F.col("origins") >= TEXTS_SHARE * F.col("together")))
    path = work_path(spark, "near-terms")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    terms = pairs.select("term").distinct()
    documents = texts.count()
    if terms.isEmpty():
        return terms.withColumn("disclosure", F.lit(0.0))
    content = F.log(F.lit(documents) / F.col("with_entity"))
    shared = F.log(documents * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    return pairs.join(near.groupBy("entity").agg(F.count("*").alias("with_entity")), "entity") \
        .join(_count_documents(texts, terms), "term").where(content > 0) \
        .groupBy("term").agg(F.max(shared / content).alias("disclosure")).where(F.col("disclosure") >= DISCLOSURE)


def private_spans(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row, with its personal data and the words that reveal some.

    `base` and `spans` are arrays of start, kind (email, ip, card, phone; in
    `spans` also term) and end, in code points, by start and then kind. A null
    text has none, as an empty one. Very long texts are searched whole. Repeated
    rows and rows without an id are worked on like all others and count as
    documents of their own; other columns are left out.
    """
    spark = df.sparkSession
    path = work_path(spark, "revealing-terms")
    revealing_terms(df, text_column).write.parquet(path)
    terms = spark.read.parquet(path)
    bits = filter_bits(terms, "term")
    some = bool(bits.any())
    kind = df.schema[id_column].dataType.simpleString()
    span = "array<struct<start: long, kind: int, end: long>>"
    fields = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = WantedTerms(bits)
        name = uuid.uuid4().hex
        rows = 0
        for batch in batches:
            at = 0
            for texts in in_chunks(v.as_py() for v in batch.column(1)):
                base = [base_spans(t) for t in texts]
                hits: list[list[dict]] = [[] for _ in texts]
                for i, text in enumerate(texts if some else ()):
                    words = text.encode("utf-8", "surrogatepass").split()
                    if any(map(wanted.__getitem__, words)):
                        places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
                        hits[i] = [{"term": wanted[w], "start": start, "end": end} for w, (start, end) in zip(words, places)
                                   if wanted[w] and not any(s < end and start < e for s, _, e in base[i])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([f"{name}-{rows + i}" if h else None for i, h in enumerate(hits)], pa.string()),
                     pa.array([[dict(zip(("start", "kind", "end"), s)) for s in b] for b in base], pa.list_(fields)),
                     pa.array(hits, pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))],
                    names=["id", "row", "base", "hits"])
                rows += len(texts)
                at += len(texts)

    path = work_path(spark, "spans")
    df.select(df[id_column].alias("id"), df[text_column].alias("text")).mapInArrow(
        run, f"id {kind}, row string, base {span}, hits array<struct<term: long, start: long, end: long>>").write.parquet(path)
    found = spark.read.parquet(path)
    added = found.where("row is not null").select("row", F.inline("hits")).join(terms, "term", "left_semi") \
        .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("added"))

    def named(spans: F.Column) -> F.Column:
        names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))

    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(span))))
    with_terms = found.where("row is not null").join(added, "row", "left")
    return found.where("row is null").withColumn("added", F.lit(None).cast(span)).unionByName(with_terms.select(*found.columns, "added")) \
        .select(F.col("id").alias(id_column), named(F.col("base")).alias("base"), named(every).alias("spans"))


def sanitised(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span replaced by its kind; a number that reveals something keeps its length alone."""
    out, at = [], 0
    for start, kind, end in spans:
        if end <= at:
            continue
        word = text[max(start, at):end]
        out += [text[at:max(start, at)], re.sub("[0-9]", "#", word) if kind == TERM and any(c.isdigit() for c in word) else f"<{kind}>"]
        at = end
    return "".join(out) + text[at:]


def joined(spans: str) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """How much personal data of each kind the rows of `private_spans` have, a digest of its places, and all spans as text."""
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    return found.select(id_column, *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_disclosures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data of all documents."""
    return span_digests(private_spans(read_table(spark, sf_dir, "documents")))
