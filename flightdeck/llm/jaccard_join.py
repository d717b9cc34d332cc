"""Near-duplicate documents: all links of similar word shingles, as components.

Documents with equal sets of shingles count as one. Sets that may be similar
share a key (see `set_keys`); those of a key are a tile of similar sizes. All
members of a tile are first compared with one of them, which joins most copies
at once. Then only tiles that still hold several components are compared
member by member. Every set has a bitmap of its hashes, and the bits in which
two bitmaps differ bound the common shingles from above; only pairs within the
bound are read again and intersected exactly. No link is lost, and no group of
copies is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.components import component_labels
from flightdeck.llm.set_keys import set_keys, similar
from flightdeck.llm.words import WordHashes, in_chunks, mix, shingle_set, split_words
from flightdeck.session import work_path
from flightdeck.sources.tables import read_table

CHARS_AT_ONCE = 2_000_000
TILE_ROWS = 2_000
# A filter of fixed size names the documents to read again; a false match costs a read, never a result.
FILTER_BITS = 1 << 22

_SCAN = "bucket int, doc_id long, n_shingles long, set_id long, bitmap binary, keys binary, owners binary"
_FOUND = "doc_id long, n_shingles long, set_id long, bitmap binary, key long"


def bitmap(elements: np.ndarray) -> bytes:
    """Bits that say of which hashes there is an odd number; two bits or more per element."""
    bits = 64 << max(0, (2 * len(elements) - 1) // 64).bit_length()
    odd = np.bincount((mix(elements) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def folded(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps of any widths as rows of 64-bit words of the least width, which is a power of two."""
    out = np.empty((len(bitmaps), width // 8), dtype=np.uint64)
    for i, b in enumerate(bitmaps):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(b, dtype=np.uint64).reshape(-1, width // 8), axis=0)
    return out


def _batch(schema: str, **columns: object) -> pa.RecordBatch:
    """A batch of the named columns, all others null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields],
        names=[name for name, _ in fields])


def _shared(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of key and owner in order, and which of them share their key with another owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])]) if len(keys) else np.empty(0, bool)
    keys, owners = keys[new], owners[new]
    same = keys[1:] == keys[:-1]
    return keys, owners, np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else same


def scan_sets(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows of documents (with set_id and bitmap) and rows of keys that several sets share (with key and set_id)."""
    spark = df.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            at = 0
            for texts in in_chunks((v.as_py() for v in batch.column(1)), CHARS_AT_ONCE):
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                sizes, set_ids, maps, keys, owners, seen = [], [], [], [], [], {}
                for text in texts:
                    elements = shingle_set(hashes.of(split_words(text)))
                    set_id = xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)
                    if set_id not in seen:
                        seen[set_id] = bitmap(elements)
                        keys.append(set_keys(elements).view(np.int64))
                        owners.append(np.full(len(keys[-1]), set_id, dtype=np.int64))
                    sizes.append(len(elements))
                    set_ids.append(set_id)
                    maps.append(seen[set_id])
                # Documents only pass through, so copies of one text are dealt over all buckets.
                place = [(s + i) % buckets for i, s in enumerate(set_ids)]
                yield _batch(_SCAN, bucket=place, doc_id=ids, n_shingles=sizes, set_id=set_ids, bitmap=maps)
                # A key that is shared here already is noted at once, and only one owner goes on to meet others.
                key, owner, shared = _shared(np.concatenate(keys), np.concatenate(owners))
                if shared.any():
                    yield _batch(_SCAN, bucket=[(at + len(key)) % buckets], keys=[key[shared].tobytes()],
                                 owners=[owner[shared].tobytes()], doc_id=[-1])
                first = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
                key, owner = key[first], owner[first]
                bucket = key.view(np.uint64) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                key, owner, bucket = key[order], owner[order], bucket[order]
                begin = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(key) else np.empty(0, int)
                yield _batch(_SCAN, bucket=bucket[begin].astype(np.int32),
                             keys=[k.tobytes() for k in np.split(key, begin[1:])] if len(key) else [],
                             owners=[o.tobytes() for o in np.split(owner, begin[1:])] if len(key) else [])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            documents = batch.filter(batch.column("set_id").is_valid())
            if documents.num_rows:
                yield _batch(_FOUND, **{c: documents.column(c) for c in ("doc_id", "n_shingles", "set_id", "bitmap")})
            for known, k, o in zip(*(batch.column(c) for c in ("doc_id", "keys", "owners"))):
                if k.is_valid:
                    key, owner = (np.frombuffer(x.as_buffer(), dtype=np.int64) for x in (k, o))
                    if known.is_valid:
                        yield _batch(_FOUND, key=key, set_id=owner)
                    else:
                        keys.append(key.copy())
                        owners.append(owner.copy())
        key, owner, shared = _shared(np.concatenate(keys), np.concatenate(owners))
        yield _batch(_FOUND, key=key[shared], set_id=owner[shared])

    return df.select(F.col(id_column).cast("long"), text_column).mapInArrow(scan, _SCAN) \
        .repartition("bucket").mapInArrow(meet, _FOUND)


def _within_bound(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b of set ids whose sizes and bitmaps allow them to be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, na, nb = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            keep = np.zeros(len(a), dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                rows = folded([x, y], min(len(x), len(y)))
                differ = int(np.bitwise_count(rows[0] ^ rows[1]).sum())
                keep[i] = similar((na[i] + nb[i] - differ) // 2, na[i], nb[i])
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    left, right = (sets.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("bitmap").alias(f"m{c}"))
                   for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * 80) \
        .select("a", "b", "na", "nb", "ma", "mb").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs of set ids that are similar, by exact intersection of sets read again from the texts."""
    spark = df.sparkSession
    path = work_path(spark, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct() \
        .join(sets.select("set_id", "first_doc"), "set_id")
    bit = F.pmod(F.xxhash64("first_doc"), F.lit(FILTER_BITS))
    words = wanted.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(first_doc), {FILTER_BITS}) % 64 as int))")).alias("bits")).collect()
    marked = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for row in words:
        marked[row["word"]] = row["bits"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            position = batch.column(2).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero((marked[position >> 6] >> (position & 63)) & 1)
            for texts, at in _slices(batch, rows):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)),
                    pa.array([shingle_set(hashes.of(split_words(t))).tobytes() for t in texts], pa.binary())],
                    names=["first_doc", "elements"])

    key = F.col(id_column).cast("long")
    texts = df.select(key.alias("first_doc"), F.col(text_column), F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))
    found = texts.mapInArrow(read, "first_doc long, elements binary").join(wanted, "first_doc")
    path = work_path(spark, "sets")
    found.select("set_id", "elements").write.parquet(path)
    elements = spark.read.parquet(path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(similar(common, len(x), len(y))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(elements.select(F.col("set_id").alias("a"), F.col("elements").alias("ea")), "a") \
        .join(elements.select(F.col("set_id").alias("b"), F.col("elements").alias("eb")), "b") \
        .select("a", "b", "ea", "eb").mapInArrow(compare, "a long, b long")


def _slices(batch: pa.RecordBatch, rows: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    at = 0
    for texts in in_chunks(batch.column(1)[i].as_py() for i in rows.tolist()):
        yield texts, rows[at:at + len(texts)]
        at += len(texts)


def _open_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that share a key and are within the bound of their bitmaps.

    `members` has key, set_id and label. A large tile is cut into blocks, and
    each two blocks meet in a tile of their own.
    """
    mixed = members.groupBy("key").agg(F.min("label").alias("_low"), F.max("label").alias("_high"),
                                       F.count(F.lit(1)).alias("_n")).where("_low != _high")
    blocks = F.ceil(F.col("_n") / TILE_ROWS)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    rows = members.join(mixed, "key").withColumn("_own", own) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .join(sets.select("set_id", "n_shingles", "bitmap"), "set_id") \
        .select("key", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                "set_id", "label", "n_shingles", "bitmap")

    def pairs_of(tile: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        ids, labels, sizes = (np.array([r[i] for r in tile], dtype=np.int64) for i in (0, 1, 2))
        bits = folded([r[3] for r in tile], min(len(r[3]) for r in tile))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i in range(len(tile) - 1):
            n, m = sizes[i], sizes[i + 1:]
            other = np.flatnonzero((labels[i + 1:] != labels[i]) & similar(np.minimum(n, m), n, m)) + i + 1
            if len(other):
                differ = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
                other = other[similar((n + sizes[other] - differ) // 2, n, sizes[other])]
                found.append((np.full(len(other), ids[i]), ids[other]))
        if not found:
            return ids[:0], ids[:0]
        a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return np.minimum(a, b), np.maximum(a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile: list[tuple] = []
        name = None
        for batch in batches:
            a, b = [], []
            for key, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, low, high) != name:
                    if len(tile) > 1:
                        x, y = pairs_of(tile)
                        a.append(x)
                        b.append(y)
                    tile, name = [], (key, low, high)
                tile.append(tuple(row))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
        if len(tile) > 1:
            a, b = pairs_of(tile)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high") \
        .mapInArrow(run, "a long, b long").distinct()


def similar_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """n_shingles and component_id of every row: the least id that a chain of similar texts leads to.

    Two texts are similar if 100 times their common shingles is at least 80
    times all their shingles. A null text or one without words has none and is
    linked with nothing, so its component is its own id. Each row of `df` gives
    one row, repeated ones too; ids are integers. A row without an id links
    no others: it joins the component of a document with the same shingles, and has
    none if there is no such document.
    """
    spark = df.sparkSession
    path = work_path(spark, "shingle-sets")
    scan_sets(df, id_column, text_column).write.parquet(path)
    scanned = spark.read.parquet(path)
    documents = scanned.where("key is null").select("doc_id", "n_shingles", "set_id", "bitmap")
    members = scanned.where("key is not null").select("key", "set_id")
    path = work_path(spark, "distinct-sets")
    documents.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("bitmap").alias("bitmap")).write.parquet(path)
    sets = spark.read.parquet(path)

    # The member that shares most keys is the likeliest to be similar to all others.
    shared = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("_shared"))
    centres = members.join(shared, "set_id").groupBy("key").agg(F.max(F.struct("_shared", "set_id")).alias("_most")) \
        .select("key", F.col("_most.set_id").alias("a"))
    spokes = members.join(centres, "key").where("set_id != a").select("a", F.col("set_id").alias("b")).distinct()
    path = work_path(spark, "links")
    _verified(_within_bound(spokes, sets), sets, df, id_column, text_column).write.parquet(path)
    labels = component_labels(spark.read.parquet(path))

    labelled = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("key", "set_id", F.coalesce("label", "set_id").alias("label")).distinct()
    _verified(_open_pairs(labelled, sets), sets, df, id_column, text_column).write.mode("append").parquet(path)
    labels = component_labels(spark.read.parquet(path)).withColumnRenamed("node", "set_id")

    placed = documents.drop("bitmap").join(labels, "set_id", "left") \
        .withColumn("label", F.coalesce("label", "set_id"))
    least = placed.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("_least"))
    return placed.join(least, "label", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and the least document it is linked with."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
