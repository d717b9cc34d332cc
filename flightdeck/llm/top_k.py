"""Exact search for the vectors of greatest inner product, pruned by length and angle.

The candidates are cut into tiles of similar length. The queries first meet
the tile of the longest vectors, which gives each query a score that its best
candidates must reach. In every other tile that score, divided by the query's
length and the tile's greatest length, is a least cosine. Above 1 the tile is
passed over; if it is high, only candidates whose coordinate on the query's
main axis allows the angle are looked at; else those that are long enough.
The scores of what remains are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightdeck.session import reliable_checkpoint
from flightdeck.sources.tables import read_table

K = 20
SCALE = 64
TILE_ROWS = 8_000
QUERY_ROWS = 1_000
MOST_LENGTHS = 500
# From this cosine on, the main axis rules out more than the length does.
STEEP_COSINE = 0.9

# Below this a double holds every integer, so that sums of products are exact.
LARGEST = 2 ** 53

BLOCK = "ids binary, vectors binary, width int"


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Each component times `scale`, rounded down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One row per id, with its vector in integers; vectors with null or non-finite components are left out.

    An id that comes in several rows counts once, with the greatest of its vectors.
    """
    v = F.col(vector_column)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(id_column).isNotNull() & v.isNotNull()).where(~bad) \
        .groupBy(F.col(id_column).alias("id")).agg(F.max(scaled(v)).alias("vector"))


def _pack(rows: pd.DataFrame) -> tuple[bytes, bytes, int]:
    width = max(1, int(rows["vector"].map(len).max()))
    vectors = np.zeros((len(rows), width))
    for i, v in enumerate(rows["vector"]):
        vectors[i, :len(v)] = v
    return rows["id"].to_numpy(dtype="<i8").tobytes(), vectors.tobytes(), width


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, dtype="<i8"), np.frombuffer(vectors).reshape(-1, width)


def _blocks(df: DataFrame, key: str) -> DataFrame:
    """One row for all rows of a key: their ids and vectors packed, and their greatest length."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, width = _pack(rows)
        longest = float(np.sqrt((np.frombuffer(vectors) ** 2).reshape(-1, width).sum(axis=1).max()))
        return pd.DataFrame({key: [rows[key].iloc[0]], "ids": [ids], "vectors": [vectors], "width": [width],
                             "longest": [longest]})

    return df.groupBy(key).applyInPandas(pack, f"{key} long, {BLOCK}, longest double")


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query with any: its index, and ids and scores of its best `k` of the tile that reach `least`."""
    width = min(queries.shape[1], vectors.shape[1])
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.sqrt((queries ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where((least > 0) & (own > 0), least / (own * lengths[0]), -1.0)
        cosine = np.where((least > 0) & (own * lengths[0] == 0), 2.0, cosine)
        reach = np.where(cosine > 0, least / own, 0.0)
    steep = (cosine > STEEP_COSINE) & (cosine <= 1 + 1e-9)
    flat = np.flatnonzero(cosine <= STEEP_COSINE)

    def best(q: int, some_ids: np.ndarray, scores: np.ndarray) -> tuple[int, np.ndarray, np.ndarray] | None:
        keep = (scores >= least[q]) & (some_ids != query_ids[q])
        some_ids, scores = some_ids[keep], scores[keep]
        if len(scores) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            some_ids, scores = some_ids[keep], scores[keep]
        first = np.lexsort((some_ids, -scores))[:k]
        return (q, some_ids[first], scores[first]) if len(first) else None

    if len(flat):
        # The longest candidates that any of these queries needs, scored together.
        needed = int(np.searchsorted(-lengths, -reach[flat].min() * (1 - 1e-9), side="right"))
        products = queries[flat, :width] @ vectors[:needed, :width].T
        for q, scores in zip(flat, products):
            if found := best(q, ids[:needed], scores):
                yield found
    if steep.any():
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        for q in np.flatnonzero(steep):
            axis = int(np.abs(queries[q, :width]).argmax())
            angle = np.arccos(np.clip(queries[q, axis] / own[q], -1, 1))
            slack = np.arccos(min(1.0, cosine[q])) + 1e-6
            low, high = np.cos(min(np.pi, angle + slack)), np.cos(max(0.0, angle - slack))
            near = (units[:, axis] >= low - 1e-9) & (units[:, axis] <= high + 1e-9)
            if found := best(q, ids[near], vectors[near, :width] @ queries[q, :width]):
                yield found


def _score(pairs: DataFrame, k: int) -> DataFrame:
    """Best candidates of each block of queries in each tile that it is paired with."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, queries = _unpack(row.ids, row.vectors, row.width)
                least = np.frombuffer(row.least)
                ids, vectors = _unpack(row.tile_ids, row.tile_vectors, row.tile_width)
                found = list(best_of_tile(queries, query_ids, least, ids, vectors, k))
                if found:
                    yield pd.DataFrame({
                        "query_id": np.repeat(query_ids[[q for q, _, _ in found]], [len(i) for _, i, _ in found]),
                        "vec_id": np.concatenate([i for _, i, _ in found]),
                        "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})

    return pairs.mapInPandas(run, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = K, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of each query's `k` best rows other than itself; ties to the smaller id.

    `is_query` chooses the queries by `id`. Vectors of fewer components count
    as filled up with zeros. An empty table gives no rows. Vectors so long that a
    product could exceed 2^53 raise an error.
    """
    rows = reliable_checkpoint(usable_vectors(vectors, id_column, vector_column).withColumn(
        "_size", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    n, longest = rows.agg(F.count("*"), F.max("_size")).first()
    if (longest or 0) >= LARGEST:
        raise ValueError("products of these vectors may be too large for exact scores")
    # Tiles hold similar lengths; where many vectors share a length, a hash of the id divides them.
    lengths = max(1, min(MOST_LENGTHS, n // TILE_ROWS))
    splits = -(-n // (lengths * TILE_ROWS)) if n else 1
    cuts = rows.agg(F.percentile_approx("_size", [1 - (i + 1) / lengths for i in range(lengths)], 10_000)).first()[0]
    bounds = sorted(set(cuts or [0.0]), reverse=True)
    level = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b > F.col("_size")))
    counts = {r["_level"]: r["count"] for r in rows.groupBy(level.alias("_level")).count().collect()}
    parts = F.get(F.array(*[F.lit(max(splits, -(-counts.get(i, 0) // TILE_ROWS))) for i in range(len(bounds) + 1)]), level)
    tile = level.cast("long") * (1 << 32) + F.pmod(F.xxhash64("id"), parts)
    tiles = reliable_checkpoint(_blocks(rows.select("id", "vector", tile.alias("tile")), "tile"))
    queries = rows.where(is_query)
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = _blocks(queries.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).alias("block")),
                     "block").drop("longest")
    listed = [(r["tile"], r["longest"]) for r in tiles.select("tile", "longest").collect()]
    if not listed:
        return _ranked(_score(_paired(_with_least(blocks, None), tiles, []), k), k).select("query_id", "rank", "vec_id", "score")
    first = max(listed, key=lambda t: (t[1], -t[0]))[0]
    leader = [t for t in listed if t[0] == first]
    rest = [t for t in listed if t[0] != first]
    nothing = F.lit(float("-inf"))
    blocks = reliable_checkpoint(blocks)
    leading = reliable_checkpoint(_ranked(_score(_paired(_with_least(blocks, None), tiles, leader), k), k))
    least = leading.groupBy("query_id").agg(F.max(F.when(F.col("rank") == k, F.col("score").cast("double"))).alias("least")) \
        .select(F.col("query_id"), F.coalesce("least", nothing).alias("least"),
                F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(groups)).alias("block"))
    others = _score(_paired(_with_least(blocks, least), tiles, rest), k)
    return _ranked(leading.select("query_id", "vec_id", "score").union(others), k) \
        .select("query_id", "rank", "vec_id", "score")


def _with_least(blocks: DataFrame, least: DataFrame | None) -> DataFrame:
    """Adds each block's packed scores to reach, in the order of its ids."""
    if least is None:
        least = blocks.sparkSession.createDataFrame([], "query_id long, least double, block long")
    held = least.groupBy("block").agg(F.collect_list(F.struct("query_id", "least")).alias("_least"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed, reach = [], []
            for ids, vectors, width, known in zip(batch["ids"], batch["vectors"], batch["width"], batch["_least"]):
                found = {r["query_id"]: r["least"] for r in known} if known is not None else {}
                least = np.array([found.get(i, -np.inf) for i in np.frombuffer(ids, dtype="<i8").tolist()])
                own = np.sqrt((np.frombuffer(vectors).reshape(-1, width) ** 2).sum(axis=1))
                # A candidate this long may reach the score of some query; a little less, for rounding.
                needed = np.divide(least, own, out=np.where(least > 0, np.inf, 0.0), where=(own > 0) & (least > 0))
                packed.append(least.tobytes())
                reach.append(float(needed.min()) * (1 - 1e-9))
            yield batch.drop(columns="_least").assign(least=packed, reach=reach)

    return blocks.join(held, "block", "left").mapInPandas(run, f"block long, {BLOCK}, least binary, reach double")


def _paired(blocks: DataFrame, tiles: DataFrame, wanted: list[tuple[int, float]]) -> DataFrame:
    """Every block of queries beside those of the wanted tiles (with their greatest lengths) that are long enough for it."""
    listed = F.array(*[F.struct(F.lit(t).cast("long").alias("tile"), F.lit(float(n)).alias("longest")) for t, n in wanted]) \
        .cast("array<struct<tile: long, longest: double>>")
    near = F.transform(F.filter(listed, lambda t: t["longest"] >= F.col("reach")), lambda t: t["tile"])
    return blocks.withColumn("tile", F.explode(near)).drop("reach").join(
        tiles.select("tile", F.col("ids").alias("tile_ids"), F.col("vectors").alias("tile_vectors"),
                     F.col("width").alias("tile_width")), "tile")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_products(read_table(spark, sf_dir, "embeddings"), F.col("id") % 20 == 0)
