"""Whitening of vectors by their leading principal components.

Spark gathers the sums and the centred products of all distinct vectors, which
gives a covariance of fixed size. Its greatest eigenvalues are found by contour
integration: a few systems with the covariance shifted by complex numbers, the
nodes of a quadrature around an interval, are solved for a block of vectors.
That projects the block onto the eigenvectors of the interval, and a small
eigenproblem within it extracts them. The signs of the pivots of the shifted
covariance count how many eigenvalues lie above a number. These counts choose
the interval, and prove that no component was missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import work_path
from flightdeck.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
NODES = 8
# A direction with less than this share of the greatest variance has none but rounding errors.
LEAST_VARIANCE = 1e-12
# From here on a component is no longer exact as a double.
LARGEST = 2 ** 53


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`, by the signs of its pivots.

    Pivots are single entries, or blocks of two with one eigenvalue of each
    sign where the largest entry stands off the diagonal.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        at = int(diagonal.argmax())
        i, j = np.unravel_index(int(np.abs(np.triu(rest, 1)).argmax()), rest.shape) if len(rest) > 1 else (at, at)
        if diagonal[at] >= 0.64 * abs(rest[i, j]):
            pivots = [at]
            above += bool(rest[at, at] > 0)
        else:
            pivots = [int(i), int(j)]
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), pivots)
        block, side = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        if not block.any():
            return above
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, int]:
    """A number that at least `wanted` eigenvalues exceed, if possible few more, and how many do."""
    low, high = LEAST_VARIANCE, 1.0
    count = eigenvalues_above(matrix, low)
    while count > 2 * wanted and high - low > 1e-9:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= wanted:
            low, count = middle, above
        else:
            high = middle
    return low, count


def leading_components(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns; fewer if there are not so many above 0.

    The greatest entry of each eigenvector is positive.
    """
    size = len(covariance)
    norm = float(np.linalg.norm(covariance)) if size else 0.0
    if not norm:
        return np.empty(0), np.empty((size, 0))
    matrix = covariance / norm
    low, count = _interval(matrix, wanted)
    centre, radius = (low + 1.01) / 2, (1.01 - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(-0.5j * np.pi * (nodes - 1))
    width = min(size, 2 * count + 2)
    while True:
        block = np.random.default_rng(1).standard_normal((size, width))
        least = np.inf
        for _ in range(40):
            projected = sum(w / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, block)).real
                            for w, turn in zip(weights, turns))
            basis = np.linalg.qr(projected)[0]
            values, within = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ within
            inside = values > low
            error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == count and error >= least / 2 and error < 1e-12:
                order = np.flatnonzero(inside)[::-1][:wanted]
                vectors = block[:, order]
                signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
                return values[order] * norm, vectors * signs
            least = min(least, error)
        if width == size:
            raise ArithmeticError("the components could not be told apart")
        width = min(size, 2 * width)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int], int]:
    """How many vectors there are, their exact sum in each dimension, and the greatest absolute value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            if len(x):
                # Halves of 32 bits cannot overflow when they are added up.
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width)), pa.array(high), pa.array(low), pa.array(np.abs(x).max(axis=0)),
                     pa.array(np.full(width, len(x)))], names=["dimension", "high", "low", "most", "n"])

    found = vectors.mapInArrow(run, "dimension long, high long, low long, most long, n long").groupBy("dimension").agg(
        F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"),
        F.max("most").alias("most"), F.sum("n").alias("n")).orderBy("dimension").collect()
    if not found:
        return 0, [0] * width, 0
    return found[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in found], max(r["most"] for r in found)


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of an array column, with divisor `n`; values are centred before they are multiplied.

    Each task adds up its own products. Then the tasks' rows of the matrix
    meet by row, so the work of each further task is bounded by the matrix.
    """
    width = len(mean)
    schema = "at int, products array<double>"

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["at", "products"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(width))
        for batch in batches:
            for at, products in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), width)):
                total[at] += products
        yield rows(total)

    found = vectors.mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema).collect()
    out = np.zeros((width, width))
    for row in found:
        out[row["at"]] += row["products"]
    return out / max(n, 1)


def whole_vectors(vector: Column, width: int, scale: int) -> Column:
    """Each component times `scale`, rounded down; shorter vectors are filled with zeros."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def whiten(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """Every vector on the leading components of all distinct ones, with variance 1 and no correlation.

    Vectors take part as integers, `scale` times their components rounded
    down. Rows without a vector, or with a null or non-finite component, are
    left out; repeated rows and rows without an id are not. Shorter vectors are
    filled with zeros. One row per vector and component: the id, component
    (from 1, by falling variance), n (distinct vectors), deviation (sum over
    dimensions of the square of n times the vector less the sum of all; a long,
    or a decimal if it may not fit), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened covariance is from the identity).
    Directions without variance give no component, so an empty table, or one
    with a single distinct vector, gives no rows.
    """
    spark = df.sparkSession
    v = df[vector_column]
    kept = df.select(df[id_column].alias("id"), v.alias("v")).where(
        F.col("v").isNotNull() & ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    width = kept.agg(F.max(F.size("v"))).first()[0] or 0
    vectors = kept.select("id", whole_vectors(F.col("v"), width, scale).alias("x"))
    path = work_path(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n, sums, most = _sums(distinct, width) if width else (0, [], 0)
    if most >= LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST / scale}")
    mean = np.array([s / max(n, 1) for s in sums])
    matrix = covariance(distinct, mean, n) if n else np.zeros((0, 0))
    values, axes = leading_components(matrix, components)
    explained, axes = values / max(np.trace(matrix), np.finfo(float).tiny), axes / np.sqrt(values)
    fits = width * (2 * n * most) ** 2 < 2 ** 63
    exact = np.array(sums, dtype=np.int64 if fits else object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list((_matrix(batch.column(0), width) - mean) @ axes), pa.list_(pa.float64()))], names=["w"])

    k = len(values)
    error = 0.0
    if k:
        whitened = distinct.mapInArrow(project, "w array<double>")
        error = float(np.abs(covariance(whitened, np.zeros(k), n) - np.eye(k)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width) if k else np.zeros((0, width))
            if not len(x):
                continue
            deviation = ((x.astype(exact.dtype) * n - exact) ** 2).sum(axis=1)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation[rows], pa.int64() if fits else pa.decimal128(38, 0)),
                 pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = df.schema[id_column].dataType.simpleString()
    return vectors.mapInArrow(place, f"id {kind}, component int, n long, deviation {'long' if fits else 'decimal(38,0)'}, "
                                     "whitened double, explained double, identity_error double") \
        .withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
