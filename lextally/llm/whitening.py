"""Whitening embeddings along their leading principal components.

Vectors are rounded to whole steps, and each distinct one counts once in the covariance.
Its leading eigenvalues are found by spectrum slicing: the signs of the pivots of
``covariance - shift * I = L D Lᵀ`` tell how many eigenvalues lie above the shift. Halving
a range by such counts isolates one eigenvalue, Rayleigh quotient iteration then converges
to it within a few steps, and the counts around it prove which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.llm.staging import stored
from lextally.sources.tables import read_table

#: Steps per unit that vector entries are rounded down to.
STEPS = 256
COMPONENTS = 4

# Below this share of its column's largest entry, a single pivot would grow errors; a pair
# of rows is taken then, which has one eigenvalue of either sign.
_SINGLE_PIVOT = (1 + 17**0.5) / 8
_BLOCK_ROWS = 4096


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while left.any():
        single = np.abs(np.diag(left))
        pairs = np.abs(np.tril(left, -1))
        pivot = [int(single.argmax())]
        if single.max() < _SINGLE_PIVOT * pairs.max():
            pivot = list(map(int, np.unravel_index(pairs.argmax(), pairs.shape)))
            above += 1
        else:
            above += left[pivot[0], pivot[0]] > 0
        rest = np.delete(np.arange(len(left)), pivot)
        column = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - column @ np.linalg.solve(left[np.ix_(pivot, pivot)], column.T)
    return int(above)


def _eigenvector(matrix: np.ndarray, near: float, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue close to ``near`` and its vector, orthogonal to those ``found``."""

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4e-16 * size) * np.eye(len(matrix)), vector)
        for _ in range(2):
            for other in found:
                vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
        return vector

    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for _ in range(4):
        vector = step(near, vector)
    value, error = vector @ matrix @ vector, np.inf
    while True:
        better = step(value, vector)
        quotient = better @ matrix @ better
        left = np.linalg.norm(matrix @ better - quotient * better)
        if not left < error / 2:
            return value, vector
        value, vector, error = quotient, better, left


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit
    eigenvectors as rows. Directions without variance are left out, so there may be fewer."""
    size = float(np.abs(covariance).sum(axis=1).max(initial=0))
    none, least = len(covariance) * 1e-15 * size, 1e-14 * size
    values, vectors = [], []
    count = min(count, eigenvalues_above(covariance, none) if size else 0)
    for number in range(1, count + 1):
        low, high = none, 1.001 * size
        above_low, above_high = eigenvalues_above(covariance, low), 0
        while True:
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= least:
                value, vector = _eigenvector(covariance, (low + high) / 2, vectors, size)
                if low < value <= high:
                    break
                # Equal eigenvalues can't be told apart, nor do they need to be.
                if high - low <= least and low - 4 * least <= value <= high + 4 * least:
                    break
                if high - low <= least:
                    raise ArithmeticError(f"no eigenvalue found between {low} and {high}")
            middle = (low + high) / 2
            above = eigenvalues_above(covariance, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(covariance))


def _whole(steps: pa.Array) -> np.ndarray:
    return steps.flatten().to_numpy().reshape(len(steps), -1)


def _products(centre: np.ndarray):
    """Sums of products of centred entries: one row per task and dimension. They are whole
    numbers, so their sums don't depend on the order while they stay below 2**53."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            for first in range(0, batch.num_rows, _BLOCK_ROWS):
                rows = (_whole(batch["steps"].slice(first, _BLOCK_ROWS)) - centre).astype(float)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))],
            ["row", "products"],
        )

    return multiply


def _sound_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be whitened, with its entries as whole ``steps``."""
    entry = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(entry & (F.size("embedding") > 0))
    length = F.size("embedding")
    common = sound.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").first()
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return sound.where(length == (common["n"] if common else 0)).select("vec_id", steps.alias("steps"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``embedding``; other columns are
    ignored) and leading component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean in
    steps, times ``n`` squared), ``whitened`` (the centred vector along the component, over
    its standard deviation), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened distinct vectors are from unit covariance).

    A vector that is null or empty, holds null or non-finite entries, or hasn't the length
    that most have is left out. Repeated rows all get a result, but weigh once. Components
    without variance can't be whitened: equal vectors alone, or an empty table, give no
    rows. A ``deviation`` beyond 64 bits is null."""
    spark = vectors.sparkSession
    rows = stored(_sound_vectors(vectors), "whitening-steps")
    fit = stored(rows.select("steps").distinct(), "whitening-distinct")
    n = fit.count()
    entries = fit.select(F.posexplode("steps").alias("at", "x"))
    sums = entries.groupBy("at").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()
    # The mean is a whole centre and a rest of at most half a step, so nothing cancels.
    centre = np.array([round(int(s.total) / n) for s in sums], np.int64)
    rest = np.array([int(s.total) - n * int(c) for s, c in zip(sums, centre)], np.int64)
    covariance = np.zeros((len(centre), len(centre)))
    if n:
        parts = fit.mapInArrow(_products(centre), "row INT, products ARRAY<DOUBLE>")
        cells = parts.select("row", F.posexplode("products").alias("column", "product"))
        for cell in cells.groupBy("row", "column").agg(F.sum("product").alias("product")).toLocalIterator():
            covariance[cell.row, cell.column] = cell.product / n
        covariance -= np.outer(rest / n, rest / n)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)[:, None]

    def project(steps: pa.Array) -> pa.Array:
        away = _whole(steps) - centre if len(steps) else np.zeros((0, len(centre)), np.int64)
        whitened = (away - rest / n) @ scaled.T
        fits = ((n * away.astype(float) - rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        deviation = ((n * np.where(fits[:, None], away, 0) - rest) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(deviation, mask=~fits), pa.array(list(whitened), pa.list_(pa.float64()))], ["deviation", "whitened"]
        )

    if not len(values):
        return spark.createDataFrame(
            [], "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
        )
    projected = F.arrow_udf(project, "deviation BIGINT, whitened ARRAY<DOUBLE>")("steps").alias("p")
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    found = fit.select(projected).select(*(F.col("p.whitened")[i].alias(f"w{i}") for i in range(len(values))))
    found = found.agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))

    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values))
    return (
        rows.select("vec_id", projected)
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("at")].alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
