"""Whitening of embeddings by spectrum slicing.

Spark sums the vectors and their centred products exactly, in whole numbers, so
the covariance does not depend on the order of the rows. Its leading eigenvalues
are then isolated one by one: an LDL^T factorisation of the covariance minus a
shift has as many negative pivots as there are eigenvalues below the shift, and
those counts tell which eigenvalue an interval holds. Rayleigh quotient iteration
finishes each one within its interval. Only sums as large as the covariance
matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import free_name, prepare

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
EXACT = "decimal(38, 0)"


def grid_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and those vectors on a grid of whole numbers.

    Unusable are null and empty vectors and those with a null or non-finite entry.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.append(0, np.cumsum(~np.isfinite(flat)))
    ends = np.cumsum(sizes)
    usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    widths = np.unique(sizes[usable])
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {widths.tolist()}")
    scaled = np.floor(SCALE * flat[np.repeat(usable, sizes)])
    if scaled.size and np.abs(scaled).max() >= 2 ** 62:
        raise ValueError("a vector's entry is too large for a 64-bit number")
    return usable, scaled.astype(np.int64).reshape(-1, widths.sum() or 1) + OFFSET


def _exact(rows: np.ndarray, power: int) -> np.ndarray:
    """The rows as doubles if sums of their powers stay exact, else as Python's whole numbers."""
    largest = max(abs(int(rows.max())), abs(int(rows.min())))
    return rows.astype(np.float64 if largest ** power * len(rows) < 2 ** 53 else object)


def _summed(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray],
            kind: str = EXACT) -> dict[tuple[int, int], int | float]:
    """Sums over all usable vectors of an array of measurements, by its width and place.

    Each task adds up its rows first, so a task sends one array however many rows it has.
    """
    whole = kind == EXACT

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = grid_rows(batch.column(0))[1]
            if len(rows):
                found = measure(rows)
                if whole:
                    found = (found if found.dtype == object else found.astype(np.int64)).astype(object)
                total[rows.shape[1]] = total.get(rows.shape[1], 0) + found
        for width, found in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), width), pa.int32()), pa.array(range(len(found)), pa.int32()),
                 pa.array([Decimal(int(x)) for x in found], pa.decimal128(38, 0)) if whole
                 else pa.array(found)], names=["width", "place", "value"])

    sums = (vectors.select(column).mapInArrow(add, f"width int, place int, value {kind}")
            .groupBy("width", "place").agg(F.sum("value").alias("value")).collect())
    return {(x["width"], x["place"]): int(x["value"]) if whole else x["value"] for x in sums}


def below(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix below ``shift``.

    Counts the negative pivots of the factorisation of matrix - shift * I. Pivots
    are the largest left, single or in pairs, which keeps their signs right.
    """
    a = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(a):
        diagonal, size = np.abs(np.diagonal(a)), np.abs(a)
        i, j = np.unravel_index(np.argmax(size), a.shape)
        if not size[i, j]:
            break
        if diagonal.max() >= 0.6404 * size[i, j]:
            pivot = [int(np.argmax(diagonal))]
        else:
            pivot = [int(i), int(j)]
        block = a[np.ix_(pivot, pivot)]
        if len(pivot) == 2:
            negative += 1  # the off-diagonal entry dominates, so the signs differ
        else:
            negative += int(block[0, 0] < 0)
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return negative


def _refine(matrix: np.ndarray, start: float, found: np.ndarray, rng: np.random.Generator
            ) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors found before."""
    def direction(v: np.ndarray) -> np.ndarray:
        for _ in range(2):  # once more removes what rounding left
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    identity, scale = np.eye(len(matrix)), np.abs(matrix).max()
    vector, value = direction(rng.standard_normal(len(matrix))), start
    best = np.inf
    for step in range(40):
        try:
            vector = direction(np.linalg.solve(matrix - value * identity, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            value += np.finfo(float).eps * scale
            continue
        if step < 2:  # the first steps keep the shift, so that they settle in its interval
            continue
        value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error >= best / 2 and best < 1e-12 * scale * len(matrix):
            break
        best = min(best, error)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above rounding, falling, and their unit vectors as rows."""
    width = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if width else 0.0
    least = 4 * width * np.finfo(float).eps * top
    cuts: dict[float, int] = {top + least: 0}  # shift: eigenvalues from there up

    def above(shift: float) -> int:
        if shift not in cuts:
            cuts[shift] = width - below(matrix, shift)
        return cuts[shift]

    count = min(most, above(least)) if top else 0
    values, vectors, rng = np.zeros(count), np.zeros((count, width)), np.random.default_rng(0)
    for k in range(count):
        while True:
            low = max(x for x, n in cuts.items() if n > k)
            high = min(x for x, n in cuts.items() if n <= k)
            middle, close = (low + high) / 2, high - low <= 2 * least
            if close or above(low) - above(high) == 1:
                value, vector = _refine(matrix, middle, vectors[:k], rng)
                if close or low <= value <= high:
                    break
            above(middle)
        if above(value + 2 * least) > k or above(value - 2 * least) <= k:
            raise ArithmeticError(f"eigenvalue {k + 1} could not be certified")
        values[k], vectors[k] = value, vector
    return values, vectors


@dataclass
class Whitening:
    """What a fit over all usable vectors found."""

    rows: int
    centre: np.ndarray      # whole part of the mean on the grid
    excess: list[int]       # sum of the vectors minus rows * centre
    values: np.ndarray      # eigenvalues, falling
    vectors: np.ndarray     # a unit vector for each of them
    explained: np.ndarray   # each eigenvalue's share of the variance
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of vectors on the grid."""
        mean = np.array([x / self.rows for x in self.excess])
        return ((rows - self.centre) - mean) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distance from the mean times the squared number of rows, exactly."""
        apart = rows - self.centre
        largest = max(int(np.abs(apart).max()), 1) * self.rows + max(map(abs, self.excess))
        if largest > isqrt(2 ** 62 // apart.shape[1]):
            apart = apart.astype(object)
        apart = apart * self.rows - np.array(self.excess, apart.dtype)
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, column: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """Fit on every usable vector; None if there is none.

    Vectors of different lengths fail the fit.
    """
    prepare(vectors.sparkSession)
    sums = _summed(vectors, column, lambda x: np.append(_exact(x, 1).sum(axis=0), len(x)))
    widths = {width for width, _ in sums}
    if not widths:
        return None
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(widths)}")
    width = widths.pop()
    n = sums[width, width]
    centre = np.array([sums[width, i] // n for i in range(width)])
    excess = [sums[width, i] % n for i in range(width)]
    upper = np.triu_indices(width)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = _exact(rows - centre, 2)
        return (centred.T @ centred)[upper]

    found = _summed(vectors, column, products)
    covariance = np.zeros((width, width))
    for place, (i, j) in enumerate(zip(*upper, strict=True)):
        # The centre is a whole number; this takes out what it leaves of the mean.
        covariance[i, j] = covariance[j, i] = (n * found[width, place] - excess[i] * excess[j]) / n ** 2
    values, directions = leading_eigenpairs(covariance, components)
    fit = Whitening(n, centre, excess, values, directions, values / max(np.trace(covariance), 1e-300))
    if len(values):
        k = len(values)

        def spread(rows: np.ndarray) -> np.ndarray:
            white = fit.project(rows)
            return np.append(white.sum(axis=0), white.T @ white)

        total = _summed(vectors, column, spread, "double")
        mean = np.array([total[width, i] for i in range(k)]) / n
        square = np.array([total[width, k + i] for i in range(k * k)]).reshape(k, k) / n
        fit.identity_error = float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())
    return fit


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding",
           into: str = "white") -> DataFrame:
    """Keep the usable vectors and add ``into``: struct<deviation, whitened>."""
    @F.arrow_udf(f"struct<deviation: {EXACT}, whitened: array<double>>")
    def project(lists: pa.Array) -> pa.Array:
        usable, rows = grid_rows(lists)
        place = pa.array(np.cumsum(usable) - 1, mask=~usable)
        if not len(rows):
            return pa.nulls(len(usable), pa.struct([("deviation", pa.decimal128(38, 0)),
                                                    ("whitened", pa.list_(pa.float64()))]))
        white = fit.project(rows)
        found = pa.StructArray.from_arrays(
            [pa.array(map(Decimal, fit.deviations(rows)), pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1],
                                      white.ravel())], names=["deviation", "whitened"])
        return found.take(place)

    # Nondeterministic, so that the filter and the fields share one run of it.
    return (vectors.withColumn(into, project.asNondeterministic()(F.col(column)))
            .where(F.col(into).isNotNull()))


def whitened_components(vectors: DataFrame, column: str = "embedding", row_id: str = "vec_id",
                        components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and leading component of all of them.

    Null and empty vectors and those with a null or non-finite entry are left
    out; a null id stays null, repeated rows count each and other columns are
    ignored. Directions without variance cannot be whitened and give no
    component, so equal vectors, or a single one, give no rows; nor does an
    empty table. ``deviation`` is null where it does not fit 64 bits;
    ``exact_deviation`` always has it.
    """
    source = vectors.select(F.col(row_id).alias("vec_id"), F.col(column).alias("vector"))
    schema = ("component int, n bigint, deviation bigint, whitened double, explained double,"
              " identity_error double, exact_deviation decimal(38, 0)")
    fit = fit_whitening(source, "vector", components)
    if fit is None or not len(fit.values):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return source.select("vec_id").limit(0).join(empty, F.lit(True))
    shares = F.array(*[F.lit(float(x)) for x in fit.explained])
    white = free_name(source, "white")
    return (whiten(source, fit, "vector", white)
            .select("vec_id", F.col(f"{white}.deviation").alias("exact_deviation"),
                    F.posexplode(f"{white}.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(fit.rows).cast("bigint").alias("n"),
                    F.expr("try_cast(exact_deviation as bigint)").alias("deviation"), "whitened",
                    shares[F.col("place")].alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error"), "exact_deviation"))


def whiten_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened leading components of all vectors of ``embeddings``."""
    return whitened_components(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
