"""Whitening vectors: uncorrelated components of variance one, by shifted Cholesky QR and the SVD of the small factor.

The covariance itself is never decomposed, as that would lose half of the
digits of weak components. Instead the centred rows A are split into Q R with
orthogonal Q. A pass over the table gives the Gram matrix of the rows as
orthogonalised so far, and its Cholesky factor orthogonalises them further.
Only sums and matrices as wide as a vector reach the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, stored

COMPONENTS = 16
_PASSES = 3  # one with a shift, which always has a Cholesky factor, and two that bring Q to double precision
_DEPENDENT = 1e-10  # what is left of a column of Q that depends on those before it


@dataclass(frozen=True)
class Whitening:
    """Rows of `components` are unit vectors by falling variance; identity_error says how far the fitted rows are from white."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n @ self.components.T / np.sqrt(self.variances)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of part(rows) over all batches of rows, flat. Each task sends one number for each cell, summed by Spark."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(work, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def orthogonalised(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q of rows = Q factor, column by column; the factor is upper triangular. Dependent columns are 0."""
    q = np.zeros_like(rows)
    for j in np.flatnonzero(factor.diagonal()):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / factor[j, j]
    return q


def cholesky_factor(gram: np.ndarray, least: float) -> np.ndarray:
    """Upper triangular R with gram = R'R. Columns of which no more than `least` is left get an empty row."""
    rest, factor = gram.copy(), np.zeros_like(gram)
    for j in range(len(gram)):
        if rest[j, j] > least:
            factor[j, j:] = rest[j, j:] / np.sqrt(rest[j, j])
            rest[j:, j:] -= np.outer(factor[j, j:], factor[j, j:])
    return factor


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The strongest components of vectors, one column of long arrays of one length. None for an empty table.

    Integers keep the mean exact, however far it is from 0. Directions in
    which nothing varies are no components, so there may be fewer than `most`.
    """
    sums = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    width, factors = len(sums), []

    def gram(rows: np.ndarray) -> np.ndarray:
        q = (n * rows - sums) / n / np.sqrt(n)
        for factor in factors:
            q = orthogonalised(q, factor)
        return q.T @ q

    composed = np.eye(width)
    for step in range(_PASSES):
        found = _summed(vectors, gram, "double").reshape(width, width)
        if step == 0:
            total = float(found.trace())
            found = found + np.eye(width) * 11 * width * (n + width + 1) * np.finfo(float).eps / 2 * np.linalg.norm(found, 2)
        factors.append(cholesky_factor(found, _DEPENDENT if step else 0.0))
        composed = factors[-1] @ composed
    _, spread, components = np.linalg.svd(composed)
    kept = min(most, int(np.count_nonzero(factors[-1].diagonal())))
    model = Whitening(n, sums, components[:kept], spread[:kept] ** 2, total, 0.0)
    if not kept:
        return model

    def white_gram(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows)
        return white.T @ white / n

    error = np.abs(_summed(vectors, white_gram, "double").reshape(kept, kept) - np.eye(kept)).max()
    return Whitening(n, sums, model.components, model.variances, total, float(error))


def whitened(points: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """points with `white`, the array of the vector's components, and `deviation`, the exact sum of (n x - sums)^2.

    deviation is NULL beyond the range of a long.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch.column(place))
                gap = model.n * rows - model.sums
                too_large = (gap.astype(float) ** 2).sum(axis=1) > 9.2e18
                white = model.apply(rows)
                starts = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(starts, white.ravel()), pa.array((gap * gap).sum(axis=1), mask=too_large)],
                    [*batch.schema.names, "white", "deviation"])

    place = points.columns.index(vector)
    new = [T.StructField("white", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    return points.mapInArrow(work, T.StructType([*points.schema.fields, *new]))


def usable(vector: Column) -> Column:
    """Whether the vector is there, not empty, and all its entries are finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened components, fitted to the different embeddings in steps of 1/64.

    Copies count once in the fit, but every row gets its components. Vectors
    of another length than most have none.
    """
    vector = F.col("embedding").cast("array<double>")
    steps = F.transform(vector, lambda c: F.floor(c * 64) + 1_000_000)
    found = read_table(spark, tables_dir, "embeddings").where(usable(vector)).select("vec_id", steps.alias("steps"))
    common = found.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), "width").first()
    points = stored(found.where(F.size("steps") == (common["width"] if common else 0)))
    model = fit_whitening(stored(points.select("steps").distinct()))
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitened(points, "steps", model).select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
