"""Whitening components of a vector table by shifted CholeskyQR.

The centred rows Y are orthogonalised without being moved: each pass sums
their Gram matrix, one small matrix per task, factors it with a small shift on
the diagonal, and the next pass sees the rows behind a triangular solve with
the factors so far. The factors compose to R with Y = QR, and the singular
vectors of R are the components. R never squares the condition number of Y, so
they are right to double precision, for nearly dependent dimensions too.

Components are fitted to each distinct vector once; every sound row is then
projected, copies included. Vectors that are null or hold null or non-finite
components take no part, nor do those of another length than most. Directions
without any variance have no component, so a table whose vectors are all equal,
or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orthogonal enough to stop; a handful of passes reaches it from any condition number.
TOLERANCE = 1e-13
PASSES = 8


def usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the commonest length (of several, the longest)."""
    lengths = vectors.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("rows"))
    best = lengths.agg(F.max(F.struct("rows", "length"))["length"]).first()[0]
    return vectors.where(F.size("v") == F.lit(best))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inverse(upper)`` for an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(upper.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all changed rows: tasks add up their rows, then their matrices."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(_rows(batch.column("v")))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype=np.int32), "products": list(total)})

    def add(group: pa.Table) -> pa.Table:
        total = _rows(group["products"].combine_chunks()).sum(0)
        return pa.table({"row": group["row"][:1], "products": pa.array([total])})

    schema = "row int, products array<double>"
    sums = vectors.select("v").mapInArrow(per_task, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([r.products for r in sorted(sums.collect())])


@dataclass(frozen=True)
class Whitening:
    """Fitted components. ``sums`` and ``count`` are those of the distinct vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray  # eigenvalues of the covariance, falling
    vectors: np.ndarray  # a component per column
    trace: float

    def project(self, rows: np.ndarray, k: int) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.vectors[:, :k] / np.sqrt(self.values[:k])


def fit(distinct: DataFrame) -> Whitening | None:
    """The whitening of a table of distinct integer vectors ``v`` of one length; None without variance."""
    totals = distinct.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("rows"))
    totals = sorted(totals.collect())
    if not totals:
        return None
    count, sums = totals[0].rows, np.array([t.total for t in totals], np.int64)
    mean, size = sums / count, len(sums)
    factor = np.eye(size)
    products = gram(distinct, lambda rows: rows - mean)
    trace = float(np.trace(products)) / count
    if not trace:
        return None
    # The first shift keeps the factor defined for any rows, the later ones only for rows without extent.
    eps = np.finfo(float).eps
    shift = min(11 * size * (count + size + 1) * eps, 1e-3)
    for _ in range(PASSES):
        shift *= np.linalg.norm(products, 2)
        factor = np.linalg.cholesky(products + shift * np.eye(size)).T @ factor
        shift = 4 * size * eps
        products = gram(distinct, lambda rows, factor=factor: solve_right(rows - mean, factor))
        # A projection is its own square: orthonormal columns, or none where rows have no extent.
        if np.abs(products @ products - products).max() < TOLERANCE * size:
            break
    scale, turn = np.linalg.eigh(products)
    last = np.sqrt(np.maximum(scale, 0))[:, None] * turn.T
    _, extents, components = np.linalg.svd(last @ factor)
    sound = extents > extents[0] * size * np.finfo(float).eps * 16
    return Whitening(count, sums, extents[sound] ** 2 / count, components[sound].T, trace)


def identity_error(distinct: DataFrame, model: Whitening, k: int) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at its worst entry."""
    whitened = gram(distinct, lambda rows: model.project(rows, k)) / model.count
    return float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten(vectors: DataFrame, stage: Callable[[DataFrame], DataFrame], k: int = 4) -> DataFrame:
    """``vec_id, component, whitened, explained, n, deviation, identity_error`` of each row's first k components.

    ``vectors`` has ``vec_id`` and the integer vector ``v``; ``stage`` writes a table and returns it.
    ``deviation`` is the squared distance from the mean times n squared, exact.
    """
    schema = "vec_id long, squares long, crossed long, whitened array<double>"
    columns = ["vec_id", "component", "whitened", "explained", "n", "deviation", "identity_error"]
    vectors = usual_length(vectors)
    distinct = stage(vectors.select("v").distinct())
    model = fit(distinct)
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, whitened double, explained double, n long, deviation decimal(38,0), identity_error double"
        )
    k = min(k, len(model.values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            projected = model.project(whole.astype(np.float64), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((whole * whole).sum(1)), pa.array(whole @ model.sums), pa.array([*projected], pa.list_(pa.float64()))],
                ["vec_id", "squares", "crossed", "whitened"],
            )

    n = F.lit(model.count).cast("decimal(38,0)")
    squared_sums = F.lit(str(sum(int(s) ** 2 for s in model.sums))).cast("decimal(38,0)")
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    explained = F.array(*[F.lit(float(v) / model.trace) for v in model.values[:k]])
    return (
        vectors.select("vec_id", "v").mapInArrow(run, schema)
        .select(
            "vec_id", F.posexplode("whitened").alias("at", "whitened"), F.lit(model.count).cast("long").alias("n"),
            # sum((n*x - S)^2) = n*n*sum(x^2) - 2*n*sum(x*S) + sum(S^2)
            (n * (n * exact("squares") - exact("crossed") * 2) + squared_sums).cast("decimal(38,0)").alias("deviation"),
            F.lit(identity_error(distinct, model, k)).alias("identity_error"),
        )
        .withColumns({"component": F.col("at") + 1, "explained": F.get(explained, F.col("at"))})
        .select(*columns)
    )
