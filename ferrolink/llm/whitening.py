"""Whitening of embedding vectors by shifted Cholesky QR.

Whitened vectors have uncorrelated components of equal variance. The components come
from the singular values of the centred table, which is far too tall for one machine, so
it is reduced to a small triangular factor first:

- A pass over all rows adds up their outer products. The Cholesky factor of that sum makes
  the columns nearly orthogonal once every row is solved against it. A small shift of
  the diagonal keeps the first factor computable however ill-conditioned the table is.
- A second pass does the same with the solved rows, and a third measures what is left.
- The product of the factors has the same singular values and right singular vectors as
  the table itself, to double precision; the driver takes them from this small matrix.

Entries are put on a whole-number grid first, so that sums and centring are exact in any
order of rows. Each task sends one small matrix, and tasks add these up before the
driver sees the sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ferrolink.session import materialize

GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 32
#: Larger entries would overflow the exact sums of a large table.
LARGEST_ENTRY = float(1 << 30)
#: Tasks that add up the matrices of all others.
ADDING_TASKS = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``axes`` has one column for each component, scaled to unit variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vector: Column) -> Column:
    """Entries as whole numbers of grid steps; null if the vector has an entry without a usable value."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST_ENTRY))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN)
    return F.when(vector.isNotNull() & usable, steps)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def added_up(rows: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of vectors, added up in tasks."""

    def packed(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "width": [total.shape[-1]], "data": [total.tobytes()]})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_matrix(batch.column(0), size))
                total = one if total is None else total + one
        yield from packed(total)

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                one = np.frombuffer(row["data"], dtype=row["kind"]).reshape(-1, row["width"])
                total = one if total is None else total + one
        yield from packed(total)

    schema = "kind string, width long, data binary"
    parts = rows.select(column).mapInArrow(of_rows, schema)
    for tasks in (ADDING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(of_parts, schema)
    row = parts.first()
    return np.frombuffer(row["data"], dtype=row["kind"]).reshape(-1, row["width"])


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (vectors * n - sums) / n


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each upper factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _upper_factor(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper Cholesky factor of a sum of outer products, with the shift that rounding calls for."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit(grid: DataFrame, column: str, size: int, components: int = COMPONENTS) -> Whitening:
    """Components of all vectors of ``grid`` by falling variance; those without variance are left out."""
    first = added_up(grid, column, size, lambda x: np.append(len(x), x.sum(axis=0))[None, :])[0]
    n, sums = int(first[0]), first[1:].copy()

    def gram(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = change(_centred(x, n, sums))
            return rows.T @ rows

        return added_up(grid, column, size, part)

    factors: list[np.ndarray] = []
    spread = gram(lambda rows: rows)
    if not spread.any():
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    for _ in range(2):
        factors.append(_upper_factor(spread, n))
        spread = gram(lambda rows: _solved(rows, factors))
    # The last factor may be singular: a root by eigenvalues exists all the same.
    values, vectors = np.linalg.eigh(spread)
    composed = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ factors[1] @ factors[0]
    _, singular, axes = np.linalg.svd(composed)
    variances = singular**2 / n
    kept = min(components, int((singular > singular[0] * size * np.finfo(float).eps).sum()))
    axes = (axes[:kept] / np.sqrt(variances[:kept, None])).T
    error = np.abs(gram(lambda rows: rows @ axes) / n - np.eye(kept)).max()
    return Whitening(n, sums, axes, variances[:kept] / variances.sum(), float(error))


def _deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance from the mean times the squared number of rows, exactly; None beyond 64 bits."""
    apart = vectors * n - sums
    if np.abs(apart).max() < (2**62 / apart.shape[1]) ** 0.5:
        return (apart * apart).sum(axis=1).tolist()
    exact = (sum(int(a) ** 2 for a in row) for row in apart)
    return [e if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per vector and component its id, ``component`` (from 1, by falling variance) and ``whitened``.

    Every entry c counts as floor(64 * c) + 1000000. Further columns: ``n`` vectors in all,
    ``deviation`` (squared distance from the mean, times n squared, exactly; null beyond 64
    bits), ``explained`` (share of the component in the variance) and ``identity_error``
    (how far the covariance of all whitened vectors is from the identity, at most).

    Left out are null vectors, vectors with null, infinite or undefined entries or entries
    beyond 2^30, and those of another length than most (the longer one on ties). Components
    without variance do not exist, so equal vectors give no rows. Repeated and null ids keep
    their rows; other columns of the input are left out, whatever their names.
    """
    grid = materialize(
        vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x")).filter("x IS NOT NULL AND size(x) > 0"), "vectors_on_grid"
    )
    columns = [F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained", "identity_error"]
    common = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    grid = grid.filter(F.size("x") == size)
    model = fit(grid, "x", size, components) if common else Whitening(0, np.zeros(size, dtype=np.int64), np.zeros((size, 0)), np.zeros(0), 0.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), size)
                values = _centred(x, model.n, model.sums) @ model.axes
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                deviation = pa.array(_deviation(x, model.n, model.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["id", "deviation", "values"])

    schema = StructType([grid.schema["id"], StructField("deviation", LongType()), StructField("values", ArrayType(DoubleType()))])
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        grid.mapInArrow(scored, schema)
        .select("id", "deviation", F.posexplode("values").alias("at", "whitened"))
        .select(
            "*",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.get(shares, "at").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
        .select(*columns)
    )
