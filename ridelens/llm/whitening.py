"""Whitening of embeddings along the leading eigenvectors of their covariance.

The covariance matrix is never built. Spark multiplies it with a few vectors at a time: each
task centres its embeddings first and then adds up their products, so that large means
cost no precision. On the driver, whose share has the size of a few vectors, a
Jacobi-Davidson iteration looks for the eigenvectors:

* Rayleigh-Ritz picks the best approximations within the subspace found so far.
* Each one that is not exact yet is corrected. Its correction equation, projected away from
  everything locked and from itself, is solved by some steps of MINRES. All equations take
  their steps together, so one pass over the data serves them all.
* Approximations are locked in falling order once their residuals reach double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.workspace import materialize

MINRES_STEPS = 4
# The subspace is cut back to its best part when it is this many times wider than what is sought.
WIDEST = 5
MAX_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """Leading components of a table of vectors, with falling variances.

    ``sums`` holds the exact total of every dimension where the entries are whole numbers.
    ``identity_error`` is the largest entry by which the covariance of the whitened vectors
    misses the identity matrix, measured on all of them.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def origin(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and a remainder, so that subtracting it is exact to the last digit."""
        means = [Fraction(s) / self.n for s in self.sums]
        return np.array([float(round(m)) for m in means]), np.array([float(m - round(m)) for m in means])

    def whitened(self, vector: Column) -> Column:
        """The coordinates of a vector along the components, each with variance 1; NULL for NULL."""
        whole, rest = self.origin()
        scaled = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            values = (as_matrix(vectors.drop_null(), len(whole)) - whole - rest) @ scaled
            present = np.asarray(vectors.is_valid())
            ends = np.concatenate([[0], np.cumsum(present)]) * scaled.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()), mask=pa.array(~present))

        return project(vector)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty, and holds only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_length(vectors: DataFrame, vector: Column) -> int:
    """The most frequent length of the usable vectors, the longer one in a tie; 0 for none."""
    lengths = vectors.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


class CentredProducts:
    """Products of the covariance matrix of a stored table ``vector`` with small matrices."""

    def __init__(self, vectors: DataFrame, n: int, whole: np.ndarray, rest: np.ndarray):
        self.vectors, self.n, self.whole, self.rest = vectors, n, whole, rest

    def summed(self, of_matrix, size: int) -> np.ndarray:
        """The sum over all tasks of ``of_matrix(centred vectors)``, an array of ``size`` numbers."""
        whole, rest = self.whole, self.rest

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += of_matrix(as_matrix(batch.column(0), len(whole)) - whole - rest).ravel()
            yield pa.RecordBatch.from_pydict({"place": np.arange(size, dtype=np.int32), "value": total})

        parts = self.vectors.mapInArrow(sums, "place int, value double")
        # One row for each number of the small result, whatever the size of the table.
        rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
        return rows["value"].to_numpy() / self.n

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``matrix``."""
        return self.summed(lambda centred: centred.T @ (centred @ matrix), matrix.size).reshape(matrix.shape)

    def total_variance(self) -> float:
        return float(self.summed(lambda centred: np.array([(centred**2).sum()]), 1)[0])


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal columns of ``others``."""
    known = np.hstack(others)
    kept: list[np.ndarray] = []
    for column in columns.T:
        size = np.linalg.norm(column)
        if not size:
            continue
        column = column / size
        for _ in range(3):
            basis = np.column_stack([known, *kept])
            column = column - basis @ (basis.T @ column)
            left = np.linalg.norm(column)
            if left < 1e-10:
                break
            column = column / left
        else:
            kept.append(column)
    return np.column_stack(kept) if kept else np.zeros((len(columns), 0))


def minres(apply, right: np.ndarray, steps: int) -> np.ndarray:
    """Some steps of MINRES for several symmetric systems at once, one per column of ``right``.

    ``apply`` multiplies each column with its own system's matrix.
    """
    beta = np.linalg.norm(right, axis=0)
    v, v_before = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    x, w, w_before = (np.zeros_like(right) for _ in range(3))
    rest, cos, cos_before, sin, sin_before = beta.copy(), 1.0, 1.0, 0.0, 0.0
    for step in range(steps):
        product = apply(v)
        alpha = (v * product).sum(axis=0)
        following = product - alpha * v - (beta * v_before if step else 0)
        beta_next = np.linalg.norm(following, axis=0)
        # The next Givens rotation of the tridiagonal matrix.
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, beta_next)
        safe = np.where(length > 0, length, 1)
        w, w_before = (v - (sin * alpha + cos_before * cos * beta) * w - sin_before * beta * w_before) / safe, w
        cos_before, cos, sin_before, sin = cos, diagonal / safe, sin, beta_next / safe
        x += np.where(length > 0, cos * rest, 0) * w
        rest = -sin * rest
        v_before, v, beta = v, following / np.where(beta_next > 0, beta_next, 1), beta_next
    return x


def leading_eigenpairs(multiply, width: int, count: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their eigenvectors.

    ``multiply`` is the matrix-free product; ``scale`` bounds the largest eigenvalue.
    """
    precision = width * np.finfo(float).eps
    basis = orthonormal(np.random.default_rng(0).standard_normal((width, count)), np.zeros((width, 0)))
    products = multiply(basis)
    locked, values = np.zeros((width, 0)), []
    for _ in range(MAX_ROUNDS):
        small = basis.T @ products
        ritz, turns = np.linalg.eigh((small + small.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        basis, products = basis @ turns, products @ turns
        sought = min(count - len(values), basis.shape[1])
        residuals = products[:, :sought] - basis[:, :sought] * ritz[:sought]
        residuals -= locked @ (locked.T @ residuals)
        done = np.linalg.norm(residuals, axis=0) <= precision * max(scale / width, ritz[0])
        exact = int(np.argmin(done)) if not done.all() else sought
        locked, values = np.hstack([locked, basis[:, :exact]]), [*values, *ritz[:exact]]
        basis, products = basis[:, exact:], products[:, exact:]
        if len(values) == count:
            return np.array(values), locked
        open_values, open_residuals = ritz[exact:sought], residuals[:, exact:]
        near = basis[:, : sought - exact]
        if basis.shape[1] > WIDEST * count:
            basis, products = basis[:, : 2 * count], products[:, : 2 * count]

        def away(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - near * (near * columns).sum(axis=0)

        corrections = minres(lambda t: away(multiply(away(t)) - away(t) * open_values), away(-open_residuals), MINRES_STEPS)
        new = orthonormal(corrections, locked, basis)
        if not new.shape[1]:
            # Rounding left nothing to correct: go on with the residuals' own directions or new ones.
            fresh = np.random.default_rng(len(values)).standard_normal((width, count))
            new = orthonormal(np.hstack([open_residuals, fresh]), locked, basis)[:, :count]
        if not new.shape[1]:
            # The subspace is the whole space, so its Ritz pairs are the eigenpairs.
            order = slice(None, count - len(values))
            return np.array([*values, *ritz[exact:][order]]), np.hstack([locked, basis[:, order]])
        basis, products = np.hstack([basis, new]), np.hstack([products, multiply(new)])
    raise ArithmeticError(f"only {len(values)} of {count} eigenvectors reached double precision")


def fit(vectors: DataFrame, vector: Column, count: int = 16) -> Whitening | None:
    """Learn the ``count`` leading components from each distinct vector once.

    Every vector must be ``usable`` and all must have one length. Directions without variance
    cannot be scaled to variance 1, so there may be fewer components, down to none for a
    single distinct vector. Returns None for an empty table.
    """
    # Grouping before the shuffle leaves one row a task of a vector that repeats often.
    points = materialize(vectors.select(vector.alias("vector")).distinct(), "distinct-vectors")
    first = points.first()
    if first is None:
        return None
    width = len(first["vector"])
    exact = "decimal(38,0)" if isinstance(first["vector"][0], int) else "double"
    sums = points.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i)).cast(exact)) for i in range(width)]).first()
    n, sums = sums[0], [int(s) if exact != "double" else s for s in sums[1:]]
    start = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    multiply = CentredProducts(points, n, *start.origin())
    total = multiply.total_variance()
    if not total:
        return start
    variances, components = leading_eigenpairs(multiply, width, min(count, width), total)
    real = variances > width * np.finfo(float).eps * variances[0]
    variances, components = variances[real], components[:, real]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, components, variances, total, float(error))
