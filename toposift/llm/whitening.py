"""PCA whitening of embeddings by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

Each task accumulates the centred scatter matrix of its vectors in one pass, and a tree aggregation
merges these into one matrix whose size depends only on the dimensionality. Its pivoted Cholesky
factor L is then rotated until its columns are orthogonal. Rotations preserve L L', so the squared
column norms are the eigenvalues and the column directions are the principal components. This keeps
the relative accuracy of even tiny eigenvalues, which matters because whitening divides by their
square roots.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.errors import MissingInputError
from toposift.llm.batches import to_list_array
from toposift.llm.vectors import (
    as_matrix,
    filter_complete_vectors,
    most_common_length,
    iter_vector_slices,
)
from toposift.sources.files import HadoopFileSystem
from toposift.sources.scratch import materialize

# Maximum number of partial scatter matrices per merge, including the final merge on the driver.
FAN_IN = 16

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60
_BLOCK_COLUMNS = 16
_MOMENTS_SCHEMA = "n bigint, mean array<double>, scatter array<double>"
_MODEL_SCHEMA = (
    "n bigint, mean array<double>, components array<double>, eigenvalues array<double>, "
    "total_variance double"
)


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (summed outer products of deviations) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        # Shifting by the first row keeps the scatter of a constant dimension at exactly zero.
        shifted = matrix.astype(np.float64) - matrix[0]
        mean = shifted.mean(axis=0)
        shifted -= mean
        return cls(len(matrix), matrix[0] + mean, shifted.T @ shifted)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    def as_row(self) -> pa.Table:
        return pa.table(
            {"n": [self.n], "mean": [self.mean], "scatter": [self.scatter.ravel()]}
        )


def _empty_moments(length: int) -> Moments:
    return Moments(0, np.zeros(length), np.zeros((length, length)))


def _merge_moment_rows(partials: pa.Table, length: int) -> Moments:
    """Merge partial moments in partition order, so that rounding is identical across task retries."""
    rows = zip(*partials.sort_by("part").select(["n", "mean", "scatter"]).columns)
    moments = (
        Moments(
            n.as_py(),
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(length, -1),
        )
        for n, mean, scatter in rows
    )
    return reduce(Moments.merged, moments, _empty_moments(length))


def compute_moments(vectors: DataFrame, length: int) -> Moments:
    """Compute the moments of all complete vectors of this length in one pass, without shuffling them."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            as_matrix(batch["embedding"])
            for batch in iter_vector_slices(batches, length)
        )
        moments = reduce(
            Moments.merged, map(Moments.of, matrices), _empty_moments(length)
        )
        if moments.n:
            yield from moments.as_row().to_batches()

    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return (
            _merge_moment_rows(group, length)
            .as_row()
            .append_column("part", pa.array(key))
        )

    partials = (
        filter_complete_vectors(vectors, length)
        .select("embedding")
        .mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
    )
    partials = materialize(
        partials.withColumn("part", F.spark_partition_id().cast("bigint")), "moments"
    )
    max_partition_id = partials.agg(F.max("part")).first()[0] or 0
    while max_partition_id >= FAN_IN:
        grouped = partials.withColumn("parent", F.expr(f"part div {FAN_IN}")).groupBy(
            "parent"
        )
        partials = grouped.applyInArrow(merge_group, f"{_MOMENTS_SCHEMA}, part bigint")
        max_partition_id //= FAN_IN
    return _merge_moment_rows(partials.toArrow(), length)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L with L L' = scatter and one column per direction of non-zero variance.

    Each step pivots on the dimension with the largest residual variance, so L is lower triangular
    with its rows in pivot order. Residual variance within rounding error is treated as zero.
    """
    residual = scatter.diagonal().copy()
    tolerance = residual * (16 * len(residual) * _EPSILON)
    factor = np.zeros_like(scatter)
    for step in range(len(residual)):
        residual[residual <= tolerance] = 0
        pivot = residual.argmax()
        if not residual[pivot]:
            return factor[:, :step]
        column = scatter[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        factor[:, step] = np.where(residual > 0, column / np.sqrt(residual[pivot]), 0)
        residual -= factor[:, step] ** 2
        residual[pivot] = 0
    return factor


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield all pairs of `count` indices in round-robin rounds of disjoint pairs. `count` must be even."""
    indices = np.arange(count)
    for _ in range(count - 1):
        yield np.stack([indices[: count // 2], indices[::-1][: count // 2]], axis=1)
        indices[1:] = np.roll(indices[1:], 1)


def _has_non_orthogonal_pair(gram: np.ndarray, tolerance: float) -> np.ndarray:
    """Given the Gram matrix of each column group, flag the groups with a non-orthogonal pair."""
    norms = np.sqrt(gram.diagonal(axis1=1, axis2=2))
    thresholds = tolerance * norms[:, :, None] * norms[:, None, :]
    return np.triu(np.abs(gram) > thresholds, 1).any(axis=(1, 2))


def _compute_sweep_rotations(gram: np.ndarray, tolerance: float) -> np.ndarray:
    """Return, for each column group, the product of one Jacobi rotation per non-orthogonal pair."""
    identity = np.broadcast_to(np.eye(gram.shape[1]), gram.shape)
    product = identity
    for pairs in _round_robin_pairs(gram.shape[1]):
        p, q = pairs.T
        gram_pp, gram_qq = gram[:, p, p], gram[:, q, q]
        delta = gram_qq - gram_pp
        twice_gram_pq = 2 * gram[:, p, q]
        needs_rotation = np.abs(twice_gram_pq) > tolerance * np.sqrt(
            np.abs(gram_pp * gram_qq)
        )
        divisor = delta + np.copysign(np.hypot(delta, twice_gram_pq), delta)
        tangent = np.divide(
            twice_gram_pq, divisor, out=np.zeros_like(delta), where=needs_rotation
        )
        cosine = 1 / np.hypot(1, tangent)
        rotation = identity.copy()
        rotation[:, p, p] = rotation[:, q, q] = cosine
        rotation[:, p, q], rotation[:, q, p] = -cosine * tangent, cosine * tangent
        gram = rotation @ gram @ rotation.swapaxes(1, 2)
        product = rotation @ product
    return product


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns of `factor` with pairwise Jacobi rotations.

    Columns are processed in blocks. The rotations for each pair of blocks are accumulated into one
    small matrix and applied together, which avoids a pass over a wide factor for every rotation.
    """
    (length, n_columns), tolerance = factor.shape, 4 * np.sqrt(len(factor)) * _EPSILON
    n_blocks = 2 * math.ceil(n_columns / (2 * _BLOCK_COLUMNS))
    columns = np.zeros((n_blocks * _BLOCK_COLUMNS, length))
    columns[:n_columns] = factor.T
    blocks = columns.reshape(n_blocks, _BLOCK_COLUMNS, length)
    for _ in range(_MAX_SWEEPS):
        converged = True
        for pairs in _round_robin_pairs(n_blocks):
            groups = blocks[pairs].reshape(len(pairs), -1, length)
            gram = groups @ groups.swapaxes(1, 2)
            needs_rotation = _has_non_orthogonal_pair(gram, tolerance)
            if needs_rotation.any():
                rotated = (
                    _compute_sweep_rotations(gram[needs_rotation], tolerance)
                    @ groups[needs_rotation]
                )
                blocks[pairs[needs_rotation]] = rotated.reshape(
                    -1, 2, _BLOCK_COLUMNS, length
                )
                converged = False
        if converged:
            return columns[:n_columns].T
    raise ArithmeticError(f"the rotations have not settled after {_MAX_SWEEPS} sweeps")


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm `components` as columns, by descending `eigenvalues` of the population covariance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top `n_components` principal components (all by default) on the valid vectors.

    A vector is valid if it has the most common length and only finite elements. Duplicate rows are
    counted every time, and ids and other columns are ignored. Zero-variance directions are dropped,
    so fewer than two distinct vectors give no components. Each component's largest-magnitude element
    is positive; components with equal eigenvalues form an arbitrary basis of their eigenspace.
    """
    moments = compute_moments(vectors, most_common_length(vectors))
    rotated = one_sided_jacobi(pivoted_cholesky(moments.scatter))
    norms = np.linalg.norm(rotated, axis=0)
    top_indices = np.argsort(-norms, kind="stable")[:n_components]
    components = rotated[:, top_indices] / norms[top_indices]
    needs_sign_flip = components.max(axis=0, initial=0) < -components.min(
        axis=0, initial=0
    )
    components[:, needs_sign_flip] *= -1
    divisor = max(moments.n, 1)
    variances = norms[top_indices] ** 2 / divisor, moments.scatter.trace() / divisor
    return WhiteningModel(moments.n, moments.mean, components, *variances)


def write_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save a model as a single Parquet row, so that new vectors can be given the same projection.

    `components` is flattened in row-major order. Fails if the folder already exists.
    """
    fields = {**vars(model), "components": model.components.ravel()}
    row = pa.table({name: [value] for name, value in fields.items()})
    spark.createDataFrame(row, _MODEL_SCHEMA).write.parquet(folder)


def read_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model saved by `write_whitening`. The round trip is bit-exact."""
    if not HadoopFileSystem(spark, folder).matches_any(f"{folder}/*.parquet"):
        raise MissingInputError(f"{folder} holds no whitening model")
    n, *arrays, total_variance = (
        spark.read.schema(_MODEL_SCHEMA).parquet(folder).toArrow().columns
    )
    mean, flat_components, eigenvalues = (
        column[0].values.to_numpy() for column in arrays
    )
    components = flat_components.reshape(len(mean), len(eigenvalues))
    return WhiteningModel(
        n[0].as_py(), mean, components, eigenvalues, total_variance[0].as_py()
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, name: str = "whitened"
) -> DataFrame:
    """Return the valid rows with their unit-variance projection onto the components in column `name`.

    An existing column of that name is replaced and all others are kept. No shuffle is needed.
    """
    # Matmul rounding depends on memory layout, so use the same layout for fitted and loaded models.
    projection = np.ascontiguousarray(model.components / np.sqrt(model.eigenvalues))
    mean = model.mean

    def project(embeddings: pa.Array) -> pa.Array:
        centred = (
            embeddings.flatten().to_numpy().reshape(len(embeddings), len(mean)) - mean
        )
        offsets = np.arange(len(embeddings) + 1) * projection.shape[1]
        return to_list_array((centred @ projection).ravel(), offsets)

    # Mark the UDF nondeterministic so that Catalyst evaluates it once rather than per reference.
    projected = F.arrow_udf(project, "array<double>").asNondeterministic()("embedding")
    return filter_complete_vectors(vectors, len(mean)).withColumn(name, projected)


def max_covariance_error(
    whitened: DataFrame, model: WhiteningModel, name: str = "whitened"
) -> float:
    """Return the largest absolute difference between the whitened covariance and the identity matrix."""
    n_components = len(model.eigenvalues)
    moments = compute_moments(
        whitened.select(F.col(name).alias("embedding")), n_components
    )
    return float(
        np.abs(moments.scatter / max(moments.n, 1) - np.eye(n_components)).max(
            initial=0
        )
    )
