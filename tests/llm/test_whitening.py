import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted
from tests.support import make_df, sample_data_dir, collect_tuples
from toposift.errors import MissingInputError
from toposift.llm import queries, vectors, whitening
from toposift.llm.whitening import (
    fit_whitening,
    max_covariance_error,
    one_sided_jacobi,
    pivoted_cholesky,
    read_whitening,
    whiten,
    write_whitening,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 1.0, 2.0],
    [1.0] * 9000,
]


def make_embeddings(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", enumerate(rows))


@pytest.mark.parametrize(
    ("length", "rank"), [(1, 1), (2, 2), (7, 7), (40, 40), (30, 5), (3, 0)]
)
def test_jacobi_on_cholesky_factor_recovers_eigenvalues_and_eigenvectors(length, rank):
    basis = np.random.default_rng(length).normal(size=(length, rank))
    scatter = basis @ basis.T
    factor = pivoted_cholesky(scatter)
    pivots = np.abs(factor).argmax(axis=0)
    assert factor.shape == (length, rank) and not np.triu(factor[pivots], 1).any()

    rotated = one_sided_jacobi(factor)
    squared_norms = (rotated**2).sum(axis=0)
    assert np.sort(squared_norms) == pytest.approx(
        np.linalg.eigvalsh(scatter)[length - rank :]
    )
    assert scatter @ rotated == pytest.approx(rotated * squared_norms, abs=1e-9)


def test_eigenvalues_keep_relative_accuracy_across_30_orders_of_magnitude():
    scales = np.array([1e-10, 1e5, 1.0])
    correlation = np.array([[1, 0.5, 0.1], [0.5, 1, 0.2], [0.1, 0.2, 1]])
    rotated = one_sided_jacobi(pivoted_cholesky(correlation * np.outer(scales, scales)))
    determinant = np.linalg.det(correlation) * scales.prod() ** 2
    assert (rotated**2).sum(axis=0).prod() == pytest.approx(
        determinant, rel=1e-12, abs=0
    )


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(1, 2, 150), np.repeat([1.0, 4.0], 50), np.logspace(-5, 0, 33)],
    ids=["close together", "equal", "a single column in its block"],
)
def test_jacobi_orthogonalizes_columns_across_blocks(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(150, len(spectrum))))
    scatter = basis * spectrum @ basis.T
    rotated = one_sided_jacobi(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    assert np.sort(norms**2) == pytest.approx(spectrum, rel=1e-9)
    assert (
        np.abs((rotated / norms).T @ (rotated / norms) - np.eye(len(spectrum))).max()
        < 1e-13
    )
    assert np.abs(rotated @ rotated.T - scatter).max() < 1e-13


def test_small_eigenvalues_keep_relative_accuracy_across_blocks():
    rng = np.random.default_rng(3)
    correlation = np.corrcoef(rng.normal(size=(90, 400)))
    scales = rng.permutation(np.logspace(-10, 5, 90))
    rotated = one_sided_jacobi(pivoted_cholesky(correlation * np.outer(scales, scales)))
    inverse = np.linalg.inv(correlation) / np.outer(scales, scales)
    smallest = np.sort((rotated**2).sum(axis=0))[:3]
    assert 1 / smallest == pytest.approx(
        np.linalg.eigvalsh(inverse)[::-1][:3], rel=1e-11
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 40])
def test_reloaded_model_whitens_new_vectors_identically(spark, output, n_vectors):
    matrix = np.random.default_rng(4).normal(size=(50, 5)).tolist()
    model = fit_whitening(make_embeddings(spark, matrix[:n_vectors]), 3)
    with pytest.raises(MissingInputError):
        read_whitening(spark, output)
    write_whitening(spark, model, output)
    loaded_model = read_whitening(spark, output)
    holdout_df = make_embeddings(spark, matrix[40:])
    assert all(
        np.array_equal(value, vars(loaded_model)[name])
        for name, value in vars(model).items()
    )
    assert collect_tuples(whiten(holdout_df, loaded_model)) == collect_tuples(
        whiten(holdout_df, model)
    )


def test_tree_aggregation_with_large_mean_matches_direct_eigendecomposition(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(vectors, "SLICE_ENTRIES", 60)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e7
    matrix[::3] = matrix[0]
    df = make_embeddings(spark, matrix.tolist()).repartition(7)
    model = fit_whitening(df, 4)

    eigenvalues, components = np.linalg.eigh(np.cov(matrix.T, bias=True))
    assert model.n == 400 and model.explained == pytest.approx(
        eigenvalues[::-1][:4] / eigenvalues.sum()
    )
    expected = (
        (matrix - matrix.mean(axis=0))
        @ components[:, ::-1][:, :4]
        / eigenvalues[::-1][:4] ** 0.5
    )
    result = np.array(
        [row["whitened"] for row in collect_sorted(whiten(df, model), "vec_id")]
    )
    assert result == pytest.approx(
        expected * np.sign(expected[1] * result[1]), abs=1e-6
    )
    assert max_covariance_error(whiten(df, model), model) < 1e-7
    assert max_covariance_error(
        whiten(df.filter("vec_id % 3 = 0"), model), model
    ) == pytest.approx(1)


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    valid_vectors = [
        [1.0, 0.0, 0.1],
        [-1.0, 0.0, 0.1],
        [0.0, 1.0, 0.1],
        [0.0, -1.0, 0.1],
    ]
    df = make_embeddings(spark, valid_vectors * 2 + INVALID_EMBEDDINGS)
    df = df.withColumns(
        {"vec_id": F.nullif(F.col("vec_id") % 4, F.lit(0)), "n": F.lit("own")}
    )
    model = fit_whitening(df.withColumn("whitened", F.lit("stale")))
    assert model.n == 8 and model.eigenvalues == pytest.approx([0.5, 0.5])
    result = whiten(df.withColumn("whitened", F.lit("stale")), model).collect()
    assert [row.n for row in result] == ["own"] * 8
    assert [math.hypot(*row.whitened) for row in result] == pytest.approx(
        [math.sqrt(2)] * 8
    )


@pytest.mark.parametrize("rows", [[], INVALID_EMBEDDINGS[:5], [[0.1, 0.7]] * 30])
def test_zero_variance_input_has_no_components(spark, rows):
    model = fit_whitening(make_embeddings(spark, rows))
    assert model.eigenvalues.size == 0
    assert (
        collect_tuples(whiten(make_embeddings(spark, rows), model), "whitened")
        == [([],)] * model.n
    )


def test_query_output_has_zero_mean_and_identity_covariance(spark):
    result = queries.whitened_embeddings(spark, sample_data_dir("sf0.01")).toArrow()
    matrix = vectors.as_matrix(result["whitened"])
    assert matrix.shape == (500, 64) and matrix.mean(axis=0) == pytest.approx(
        0, abs=1e-12
    )
    assert np.cov(matrix.T, bias=True) == pytest.approx(np.eye(64), abs=1e-12)
