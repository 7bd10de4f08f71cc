"""Tests for whitening against a double-precision solver and for eigenvector refinement with clustered eigenvalues."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.eigenvectors import compute_eigenpairs, approximate_eigenvectors
from shelfcast.llm.whitening import FitList, Whitening
from tests.llm.corpus import read_table_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
SPECTRA = {
    "well apart": np.arange(1.0, 41),
    "closer than float32 tells": np.repeat([1.0, 2, 3, 4], 10) + np.arange(40) * 1e-10,
    "clusters within clusters": 1 + np.repeat([0, 1e-7], 20) + np.arange(40) * 1e-14,
    "equal": np.repeat([0.0, 1, 5], [15, 24, 1]),
    "all equal": np.ones(40),
    "over fourteen orders": np.logspace(-14, 0, 40),
    "beyond the range of float32": np.arange(1.0, 41) * 1e200,
    "hundreds": np.linspace(1, 1.01, 300),
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def make_embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)


def collect_whitened(df):
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def assert_whitening_matches_numpy(actual, vectors):
    unique_vectors = np.unique(vectors, axis=0)
    variances, components = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    top_k = slice(None, -actual.shape[1] - 1, -1)
    expected = (
        (vectors - unique_vectors.mean(axis=0))
        @ components[:, top_k]
        / np.sqrt(variances[top_k])
    )
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenpairs_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])[0]
    max_eigenvalue = SPECTRA[name].max()
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 2e-14
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 2e-14 * max_eigenvalue
    )
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max()
        < 2e-14 * max_eigenvalue
    )


def test_refinement_recovers_eigenvectors_unresolved_in_float32():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than float32 tells"])
    approx_vectors = approximate_eigenvectors(matrix)
    assert (
        approx_vectors.dtype == np.float32
        and np.abs((approx_vectors * basis).sum(axis=0)).min() < 0.5
    )
    assert (
        np.abs((compute_eigenpairs(matrix)[1][:, ::-1] * basis).sum(axis=0)).min()
        > 1 - 1e-8
    )


def test_whitening_is_robust_to_large_offset_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.rint(rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) * 20) + 1e7
    vectors = np.vstack([vectors, *[vectors[0]] * 150])
    embeddings_df = make_embeddings(spark, vectors.tolist())
    model = Whitening.fit(fit_list := FitList.of(embeddings_df))
    assert_whitening_matches_numpy(
        collect_whitened(model.transform(embeddings_df)), vectors
    )
    assert model.count == 300 and model.explained.sum() == pytest.approx(1)
    assert model.identity_error(fit_list) < 1e-10
    assert model.identity_error(
        FitList.of(make_embeddings(spark, (2 * vectors).tolist()))
    ) == pytest.approx(3)


def test_drops_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    coplanar_vectors = [
        [0.0, 0.0, 1.0],
        [-0.0, 0.0, 1.0],
        [2.0, 0.0, 1.0],
        [0.0, 1.0, 1.0],
        [2.0, 1.0, 1.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [np.nan, 0.0, 0.0],
        [np.inf, 0.0, 0.0],
        [1e300, 0.0, 0.0],
        [1.0, 2.0],
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("vector", "row", "pos", "whitened")
    }
    embeddings_df = make_embeddings(
        spark, coplanar_vectors + invalid_vectors
    ).withColumns(conflicting_columns)
    Whitening.fit(FitList.of(embeddings_df), 16).save(spark, f"{tmp_path}/model.json")
    whitened_df = Whitening.load(spark, f"{tmp_path}/model.json").transform(
        embeddings_df
    )
    assert whitened_df.columns == embeddings_df.columns
    np.testing.assert_allclose(
        collect_whitened(whitened_df), [[-1, -1], [-1, -1], [1, -1], [-1, 1], [1, 1]]
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_input_yields_no_components(spark, vectors):
    embeddings_df = make_embeddings(spark, vectors)
    model = Whitening.fit(fit_list := FitList.of(embeddings_df))
    assert [row.whitened for row in model.transform(embeddings_df).collect()] == [
        [] for vector in vectors if vector
    ]
    assert model.identity_error(fit_list) == 0


def test_whitened_sample_embeddings_match_numpy(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = collect_whitened(queries.whitened_embeddings(spark, medium_dir))
    assert actual.shape == (len(rows), 16)
    assert_whitening_matches_numpy(actual, np.array([row["embedding"] for row in rows]))
