"""Symmetric eigendecomposition, initialized in single precision and refined in double precision.

Follows Ogita and Aishima, "Iterative Refinement for Symmetric Eigenvalue Decomposition", parts I (2018)
and II (2019). Each iteration takes four matrix products and doubles the number of correct digits. Eigenvalues
too close for an iteration to separate form a cluster, which is solved as a smaller subproblem.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Eigenvalues count as separated only if their gap exceeds this multiple of the estimation error.
_SAFETY_FACTOR = 8
# Minimum gap relative to the largest eigenvalue. Dividing rounding error by a smaller gap would degrade orthogonality.
_MIN_EIGENVALUE_GAP = 1e-6
_MAX_ITERATIONS = 8


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return float32 eigenvectors as columns, by ascending eigenvalue. The matrix is scaled to fit float32's range."""
    return np.linalg.eigh(
        (matrix / (np.abs(matrix).max() or 1.0)).astype(np.float32)
    ).eigenvectors


def _refinement_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correction matrix that multiplies ``vectors``, and each vector's cluster ID.

    Within a cluster the correction only restores orthogonality.
    """
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    projected = (projected + projected.T) / 2
    values = projected.diagonal() / (1 - gram_residual.diagonal())
    spectral_norm = np.abs(values).max()
    error = np.linalg.norm(
        projected - np.diag(values)
    ) + spectral_norm * np.linalg.norm(gram_residual)

    order = np.argsort(values)
    cluster_ids = np.zeros(len(values), np.int64)
    cluster_ids[order[1:]] = np.cumsum(
        np.diff(values[order])
        > max(_SAFETY_FACTOR * error, _MIN_EIGENVALUE_GAP * spectral_norm)
    )
    is_separated = cluster_ids != cluster_ids[:, None]
    gaps = np.where(is_separated, values - values[:, None], 1.0)
    return (
        np.where(
            is_separated, (projected + values * gram_residual) / gaps, gram_residual / 2
        ),
        cluster_ids,
    )


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Refine approximate eigenvectors to machine precision. Eigenvalues within ``tolerance`` are treated as equal."""
    vectors = vectors.astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        correction, cluster_ids = _refinement_step(matrix, vectors)
        vectors += vectors @ correction
        for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
            vectors[:, cluster_ids == cluster_id] = _solve_cluster(
                matrix, vectors[:, cluster_ids == cluster_id], tolerance
            )
        if np.linalg.norm(correction) ** 2 <= _EPSILON:
            break
    return vectors


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, tolerance: float
) -> np.ndarray:
    """Rotate a cluster's basis onto its eigenvectors. Shifting by the mean eigenvalue widens the relative gaps."""
    block = basis.T @ (matrix @ basis)
    shifted = (block + block.T) / 2 - block.diagonal().mean() * (basis.T @ basis)
    if np.abs(shifted).max() <= tolerance:
        return basis
    return basis @ refine_eigenvectors(
        shifted, approximate_eigenvectors(shifted), tolerance
    )


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvector columns, each with its largest-magnitude entry positive."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled_matrix = matrix / scale
    vectors = refine_eigenvectors(
        scaled_matrix, approximate_eigenvectors(scaled_matrix), 4 * _EPSILON
    )
    values = (vectors * (scaled_matrix @ vectors)).sum(axis=0) * scale
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]
