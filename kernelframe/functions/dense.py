"""NumPy helpers for one batch of vectors or one small matrix."""

from __future__ import annotations

import itertools

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)
SLICE_SIDE = 320
CANCELLATION_RATIO = 1e-3
TIE_TOLERANCE = 1e-12
# Singular values at or below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12


def row_slices(n_rows: int, cells_per_row: int) -> list[slice]:
    """Split rows into slices whose intermediate matrices fit in the CPU cache."""
    step = max(1, SLICE_SIDE**2 // max(1, cells_per_row))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def patches(n_rows: int, n_columns: int) -> list[tuple[slice, slice]]:
    """Split a matrix into cache-sized blocks that are as square as its shape allows."""
    return list(
        itertools.product(
            row_slices(n_rows, min(n_columns, SLICE_SIDE)),
            row_slices(n_columns, SLICE_SIDE),
        )
    )


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot product of two matrices."""
    return np.einsum("ij,ij->i", left, right)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row."""
    return row_dots(vectors, vectors)


def squared_distances(
    left: np.ndarray, right: np.ndarray, atol: float = 0.0
) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``.

    One matrix product gives ``|a|^2 + |b|^2 - 2 * dot(a, b)``. This suffers from catastrophic cancellation
    for close pairs far from the origin, so the data is centred and such pairs are recomputed directly.
    Equal vectors therefore have a distance of exactly 0, unless the rounding error is within ``atol``.
    """
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    sample = np.sort(right[:: len(right) // 8 + 1], axis=0)
    origin = sample[len(sample) // 2]
    with np.errstate(over="ignore", invalid="ignore"):
        a, b = left - origin, right - origin
        a_norms = squared_norms(a)
        b_norms = squared_norms(b)
        a_terms = np.column_stack([a, a_norms, np.ones(len(a))])
        b_terms = np.column_stack([-2 * b, np.ones(len(b)), b_norms])
        distances = a_terms @ b_terms.T
        if 4 * EPSILON * (a_norms.max() + b_norms.max()) < atol:
            return np.maximum(distances, 0, out=distances)
        unstable_indices = np.flatnonzero(
            ~(distances > CANCELLATION_RATIO * a_norms[:, None])
        )
        for chunk in row_slices(len(unstable_indices), left.shape[1]):
            i, j = np.divmod(unstable_indices[chunk], len(right))
            distances[i, j] = squared_norms(left[i] - right[j])
    return distances


def argmin_with_tolerance(distances: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each row, within floating-point tolerance."""
    return (
        distances <= distances.min(axis=1, keepdims=True) * (1 + TIE_TOLERANCE)
    ).argmax(axis=1)


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre (the first on a tie) and the squared distance to it."""
    nearest = np.empty(len(vectors), dtype=np.int64)
    for chunk in row_slices(len(vectors), len(centres)):
        distances = squared_distances(vectors[chunk], centres)
        is_close = distances <= distances.min(axis=1, keepdims=True) * (
            1 + TIE_TOLERANCE
        )
        nearest[chunk] = is_close.argmax(axis=1)
        if np.count_nonzero(is_close) > len(is_close):
            _resolve_near_ties(vectors[chunk], centres, is_close, nearest[chunk])
    return nearest, squared_norms(vectors - centres[nearest])


def _resolve_near_ties(
    vectors: np.ndarray, centres: np.ndarray, is_close: np.ndarray, nearest: np.ndarray
) -> None:
    """Update ``nearest`` in place wherever a nearly tied centre is strictly closer.

    The squared distances differ by ``dot(b - a, (x - a) + (x - b))``, which stays accurate however far away ``x`` is.
    """
    is_candidate = is_close & (np.arange(len(centres)) > nearest[:, None])
    for candidate in np.flatnonzero(is_candidate.any(axis=0)):
        rows = np.flatnonzero(is_candidate[:, candidate])
        current = centres[nearest[rows]]
        with np.errstate(over="ignore", invalid="ignore"):
            terms = (centres[candidate] - current) * (
                (vectors[rows] - current) + (vectors[rows] - centres[candidate])
            )
            nearest[
                rows[terms.sum(axis=1) > TIE_TOLERANCE * np.abs(terms).sum(axis=1)]
            ] = candidate


def sum_by_label(vectors: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows grouped by label, for labels 0 to ``n_labels - 1``."""
    width = vectors.shape[1]
    flat_indices = (labels[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, vectors.ravel(), n_labels * width).reshape(
        n_labels, width
    )


def group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to the indices where it occurs, in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def stacked_factor(*blocks: np.ndarray) -> np.ndarray:
    """Return the square ``R`` factor of the QR decomposition of the vertically stacked blocks."""
    width = blocks[0].shape[1]
    factor = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def leading_eigenpairs(
    symmetric_matrix: np.ndarray, k: int | None = None, rtol: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest non-zero eigenvalues in descending order, and their unit eigenvectors as columns.

    Eigenvalues at or below ``rtol`` times the largest are treated as zero. ``rtol`` defaults to the matrix
    size times machine epsilon, with a lower bound that covers the rounding error of small matrices.
    """
    if not symmetric_matrix.size:
        return np.zeros(0), np.zeros((0, 0))
    return select_leading_eigenpairs(*np.linalg.eigh(symmetric_matrix), k, rtol)


def select_leading_eigenpairs(
    values: np.ndarray,
    vectors: np.ndarray,
    k: int | None = None,
    rtol: float | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`leading_eigenpairs`, but select from a full eigendecomposition in ascending order."""
    if rtol is None:
        rtol = max(len(values), 16) * EPSILON
    top_indices = np.flatnonzero(values > max(rtol * values[-1], 0.0))[::-1][:k]
    return values[top_indices], normalize_signs(vectors[:, top_indices])


def leading_singular_pairs(
    factor: np.ndarray, k: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest non-zero singular values, descending, and their right singular vectors as columns."""
    _, values, vt = np.linalg.svd(factor)
    top_indices = np.flatnonzero(values > RANK_TOLERANCE * values[:1])[:k]
    return values[top_indices], normalize_signs(vt[top_indices].T)


def normalize_signs(columns: np.ndarray) -> np.ndarray:
    """Make each column's largest-magnitude entry positive, so that signs are deterministic across runs."""
    if not columns.size:
        return columns
    return columns * np.sign(
        columns[np.abs(columns).argmax(axis=0), np.arange(columns.shape[1])]
    )


def pad_with_zeros(values: np.ndarray, length: int) -> np.ndarray:
    """Truncate or zero-pad ``values`` to ``length``."""
    return np.concatenate([values, np.zeros(length)])[:length]
