"""Single-machine reference implementations of the library's algorithms. They share no code with the library."""

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Points(NamedTuple):
    """Valid vectors in ascending id order, with their source rows."""

    ids: np.ndarray
    x: np.ndarray
    rows: list

    def landmarks(self, count=70, seed=42):
        return self.x[sample_order(self.ids, seed)[:count]]


class LocalTables:
    """Read a folder of standard tables without Spark."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sound(self, name, key, width=32):
        return rows_to_points(
            [row for row in self.rows(name) if not row.get("is_delete")], key, width
        )

    def points(self):
        return self.sound("points", "point_id")

    def pilot(self):
        return self.sound("pilot_points", "pilot_id")

    def events(self):
        return self.sound("point_feed", "event_id")

    def live_points(self):
        rows_by_id = {row["point_id"]: row for row in self.points().rows}
        for event in sorted(
            self.rows("point_feed"),
            key=lambda row: (row["event_time"], row["event_id"]),
        ):
            if event["is_delete"]:
                rows_by_id.pop(event["point_id"], None)
            elif is_valid_vector(event["vec"], 32):
                rows_by_id[event["point_id"]] = event
        return rows_to_points(rows_by_id.values(), "point_id", 32)

    def matrix(self, name):
        rows = sorted(
            (row["row_no"], row["vec"])
            for row in self.rows("small_matrices")
            if row["matrix_name"] == name
        )
        return np.array([vector for _, vector in rows])

    def truth(self):
        labelled_rows = [
            row for row in self.rows("point_truth") if row["class_label"] is not None
        ]
        labelled_rows.sort(key=lambda row: (row["labelled_at"], -row["class_label"]))
        return {row["point_id"]: row["class_label"] for row in labelled_rows}

    def link_matrix(self, positive=False):
        """Return the ids and a dense square matrix built from the finite cells."""
        cells = [
            tuple(row.values())
            for row in self.rows("matrix_cells")
            if is_valid_vector([row["cell_value"]], 1)
        ]
        rows, columns, values = map(
            np.array, zip(*(cell for cell in cells if cell[2] > 0 or not positive))
        )
        ids = np.union1d(rows, columns)
        matrix = np.zeros((len(ids), len(ids)))
        np.add.at(
            matrix, (np.searchsorted(ids, rows), np.searchsorted(ids, columns)), values
        )
        return ids, matrix


def is_valid_vector(vector, width):
    return (
        vector is not None
        and len(vector) == width
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def rows_to_points(rows, key, width):
    rows_by_id = dict(
        sorted(
            {
                row[key]: row for row in rows if is_valid_vector(row["vec"], width)
            }.items()
        )
    )
    vectors = np.array([row["vec"] for row in rows_by_id.values()]).reshape(-1, width)
    return Points(
        np.array(list(rows_by_id), dtype=np.int64), vectors, list(rows_by_id.values())
    )


def sample_order(ids, seed=42):
    return np.argsort(
        [hashlib.md5(f"{seed}:{point_id}".encode()).hexdigest() for point_id in ids]
    )


def sq_dists(a, b):
    return np.column_stack([((a - vector) ** 2).sum(axis=1) for vector in b])


def rbf(a, b, gamma=0.05):
    return np.exp(-gamma * sq_dists(a, b))


def dot(a, b):
    return a @ b.T


def factor(c, w):
    """Return a factor ``G`` such that ``G·Gᵀ = C·W⁺·Cᵀ``."""
    u, s, _ = np.linalg.svd(w)
    nonzero_mask = s > len(w) * 2.0**-52 * s[0]
    return c @ u[:, nonzero_mask] / np.sqrt(s[nonzero_mask])


def one_shot_factor(x, landmarks, kernel=rbf):
    return factor(kernel(x, landmarks), kernel(landmarks, landmarks))


def double_factor(x, landmarks, inner_size=50, rank=30, kernel=rbf):
    basis = eigenpairs(
        one_shot_factor(landmarks, landmarks[:inner_size], kernel), rank
    )[1]
    return factor(
        kernel(x, landmarks) @ basis, basis.T @ kernel(landmarks, landmarks) @ basis
    )


def normalized(g):
    degrees = g @ g.sum(axis=0)
    return np.where(
        (degrees > 0)[:, None],
        g / np.sqrt(np.where(degrees > 0, degrees, 1))[:, None],
        0,
    )


def eigenpairs(g, k=None):
    """Return the leading non-zero eigenpairs of ``G·Gᵀ``."""
    u, s, _ = np.linalg.svd(g, full_matrices=False)
    top_indices = np.flatnonzero(s > 1e-7 * s[0])[:k]
    return s[top_indices] ** 2, u[:, top_indices]


def normalized_affinity(x, gamma=0.05):
    affinity = rbf(x, x, gamma)
    sqrt_degrees = np.sqrt(affinity.sum(axis=1))
    return affinity / np.outer(sqrt_degrees, sqrt_degrees)


def exact_eigenpairs(matrix, k):
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def low_rank_approximation(g, k=None):
    values, vectors = eigenpairs(g, k)
    return vectors * values @ vectors.T


def rand_index(labels, truth):
    labelled_indices = [i for i, value in enumerate(truth) if value is not None]
    if len(labelled_indices) < 2:
        return None
    a = np.asarray(labels)[labelled_indices]
    b = np.array([truth[i] for i in labelled_indices])
    pair_agreement = (a[:, None] == a) == (b[:, None] == b)
    return (pair_agreement.sum() - len(a)) / (len(a) * (len(a) - 1))


def silhouettes(distances, labels):
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    mean_distances = np.column_stack(
        [distances[:, labels == cluster].mean(axis=1) for cluster in clusters]
    )
    a = mean_distances[np.arange(len(cluster_idx)), cluster_idx].copy()
    mean_distances[np.arange(len(cluster_idx)), cluster_idx] = np.inf
    b = mean_distances.min(axis=1)
    return (b - a) / np.maximum(a, b)


def scatter(x, labels):
    """Return the within-cluster sum of squares and the fraction of rows assigned to their nearest centroid."""
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    distances = sq_dists(x, [x[labels == cluster].mean(axis=0) for cluster in clusters])
    return (
        distances[np.arange(len(x)), cluster_idx].sum(),
        (distances.argmin(axis=1) == cluster_idx).mean(),
    )


def lloyd_kmeans(x, centres, iterations):
    for _ in range(iterations):
        labels = sq_dists(x, centres).argmin(axis=1)
        centres = np.array(
            [
                x[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(centres)
            ]
        )
    return centres


def daily_kmeans(x, days, centres):
    labels = np.full(len(x), -1)
    for day in sorted(set(days)):
        day_mask = np.array([row_day == day for row_day in days])
        labels[day_mask] = sq_dists(x[day_mask], centres).argmin(axis=1)
        centres = np.array(
            [
                x[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(centres)
            ]
        )
    return centres, np.bincount(labels, minlength=len(centres))
