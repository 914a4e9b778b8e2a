"""Hyperparameter tuning jobs for gamma, the number of landmarks and the number of clusters.

Candidates in a sweep are evaluated together in shared passes over the points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from kernelframe.functions.batches import (
    SizeLimitExceededError,
    create_df_from_columns,
    create_df_from_rows,
    map_vectors,
    sum_over_rows,
    to_matrix,
)
from kernelframe.functions.dense import (
    find_nearest_centres,
    squared_norms,
    pad_with_zeros,
)
from kernelframe.functions.kernels import Kernel, RbfKernel
from kernelframe.functions.vectors import get_shape
from kernelframe.operators.decomposition import (
    Decomposition,
    decompose,
    eigenvalue_table,
)
from kernelframe.operators.kmeans import fit_kmeans
from kernelframe.operators.landmarks import double_map, one_shot_map
from kernelframe.operators.matrix import elements
from kernelframe.operators.sampling import sample_landmark_sets, sample_landmarks
from kernelframe.operators.silhouette import silhouettes
from kernelframe.operators.tiles import map_blocks
from kernelframe.session import run_concurrently
from kernelframe.storage import cached, checkpoint

logger = logging.getLogger(__name__)

DISTANCE_SAMPLE_PAIRS = 400_000
DISTANCE_BLOCK_ROWS = 1024
INITIAL_LANDMARK_COUNT = 1024
# Minimum expected landmark count for a group of points to be sampled at least once with high probability.
MIN_CONFIDENT_HITS = 3


def landmark_count_sweep(
    points: DataFrame,
    kernel: Kernel,
    sample_sizes: Sequence[int],
    width: int,
    seed: int = 42,
) -> DataFrame:
    """Return ``sample_size, trace_error, max_residual, top_eigenvalue`` for nested landmark samples.

    A point's residual is its diagonal kernel value minus the landmark approximation of that value.
    """
    sample = sample_landmarks(points, max(sample_sizes), seed, width).vectors
    feature_maps = [one_shot_map(kernel, sample[:size]) for size in sample_sizes]
    top_eigenvalues = np.concatenate(
        [
            pad_with_zeros(fit.eigenvalues, 1)
            for fit in decompose(points, feature_maps, 1)
        ]
    )

    def compute_residuals(vectors):
        approx_diagonal = np.column_stack(
            [squared_norms(feature_map(vectors)) for feature_map in feature_maps]
        )
        return [kernel.paired(vectors, vectors)[:, None] - approx_diagonal]

    residuals_df = elements(
        map_vectors(
            points, compute_residuals, "vec ARRAY<DOUBLE>", {"vec": width}, keep=[]
        )
    )
    errors_df = residuals_df.groupBy("pos").agg(
        F.sum("value").alias("trace_error"), F.max("value").alias("max_residual")
    )
    return errors_df.select(
        lit(list(sample_sizes))[col("pos")].alias("sample_size"),
        "trace_error",
        "max_residual",
        lit(top_eigenvalues)[col("pos")].alias("top_eigenvalue"),
    )


def gamma_sweep(
    points: DataFrame,
    gammas: Sequence[float],
    n_landmarks: int,
    k: int,
    width: int,
    seed: int = 42,
) -> DataFrame:
    """Return the normalized one-shot spectrum for each gamma as ``gamma_no, component, gamma, eigenvalue, gap``.

    A large eigengap after component ``i`` suggests using ``i`` clusters.
    """
    sample = sample_landmarks(points, n_landmarks, seed, width).vectors
    fits = decompose(
        points,
        [one_shot_map(RbfKernel(gamma), sample) for gamma in gammas],
        k + 1,
        normalized=True,
    )
    rows = []
    for gamma_no, (gamma, fit) in enumerate(zip(gammas, fits), start=1):
        eigenvalues = pad_with_zeros(fit.eigenvalues, k + 1)
        rows += [
            (
                gamma_no,
                i + 1,
                gamma,
                eigenvalues[i],
                eigenvalues[i] - eigenvalues[i + 1],
            )
            for i in range(k)
        ]
    schema = "gamma_no INT, component INT, gamma DOUBLE, eigenvalue DOUBLE, gap DOUBLE"
    return create_df_from_rows(points.sparkSession, rows, schema)


def seed_stability(
    points: DataFrame,
    kernel: Kernel,
    n_landmarks: int,
    k: int,
    seeds: Sequence[int],
    width: int,
) -> DataFrame:
    """Return the mean, sample standard deviation, min and max of each one-shot eigenvalue across seeds."""
    if len(seeds) < 2:
        raise ValueError("comparing draws takes at least two seeds")
    feature_maps = [
        one_shot_map(kernel, sample.vectors)
        for sample in sample_landmark_sets(points, n_landmarks, seeds, width)
    ]
    spectra = np.array(
        [
            pad_with_zeros(fit.eigenvalues, k)
            for fit in decompose(points, feature_maps, k)
        ]
    )
    summary = (
        spectra.mean(axis=0),
        spectra.std(axis=0, ddof=1),
        spectra.min(axis=0),
        spectra.max(axis=0),
    )
    return create_df_from_columns(
        points.sparkSession,
        [np.arange(1, k + 1), *summary],
        "component INT, mean_eigenvalue DOUBLE, sd_eigenvalue DOUBLE, min_eigenvalue DOUBLE, max_eigenvalue DOUBLE",
    )


def cluster_count_sweep(
    points: DataFrame,
    decomposition: Decomposition,
    k_values: Sequence[int],
    max_iterations: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Run k-means on the top ``k`` components for each ``k`` and return ``k, id, label, silhouette, is_best``.

    The best ``k`` has the highest mean silhouette on the input vectors, with ties broken by the smallest ``k``.
    """
    k_values, rank = sorted(set(k_values)), len(decomposition.eigenvalues)

    def fit_centres(k):
        top_components_df = embedded_df.select(
            "id", F.slice("coords", 1, k).alias("vec")
        )
        return fit_kmeans(
            top_components_df, k, max_iterations, width=min(k, rank), seed=seed
        ).centres

    def assign_labels(coords):
        return [
            np.column_stack(
                [
                    find_nearest_centres(coords[:, :k], centres)[0]
                    for k, centres in zip(k_values, centre_sets)
                ]
            )
        ]

    with cached(
        decomposition.embed(points.select("id", "vec"), "coords")
    ) as embedded_df:
        centre_sets = run_concurrently(
            points.sparkSession, [partial(fit_centres, k) for k in k_values]
        )
        checkpoint_df = checkpoint(
            map_vectors(
                embedded_df,
                assign_labels,
                "labels ARRAY<INT>",
                {"coords": rank},
                ["id", "vec"],
            )
        )
    labelled_df = elements(checkpoint_df, "labels", value="label").withColumn(
        "k", lit(k_values)[col("pos")]
    )
    scores = dict(
        silhouettes(labelled_df, decomposition.embedding.width, "k")
        .groupBy("k")
        .avg("silhouette")
        .collect()
    )
    best_k = max(
        k_values, key=lambda k: -math.inf if scores.get(k) is None else scores[k]
    )
    silhouette = lit([scores.get(k) for k in k_values]).cast("array<double>")[
        col("pos")
    ]
    return labelled_df.select(
        "k",
        "id",
        "label",
        silhouette.alias("silhouette"),
        (col("k") == best_k).alias("is_best"),
    )


def suggest_gammas(
    points: DataFrame, percentiles: Sequence[int], seed: int = 42
) -> DataFrame:
    """Return squared-distance percentiles and their inverses as ``pct, sq_dist, gamma, n_points``.

    The points are shuffled into small blocks, and each is paired with the next few points in its block,
    wrapping around at the end. This gives a uniform sample of pairs with every point equally represented.
    """
    n_points, width = get_shape(points)
    pairs_per_point = math.ceil(DISTANCE_SAMPLE_PAIRS / max(1, n_points))

    def sample_distances(block):
        vectors = to_matrix(block["vec"], width)
        distances = [np.zeros(0)]
        for offset in range(1, min(pairs_per_point, len(vectors) // 2) + 1):
            sq_dists = squared_norms(vectors - np.roll(vectors, offset, axis=0))
            # An offset of half the block size produces every pair twice, so drop the duplicates.
            distances.append(
                sq_dists[:offset] if 2 * offset == len(vectors) else sq_dists
            )
        return [np.concatenate(distances)]

    n_blocks = max(1, n_points // DISTANCE_BLOCK_ROWS)
    distances_df = map_blocks(
        points.select("id", "vec"), n_blocks, sample_distances, "sq_dist DOUBLE", seed
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    percentiles_df = distances_df.agg(
        percentile_approx("sq_dist", probabilities, accuracy=2000).alias("vec")
    )
    return elements(percentiles_df, value="sq_dist").select(
        lit(list(percentiles))[col("pos")].alias("pct"),
        "sq_dist",
        expr("try_divide(1D, sq_dist) AS gamma"),
        lit(n_points).cast("bigint").alias("n_points"),
    )


def estimate_spectrum(
    points: DataFrame,
    kernel: Kernel,
    k: int,
    tolerance: float,
    width: int,
    seed: int = 42,
) -> DataFrame:
    """Estimate the full kernel's top ``k`` eigenvalues to a relative error of about ``tolerance``.

    Landmark eigenvalues converge to the true values from below, and doubling the landmarks roughly halves
    the error. Each iteration compares a sample with its first half in a single pass, doubling the sample
    until the two agree within half the tolerance. Both could miss the same small group of points, so the
    sample must also be large enough to cover any group with as much weight as the last eigenvalue. The
    inner sizes keep growing once every point is a landmark.

    Returns ``component, eigenvalue, n_points``. If a size limit is reached before convergence, raises
    :class:`SizeLimitExceededError` with the progress so far.
    """

    def compute_count_and_trace(vectors):
        return [len(vectors), kernel.paired(vectors, vectors).sum()]

    n_points, trace = sum_over_rows(points, compute_count_and_trace, {"vec": width})
    n_landmarks, progress = (
        max(INITIAL_LANDMARK_COUNT, 64 * k),
        "there is no estimate yet",
    )
    while True:
        try:
            sample = sample_landmarks(
                points, min(n_landmarks, int(n_points)), seed, width
            ).vectors
            feature_maps = [
                double_map(kernel, sample[:size], size // 4, size // 16)
                for size in (n_landmarks, n_landmarks // 2)
            ]
        except SizeLimitExceededError as exc:
            raise SizeLimitExceededError(
                f"the spectrum did not settle: {progress}, and {exc}"
            ) from exc
        fine, coarse = (fit.eigenvalues for fit in decompose(points, feature_maps, k))
        if n_landmarks // 4 >= n_points or not trace:
            break
        rel_change = np.abs(1 - pad_with_zeros(coarse, len(fine)) / fine).max(
            initial=0.0
        )
        # With fewer than k eigenvalues, the residual trace may correspond to a missing eigenvalue.
        last_eigenvalue = (
            fine[-1]
            if len(fine) == k or math.isclose(fine.sum(), trace)
            else trace - fine.sum()
        )
        expected_hits = n_landmarks // 4 * last_eigenvalue / trace
        progress = f"{len(sample)} landmarks changed it by {rel_change:.2%} and met its last component {expected_hits:.1f} times"
        logger.info("spectrum estimate: %s", progress)
        if rel_change <= tolerance / 2 and expected_hits >= MIN_CONFIDENT_HITS:
            break
        n_landmarks *= 2
    return eigenvalue_table(points.sparkSession, fine).withColumn(
        "n_points", lit(int(n_points)).cast("bigint")
    )
