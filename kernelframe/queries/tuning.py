"""Hyperparameter sweeps and estimates for the main point set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelframe.plans import tuning
from kernelframe.queries.spectra import fit_default_decomposition
from kernelframe.queries.tables import (
    N_COMPONENTS,
    MAX_ITERATIONS,
    N_LANDMARKS,
    RBF,
    SEED,
    VECTOR_DIM,
    Tables,
)
from kernelframe.session import ensure_parallelism


def landmark_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure kernel approximation quality for six landmark counts."""
    points = ensure_parallelism(Tables(spark, folder).points())
    return tuning.landmark_count_sweep(
        points, RBF, [10, 30, 50, 70, 140, 280], VECTOR_DIM, SEED
    )


def gamma_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 16 leading normalized eigenvalues and their eigengaps for five RBF gamma values."""
    points = Tables(spark, folder).points()
    return tuning.gamma_sweep(
        points,
        [0.01, 0.02, 0.05, 0.1, 0.2],
        N_LANDMARKS,
        k=16,
        width=VECTOR_DIM,
        seed=SEED,
    )


def landmark_seed_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the one-shot eigenvalues vary across eight landmark sampling seeds."""
    return tuning.seed_stability(
        Tables(spark, folder).points(),
        RBF,
        N_LANDMARKS,
        N_COMPONENTS,
        range(1, 9),
        VECTOR_DIM,
    )


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run one-shot spectral clustering for five cluster counts and flag the best by silhouette score."""
    points = Tables(spark, folder).points()
    cluster_counts = [4, 7, 10, 13, 16]
    model = fit_default_decomposition(points, max(cluster_counts), normalized=True)
    sweep = tuning.cluster_count_sweep(
        points, model, cluster_counts, MAX_ITERATIONS, SEED
    )
    return sweep.withColumnsRenamed({"id": "point_id", "label": "cluster_no"})


def estimate_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest RBF gamma values as the reciprocals of four percentiles of the pairwise squared distances."""
    return tuning.suggest_gammas(Tables(spark, folder).points(), [5, 25, 50, 75], SEED)


def estimate_kernel_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the full kernel matrix's ten leading eigenvalues to within 2%, using as many landmarks as needed."""
    points = ensure_parallelism(Tables(spark, folder).points())
    return tuning.estimate_spectrum(
        points, RBF, N_COMPONENTS, tolerance=0.02, width=VECTOR_DIM, seed=SEED
    )
