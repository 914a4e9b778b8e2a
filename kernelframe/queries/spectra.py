"""Landmark features, eigendecompositions and singular value decompositions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kernelframe.functions.batches import create_df_from_columns, create_df_from_rows
from kernelframe.operators import landmarks
from kernelframe.operators.decomposition import (
    EIGENVALUES_SCHEMA,
    Decomposition,
    decompose,
    eigenvalue_table,
    fit_double,
    fit_one_shot,
)
from kernelframe.operators.exact import FullKernel
from kernelframe.operators.grouped import eigenvalues_by_group
from kernelframe.operators.matrix import elements
from kernelframe.operators.sampling import sample_landmarks
from kernelframe.operators.svd import sparse_svd, tall_svd
from kernelframe.plans.decomposition import FeatureTable, save_eigenpairs
from kernelframe.queries.kernels import CUSTOM_KERNELS
from kernelframe.queries.tables import (
    N_COMPONENTS,
    N_INNER_LANDMARKS,
    INNER_RANK,
    N_LANDMARKS,
    RBF,
    SEED,
    VECTOR_DIM,
    Tables,
)
from kernelframe.session import run_concurrently, ensure_parallelism
from kernelframe.sources.changes import filter_valid_upserts
from kernelframe.storage import new_output_path, save_table


def fit_default_decomposition(
    points: DataFrame, k: int | None = N_COMPONENTS, normalized: bool = False
) -> Decomposition:
    """Fit a one-shot RBF decomposition using 70 landmarks, or all points if there are fewer."""
    return fit_one_shot(
        points,
        N_LANDMARKS,
        k,
        RBF,
        normalized=normalized,
        seed=SEED,
        width=VECTOR_DIM,
        allow_fewer=True,
    )


def landmark_features(spark: SparkSession, folder: str) -> DataFrame:
    """Use the supplied landmarks to compute low-dimensional features whose dot products approximate the RBF kernel."""
    tables = Tables(spark, folder)
    features = landmarks.landmark_features(
        tables.points(), landmarks.one_shot_map(RBF, tables.matrix("landmarks"))
    )
    return elements(features).selectExpr("id AS point_id", "pos", "value", "sq_norm")


def approx_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every point's degree in the landmark approximation of the full affinity graph."""
    points = Tables(spark, folder).points()
    sample = sample_landmarks(points, N_LANDMARKS, SEED, VECTOR_DIM)
    degrees = landmarks.approximate_degrees(
        points, degree=landmarks.one_shot_map(RBF, sample.vectors)
    )
    flagged = degrees.withColumn("is_landmark", col("id").isin(sample.ids.tolist()))
    return flagged.selectExpr("id AS point_id", "is_landmark", "degree")


def oneshot_eigen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ten leading eigenpairs of the points' RBF kernel matrix using the one-shot method."""
    points = Tables(spark, folder).points()
    model = fit_default_decomposition(points)
    return _explode_components(model.embed(points), model.eigenvalues, "point_id")


def oneshot_eigen_normalized(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the one-shot spectral embedding and save the count of points without a positive degree."""
    points = Tables(spark, folder).points()
    model = fit_default_decomposition(points, normalized=True)
    report = create_df_from_rows(
        spark, [(model.n_points, model.n_zeroed)], "n_points BIGINT, n_zeroed BIGINT"
    )
    report.write.parquet(output or new_output_path(spark, "degree-report"))
    return _explode_components(model.embed(points), model.eigenvalues, "point_id")


def oneshot_eigen_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all non-zero one-shot eigenvalues using the default linear (dot product) kernel."""
    model = fit_one_shot(
        Tables(spark, folder).points(),
        N_LANDMARKS,
        seed=SEED,
        width=VECTOR_DIM,
        allow_fewer=True,
    )
    return eigenvalue_table(spark, model.eigenvalues)


def double_eigen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30 eigenpairs of the points' RBF kernel matrix using the two-stage method."""
    points = Tables(spark, folder).points()
    sizes = N_LANDMARKS, N_INNER_LANDMARKS, INNER_RANK
    model = fit_double(
        points, *sizes, kernel=RBF, seed=SEED, width=VECTOR_DIM, allow_fewer=True
    )
    return _explode_components(model.embed(points), model.eigenvalues, "point_id")


def double_eigen_many_landmarks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and save 30 eigenpairs from 2,000 landmarks, using the two-stage method to limit the cost."""
    points = ensure_parallelism(Tables(spark, folder).points())
    model = fit_double(
        points,
        2000,
        inner_landmarks=500,
        inner_rank=100,
        k=30,
        kernel=RBF,
        seed=SEED,
        width=VECTOR_DIM,
        allow_fewer=True,
    )
    return save_eigenpairs(
        points, model, output or new_output_path(spark, "double-eigenpairs")
    ).eigenvalues


def exact_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pilot set's spectral embedding from its full normalized affinity matrix."""
    eigenvalues, eigenvectors = FullKernel.of(
        Tables(spark, folder).pilot(), RBF
    ).normalized_eigenpairs(N_COMPONENTS)
    return _explode_components(eigenvectors, eigenvalues, "pilot_id")


def custom_kernel_eigen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leading one-shot eigenvalues for two user-defined kernels in one shared pass."""
    points = Tables(spark, folder).points()
    landmark_vectors = sample_landmarks(points, N_LANDMARKS, SEED, VECTOR_DIM).vectors
    feature_maps = [
        landmarks.one_shot_map(kernel, landmark_vectors)
        for kernel in CUSTOM_KERNELS.values()
    ]
    models = dict(
        zip(
            CUSTOM_KERNELS,
            decompose(ensure_parallelism(points), feature_maps, N_COMPONENTS),
        )
    )
    return _spectra_to_dataframe(spark, "kernel_name", models).drop("n_points")


def eigen_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leading one-shot eigenvalues per source, sampling landmarks within each source."""
    points = Tables(spark, folder).points("source_id")
    return eigenvalues_by_group(
        points, "source_id", RBF, N_LANDMARKS, N_COMPONENTS, SEED, rtol=1e-9
    )


def embed_new_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a decomposition of the points, then embed the change feed's vectors with the reloaded model."""
    tables = Tables(spark, folder)
    path = output or new_output_path(spark, "decomposition")
    fit_default_decomposition(tables.points()).save(spark, path)
    model = Decomposition.load(spark, path)
    upserts = filter_valid_upserts(tables.feed(), VECTOR_DIM).selectExpr(
        "event_id AS id", "vec"
    )
    return _explode_components(
        model.embed(upserts).dropDuplicates(["id"]), model.eigenvalues, "event_id"
    ).drop("eigenvalue")


def refresh_eigen_after_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the eigenvalues of a saved feature table before and after merging the change feed into it."""
    tables = Tables(spark, folder)
    feature_map = landmarks.one_shot_map(RBF, tables.matrix("landmarks"))
    feature_table = FeatureTable(
        spark, output or new_output_path(spark, "features"), feature_map
    )
    feature_table.load(ensure_parallelism(tables.points()))
    initial_model = feature_table.decomposition(N_COMPONENTS)
    feature_table.merge(1, tables.feed())
    return _spectra_to_dataframe(
        spark,
        "stage",
        {"before": initial_model, "after": feature_table.decomposition(N_COMPONENTS)},
    )


def truncated_svd(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the point matrix's ten leading singular values and right singular vectors, and save the left vectors."""
    values, left, right = tall_svd(
        Tables(spark, folder).points(), N_COMPONENTS, VECTOR_DIM
    )
    left.withColumnRenamed("id", "point_id").write.parquet(
        output or new_output_path(spark, "left-singular-vectors")
    )
    columns = [np.arange(1, len(values) + 1), values, right.T]
    loadings = elements(
        create_df_from_columns(
            spark, columns, "component INT, singular_value DOUBLE, vec ARRAY<DOUBLE>"
        )
    )
    return loadings.selectExpr(
        "component",
        "pos",
        "singular_value",
        "value AS loading",
        "abs(value) AS abs_loading",
    )


def truncated_svd_wide(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the adjacency matrix's five leading singular values, and save its left and right singular vectors."""
    values, left, right, total_energy = sparse_svd(
        Tables(spark, folder).cells(), k=5, seed=SEED
    )
    output = output or new_output_path(spark, "singular-vectors")
    run_concurrently(
        spark,
        [
            lambda: save_table(
                left.withColumnRenamed("id", "row_id"), f"{output}/left"
            ),
            lambda: save_table(
                right.withColumnRenamed("id", "col_id"), f"{output}/right"
            ),
        ],
    )
    columns = [np.arange(1, len(values) + 1), values, values**2 / total_energy]
    return create_df_from_columns(
        spark, columns, "component INT, singular_value DOUBLE, energy_share DOUBLE"
    )


def _explode_components(
    embeddings: DataFrame, eigenvalues: np.ndarray, id_column: str
) -> DataFrame:
    entries = elements(embeddings).withColumn(
        "eigenvalue", lit(eigenvalues)[col("pos")]
    )
    return entries.selectExpr(
        f"id AS {id_column}",
        "pos + 1 AS component",
        "eigenvalue",
        "value AS coord",
        "row_norm",
    )


def _spectra_to_dataframe(
    spark: SparkSession, name_column: str, models: dict[str, Decomposition]
) -> DataFrame:
    rows = [
        (name, component, eigenvalue, model.n_points)
        for name, model in models.items()
        for component, eigenvalue in enumerate(model.eigenvalues, start=1)
    ]
    return create_df_from_rows(
        spark, rows, f"{name_column} STRING, {EIGENVALUES_SCHEMA}, n_points BIGINT"
    )
