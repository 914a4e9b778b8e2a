"""Clustering, nearest-neighbour graph and classification queries on the standard tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kernelframe.functions.batches import create_df_from_columns
from kernelframe.operators.agreement import rand_index
from kernelframe.operators.joins import join_lookup
from kernelframe.operators.kmeans import assign_clusters, fit_kmeans
from kernelframe.operators.matrix import elements
from kernelframe.operators.power_iteration import power_iteration_clusters
from kernelframe.operators.set_clustering import cluster_each_group
from kernelframe.plans.classification import classify_table
from kernelframe.plans.clustering import (
    ClusteringArguments,
    cluster_table,
    run_requests,
)
from kernelframe.plans.graph_clustering import build_neighbour_graph, cluster_graph
from kernelframe.plans.model import SpectralModel
from kernelframe.plans.refinement import CENTRES, centres_to_dataframe, refine_centres
from kernelframe.queries.spectra import fit_default_decomposition
from kernelframe.queries.tables import (
    N_CLUSTERS,
    GAMMA,
    N_INNER_LANDMARKS,
    INNER_RANK,
    MAX_ITERATIONS,
    N_LANDMARKS,
    N_NEIGHBOURS,
    RBF,
    SEED,
    SOUND_POINTS_SQL,
    VECTOR_DIM,
    Tables,
    matrix_sql,
    sq_dist_sql,
)
from kernelframe.sources.changes import filter_valid_upserts
from kernelframe.storage import cached, checkpoint, new_output_path

EXACT_ARGUMENTS = ClusteringArguments(GAMMA, N_CLUSTERS, MAX_ITERATIONS, seed=SEED)
ONE_SHOT_ARGUMENTS = ClusteringArguments(
    GAMMA, N_CLUSTERS, MAX_ITERATIONS, N_LANDMARKS, seed=SEED
)
DOUBLE_ARGUMENTS = ClusteringArguments(
    GAMMA, N_CLUSTERS, MAX_ITERATIONS, N_LANDMARKS, N_INNER_LANDMARKS, INNER_RANK, SEED
)


def spectral_cluster_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run one-shot spectral clustering on the main point set, save the result and score it against ground truth."""
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "clustering")
    clustering = cluster_table(
        tables.raw_points(), tables.truth(), VECTOR_DIM, ONE_SHOT_ARGUMENTS, output
    )
    return clustering.with_scores().withColumnRenamed("id", "point_id")


def spectral_job_exact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the pilot set using its full normalized affinity matrix, then save and score the result."""
    pilot = Tables(spark, folder).raw_pilot()
    output = output or new_output_path(spark, "clustering")
    clustering = cluster_table(
        pilot, pilot.select("id", "truth"), VECTOR_DIM, EXACT_ARGUMENTS, output
    )
    return clustering.with_scores().withColumnRenamed("id", "pilot_id")


def spectral_job_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the graph of positive-weight edges by normalized affinity, then save and score the result."""
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "graph-clustering")
    clustering = cluster_graph(
        tables.cells(), tables.truth(), N_CLUSTERS, MAX_ITERATIONS, output, SEED
    )
    return clustering.with_scores(["eigen_sum", "wssse", "rand_index"])


def neighbour_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build an approximate 10-nearest-neighbour graph and save its RBF-weighted edges for graph clustering."""
    points = Tables(spark, folder).points()
    output = output or new_output_path(spark, "neighbour-graph")
    edges = build_neighbour_graph(points, N_NEIGHBOURS, RBF, output, seed=SEED).links
    return edges.selectExpr(
        "row_id AS point_id",
        "neighbour_no",
        "col_id AS neighbour_id",
        "sq_dist",
        "value",
    )


def classify_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a kernel classifier on the labelled points, then predict a class and score for every point."""
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "classification")
    predictions, report = classify_table(
        tables.points(), tables.truth(), RBF, N_LANDMARKS, output, 1.0, SEED, VECTOR_DIM
    )
    accuracy = lit(report.train_accuracy).cast("double")
    return predictions.withColumnRenamed("id", "point_id").withColumn(
        "train_accuracy", accuracy
    )


def spectral_job_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate every queued request, run the valid ones on the pilot set and report each request's outcome."""
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "requests")
    ground_truth = tables.raw_pilot().select("id", "truth")
    return run_requests(
        tables.read("job_requests"), tables.pilot(), ground_truth, output
    ).drop("problem")


def cluster_new_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the points, then reload it to predict clusters for them and the change feed."""
    tables = Tables(spark, folder)
    path = output or new_output_path(spark, "spectral-model")
    points = tables.points()
    SpectralModel.fit(
        points,
        fit_default_decomposition(points, normalized=True),
        N_CLUSTERS,
        MAX_ITERATIONS,
        SEED,
    ).save(spark, path)
    model = SpectralModel.load(spark, path)
    point_predictions = model.predict(points).selectExpr(
        "'points' AS origin", "id", "cluster_no"
    )
    feed_predictions = model.predict(
        filter_valid_upserts(tables.feed(), VECTOR_DIM).select("event_id", "vec")
    )
    return point_predictions.unionByName(
        feed_predictions.selectExpr(
            "'feed' AS origin", "event_id AS id", "cluster_no"
        ).distinct()
    )


def spectral_cluster_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Run exact spectral clustering with two clusters on each 2D point set, and score each set separately."""
    clustered = checkpoint(
        cluster_each_group(
            Tables(spark, folder).shapes(), "set_id", RBF, 2, MAX_ITERATIONS, SEED
        )
    )
    scores = rand_index(clustered, ["set_id"]).select("set_id", "rand_index")
    return join_lookup(clustered, scores, "set_id", "left").selectExpr(
        "id AS shape_point_id",
        "set_id",
        "label AS cluster_no",
        "coalesce(get(eigenvalues, 1), 0D) AS second_eigenvalue",
        "rand_index",
    )


def power_iteration_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the graph of positive-weight edges into three groups using ten steps of power iteration."""
    edges = Tables(spark, folder).cells().filter("value > 0")
    return power_iteration_clusters(edges, k=3, steps=10, seed=SEED).selectExpr(
        "id", "score", "label AS cluster_no"
    )


def kmeans(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit k-means, save the ten centres and return each point's cluster assignment with the total cost (WSSSE)."""
    with cached(Tables(spark, folder).points()) as points:
        clusters = fit_kmeans(
            points, N_CLUSTERS, MAX_ITERATIONS, width=VECTOR_DIM, seed=SEED
        )
    centres_to_dataframe(spark, clusters.centres).write.parquet(
        output or new_output_path(spark, "centres")
    )
    assignments = assign_clusters(points, clusters.centres).toDF(
        "point_id", "cluster_no", "sq_dist"
    )
    return assignments.withColumn("wssse", lit(clusters.cost))


def kmeans_from_centres(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refine the supplied centres with 20 resumable k-means iterations and return them with cluster size and SSE."""
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "centres")
    clusters = refine_centres(
        tables.points(), tables.matrix("centres"), MAX_ITERATIONS, output
    )
    columns = [
        np.arange(len(clusters.centres)),
        clusters.centres,
        clusters.sizes,
        clusters.costs,
    ]
    refined_centres = create_df_from_columns(
        spark, columns, f"{CENTRES}, n_points BIGINT, sse DOUBLE"
    )
    return elements(refined_centres).select(
        "centre_no", "pos", "value", "n_points", "sse"
    )


ASSIGN_NEAREST_CENTRE_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("centres")},
distances AS (SELECT point_id, row_no AS centre_no, {sq_dist_sql("p.vec", "c.vec")} AS sq_dist FROM sound p, centres c)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, centre_no) = 1
"""


def assign_nearest_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's nearest supplied centre and the squared distance to it."""
    tables = Tables(spark, folder)
    assignments = assign_clusters(tables.points(), tables.matrix("centres"))
    return assignments.selectExpr(
        "id AS point_id", "bigint(label) AS centre_no", "sq_dist"
    )
