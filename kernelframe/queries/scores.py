"""Evaluation metrics for the stored clusterings and the ground-truth classes.

The reference SQL follows each metric's pairwise definition; the Spark queries never enumerate all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_list, count, inline, struct

from kernelframe.functions.vectors import squared_norm
from kernelframe.operators import agreement, silhouette
from kernelframe.queries.tables import (
    DISTINCT_RUNS_SQL,
    LATEST_TRUTH_SQL,
    SEED,
    SOUND_POINTS_SQL,
    VECTOR_DIM,
    Tables,
)
from kernelframe.session import task_slots
from kernelframe.storage import checkpoint

PAIR_COLUMNS = [f"bigint({name}) AS {name}" for name in agreement.PAIR_COUNTS]

ATTACH_LABELS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {DISTINCT_RUNS_SQL}, {LATEST_TRUTH_SQL}
SELECT run_name, point_id, cluster_label, truth, list_dot_product(vec, vec) AS sq_norm
FROM sound JOIN runs USING (point_id) JOIN truths USING (point_id)
"""


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join each point to its cluster label in every run and to its ground-truth class."""
    tables = Tables(spark, folder)
    points = tables.points().select("id", squared_norm("vec").alias("sq_norm"))
    labelled = agreement.join_labels(points, tables.truth(), tables.runs())
    return labelled.selectExpr(
        "run_name", "id AS point_id", "label AS cluster_label", "truth", "sq_norm"
    )


CONTINGENCY_TABLE_SQL = f"""
WITH {DISTINCT_RUNS_SQL}, {LATEST_TRUTH_SQL},
counted AS (
    SELECT run_name, cluster_label, truth, count(*) AS n_points FROM runs JOIN truths USING (point_id) GROUP BY ALL
)
SELECT *, sum(n_points) OVER (PARTITION BY run_name, cluster_label)::BIGINT AS cluster_size,
          sum(n_points) OVER (PARTITION BY run_name, truth)::BIGINT AS class_size
FROM counted
"""


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate each run's clusters against ground truth, showing which classes were merged or split."""
    table = agreement.build_contingency_table(
        _runs_with_truth(Tables(spark, folder)), ["run_name"]
    )
    return agreement.with_marginal_totals(table, ["run_name"]).withColumnRenamed(
        "label", "cluster_label"
    )


PAIR_COUNTS_SQL = """
    count(*) FILTER (a.point_id = b.point_id) AS n_points,
    count(*) FILTER (a.point_id < b.point_id AND a.cluster_label = b.cluster_label AND a.truth = b.truth) AS tp,
    count(*) FILTER (a.point_id < b.point_id AND a.cluster_label <> b.cluster_label AND a.truth <> b.truth) AS tn,
    count(*) FILTER (a.point_id < b.point_id AND a.cluster_label = b.cluster_label AND a.truth <> b.truth) AS fp,
    count(*) FILTER (a.point_id < b.point_id AND a.cluster_label <> b.cluster_label AND a.truth = b.truth) AS fn
"""

RAND_INDEX_SQL = f"""
WITH {DISTINCT_RUNS_SQL}, {LATEST_TRUTH_SQL},
labelled AS (SELECT * FROM runs JOIN truths USING (point_id)),
counted AS (SELECT run_name, {PAIR_COUNTS_SQL} FROM labelled a JOIN labelled b USING (run_name) GROUP BY run_name)
SELECT *, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS rand_index FROM counted
"""


def rand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's pair confusion counts and Rand index against ground truth."""
    scores = agreement.rand_index(_runs_with_truth(Tables(spark, folder)), ["run_name"])
    return scores.selectExpr("run_name", "n_points", *PAIR_COLUMNS, "rand_index")


PAIR_CONFUSION_BY_SOURCE_SQL = f"""
WITH {DISTINCT_RUNS_SQL}, {LATEST_TRUTH_SQL},
labelled AS (
    SELECT run_name, source_id, point_id, cluster_label, truth
    FROM runs JOIN truths USING (point_id) JOIN points USING (point_id)
)
SELECT run_name, source_id, {PAIR_COUNTS_SQL} FROM labelled a JOIN labelled b USING (run_name, source_id) GROUP BY ALL
"""


def pair_confusion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pair confusion counts per run and source, to find where a clustering performs poorly."""
    tables = Tables(spark, folder)
    group_keys = ["run_name", "source_id"]
    sources = (
        tables.raw_points().filter("source_id IS NOT NULL").select("id", "source_id")
    )
    labelled = agreement.join_labels(sources, tables.truth(), tables.runs())
    return agreement.rand_index(labelled, group_keys).selectExpr(
        *group_keys, "n_points", *PAIR_COLUMNS
    )


RUN_AGREEMENT_SQL = f"""
WITH {DISTINCT_RUNS_SQL},
labelled AS (
    SELECT x.run_name AS run_a, y.run_name AS run_b, point_id, x.cluster_label, y.cluster_label AS truth
    FROM runs x JOIN runs y USING (point_id) WHERE x.run_name < y.run_name
),
counted AS (SELECT run_a, run_b, {PAIR_COUNTS_SQL} FROM labelled a JOIN labelled b USING (run_a, run_b) GROUP BY ALL)
SELECT run_a, run_b, n_points, tp + tn AS agreeing_pairs, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS rand_index
FROM counted
"""


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Rand index for every pair of runs. No ground truth is required."""
    scores = agreement.pairwise_run_agreement(
        Tables(spark, folder).run_rows(), "run_name"
    )
    return scores.selectExpr(
        "run_a", "run_b", "n_points", "bigint(tp + tn) AS agreeing_pairs", "rand_index"
    )


CLUSTER_DISTANCES_SQL = f"""
WITH {SOUND_POINTS_SQL}, {LATEST_TRUTH_SQL},
labelled AS (SELECT point_id, truth, vec FROM sound JOIN truths USING (point_id))
SELECT a.point_id, a.truth AS own_label, b.truth AS other_label,
       avg(pow(list_distance(a.vec, b.vec), 2)) AS mean_sq_dist
FROM labelled a, labelled b GROUP BY ALL
"""


def cluster_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean squared distance from each labelled point to the members of each ground-truth class."""
    distances = silhouette.cluster_distances(
        _points_by_class(Tables(spark, folder)), VECTOR_DIM
    )
    return distances.toDF("point_id", "own_label", "other_label", "mean_sq_dist")


SILHOUETTE_POINTS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {DISTINCT_RUNS_SQL},
labelled AS (SELECT run_name, point_id, cluster_label, vec FROM sound JOIN runs USING (point_id)),
means AS (
    SELECT run_name, x.point_id, x.cluster_label, y.cluster_label AS other,
           avg(pow(list_distance(x.vec, y.vec), 2)) AS mean
    FROM labelled x JOIN labelled y USING (run_name) GROUP BY ALL
),
measured AS (
    SELECT run_name, point_id, cluster_label,
           min(mean) FILTER (other = cluster_label) AS a,
           min(mean) FILTER (other <> cluster_label) AS b,
           first(other ORDER BY mean, other) FILTER (other <> cluster_label) AS nearest_label
    FROM means GROUP BY ALL
)
SELECT *, (b - a) / nullif(greatest(a, b), 0) AS silhouette FROM measured
"""


def silhouette_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every point's silhouette score and nearest neighbouring cluster in each run."""
    scores = silhouette.silhouettes(
        _points_by_run(Tables(spark, folder)), VECTOR_DIM, "run_name"
    )
    return scores.withColumnsRenamed({"id": "point_id", "label": "cluster_label"})


SILHOUETTE_BY_CLUSTER_SQL = f"""
SELECT run_name, cluster_label, count(*) AS n_points, sum(a) / 2 AS sse, avg(silhouette) AS silhouette
FROM ({SILHOUETTE_POINTS_SQL}) GROUP BY ALL
"""


def silhouette_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, sum of squared errors and mean silhouette score per run and cluster."""
    profiles = silhouette.cluster_profiles(
        _points_by_run(Tables(spark, folder)), VECTOR_DIM, "run_name"
    )
    return profiles.selectExpr(
        "run_name", "label AS cluster_label", "n_points", "sse", "silhouette"
    )


CLUSTER_REPORT_SQL = f"""
WITH {LATEST_TRUTH_SQL}, scored AS MATERIALIZED ({SILHOUETTE_POINTS_SQL}),
labelled AS (SELECT run_name, point_id, cluster_label, truth FROM scored JOIN truths USING (point_id)),
counted AS (SELECT run_name, {PAIR_COUNTS_SQL} FROM labelled a JOIN labelled b USING (run_name) GROUP BY run_name),
shapes AS (
    SELECT run_name, count(*) AS n_points, count(DISTINCT cluster_label) AS n_clusters, sum(a) / 2 AS wssse,
           avg(silhouette) AS silhouette
    FROM scored GROUP BY run_name
)
SELECT shapes.*, coalesce(counted.n_points, 0) AS n_labelled, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS rand_index
FROM shapes LEFT JOIN counted USING (run_name)
"""


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per run with its size, WSSSE, mean silhouette score and Rand index."""
    tables = Tables(spark, folder)
    labelled = _points_by_run(tables)
    rand_scores = agreement.rand_index(
        agreement.join_labels(labelled, tables.truth()), ["run_name"]
    )
    report = silhouette.clustering_scores(labelled, VECTOR_DIM, "run_name").join(
        rand_scores.selectExpr("run_name", "n_points AS n_labelled", "rand_index"),
        "run_name",
        "left",
    )
    return report.fillna({"n_labelled": 0})


def estimate_euclidean_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ground-truth class's mean silhouette score in linear time, using unsquared Euclidean distance."""
    scores = silhouette.euclidean_silhouettes(
        _points_by_class(Tables(spark, folder)), VECTOR_DIM, seed=SEED
    )
    by_class = scores.groupBy(col("label").alias("class_label"))
    return by_class.agg(
        count("*").alias("n_points"), avg("silhouette").alias("silhouette")
    )


def _runs_with_truth(tables: Tables) -> DataFrame:
    return agreement.join_labels(tables.runs(), tables.truth())


def _points_by_run(tables: Tables) -> DataFrame:
    return _join_points_to_labels(tables, tables.runs())


def _points_by_class(tables: Tables) -> DataFrame:
    return _join_points_to_labels(
        tables, tables.truth().withColumnRenamed("truth", "label")
    )


def _join_points_to_labels(tables: Tables, labels: DataFrame) -> DataFrame:
    """Join points to labels across all cores and checkpoint the result, since silhouettes need several passes.

    Each vector is checkpointed once, with an array of its labels that has at most one entry per run.
    """
    n_partitions = task_slots(tables.spark)
    label_struct = struct(*labels.drop("id").columns)
    labels_by_id = (
        labels.repartition(n_partitions, "id")
        .groupBy("id")
        .agg(collect_list(label_struct).alias("labels"))
    )
    joined = checkpoint(
        agreement.join_labels(
            tables.points().repartition(n_partitions, "id"), labels_by_id
        )
    )
    return joined.select("id", "vec", inline("labels"))
