"""Agreement metrics for two labellings, computed from their contingency table to avoid enumerating all pairs.

Pair counts use ``DECIMAL(38, 0)`` because they overflow 64-bit integers beyond four billion points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping_id

from kernelframe.operators.joins import latest_per_key

PAIR_COUNTS = ("tp", "tn", "fp", "fn")
PAIR_SCORES_SCHEMA = "tp DECIMAL(38, 0), tn DECIMAL(38, 0), fp DECIMAL(38, 0), fn DECIMAL(38, 0), rand_index DOUBLE"
# Keep the latest label, breaking timestamp ties by the smallest label.
LABEL_ORDER = ("labelled_at", "-bigint(truth)")


def get_latest_ground_truth(annotations_df: DataFrame) -> DataFrame:
    """Return the latest ``id, truth`` per id from ``id, truth, labelled_at`` annotations, ignoring null labels."""
    labelled_df = annotations_df.select("id", "truth", "labelled_at").filter(
        "truth IS NOT NULL"
    )
    return latest_per_key(labelled_df, ["id"], LABEL_ORDER).drop("labelled_at")


def join_labels(df: DataFrame, *label_dfs: DataFrame) -> DataFrame:
    """Inner join each labelling on id, dropping ids that are missing from any of them."""
    for labels_df in label_dfs:
        df = df.join(labels_df, "id")
    return df


def build_contingency_table(
    labelled_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_points`` for each observed combination of ``label`` and ``truth`` within a group."""
    return labelled_df.groupBy(*group_cols, "label", "truth").agg(
        count("*").alias("n_points")
    )


def with_marginal_totals(
    contingency_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a contingency table's totals per label and per truth: ``cluster_size`` and ``class_size``."""
    df = contingency_df
    for key, name in (("label", "cluster_size"), ("truth", "class_size")):
        df = df.join(
            contingency_df.groupBy(*group_cols, key).agg(F.sum("n_points").alias(name)),
            [*group_cols, key],
        )
    return df.select(*contingency_df.columns, "cluster_size", "class_size")


def pair_confusion(
    contingency_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_points, tp, tn, fp, fn, rand_index`` per group of a contingency table.

    Of the unordered pairs, ``tp`` share a cluster in both labellings, ``tn`` in neither, ``fp``
    only in ``label`` and ``fn`` only in ``truth``. The Rand index is the fraction of pairs in ``tp``
    or ``tn``. It is not adjusted for chance, and is null when there are no pairs.
    """
    cell_keys = [*group_cols, "label", "truth"]
    cluster_keys = [*group_cols, "label"]
    class_keys = [*group_cols, "truth"]
    sizes_df = contingency_df.groupingSets(
        [cell_keys, cluster_keys, class_keys], *cell_keys
    ).agg(F.sum("n_points").alias("size"), grouping_id().alias("level"))

    def pair_count_sql(size: str) -> str:
        return f"CAST(CAST({size} AS DECIMAL(19, 0)) * CAST({size} - 1 AS DECIMAL(18, 0)) / 2 AS DECIMAL(38, 0))"

    def sum_at_level(value: str, level: int, name: str):
        return expr(
            f"coalesce(sum({value}) FILTER (WHERE level = {level}), 0) AS {name}"
        )

    totals_df = sizes_df.groupBy(*group_cols).agg(
        sum_at_level("size", 0, "n_points"),
        sum_at_level(pair_count_sql("size"), 0, "tp"),
        sum_at_level(pair_count_sql("size"), 1, "same_label"),
        sum_at_level(pair_count_sql("size"), 2, "same_truth"),
    )
    counts_df = totals_df.selectExpr(
        *group_cols,
        "n_points",
        "tp",
        f"{pair_count_sql('n_points')} - same_label - same_truth + tp AS tn",
        "same_label - tp AS fp",
        "same_truth - tp AS fn",
    )
    return counts_df.withColumn(
        "rand_index", expr("try_divide(double(tp + tn), double(tp + tn + fp + fn))")
    )


def rand_index(labelled_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`pair_confusion` from labelled rows, skipping those with a null ``label`` or ``truth``."""
    return pair_confusion(
        build_contingency_table(
            labelled_df.dropna(subset=["label", "truth"]), group_cols
        ),
        group_cols,
    )


def pairwise_run_agreement(labels_df: DataFrame, run_col: str) -> DataFrame:
    """Compute :func:`pair_confusion` for each pair of runs that share an id, keyed by ``run_a < run_b``.

    Ids with the same label pattern across runs are aggregated first. Runs are then paired once per
    pattern rather than once per id, without a self-join on the labels.
    """
    per_id_df = labels_df.groupBy("id").agg(
        expr(f"sort_array(collect_set(struct({run_col} AS run, label))) AS pattern")
    )
    patterns_df = per_id_df.groupBy("pattern").count()
    exploded_df = patterns_df.selectExpr(
        "count", "pattern", "posexplode(pattern) AS (place, a)"
    ).selectExpr("count", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b")
    pairs_df = exploded_df.selectExpr(
        "a.run AS run_a",
        "b.run AS run_b",
        "a.label AS label",
        "b.label AS truth",
        "count",
    )
    contingency_df = pairs_df.groupBy("run_a", "run_b", "label", "truth").agg(
        F.sum("count").alias("n_points")
    )
    return pair_confusion(contingency_df, ["run_a", "run_b"])
