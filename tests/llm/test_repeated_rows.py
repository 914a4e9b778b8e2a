"""Test that a table dominated by one duplicated row does not cause partition skew."""

import math
from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from kernelframe.llm.lm_scoring import LanguageModel
from kernelframe.llm.near_dedup import NearDuplicateDetector
from kernelframe.session import fixed_plans
from tests.llm import corpus
from tests.support import assert_close


def test_near_dedup_distributes_duplicate_rows_across_partitions(spark):
    text = corpus.generate_text(1, 30)
    duplicates_df = spark.range(100_000).select(
        lit(7).cast("long").alias("doc_id"), lit(text).alias("text")
    )
    other_df = spark.createDataFrame(
        [(3, corpus.replace_words(text, 29)), (9, corpus.generate_text(2))],
        duplicates_df.schema,
    )
    groups = NearDuplicateDetector().groups(duplicates_df.union(other_df))
    with fixed_plans(spark):
        with_partition_df = groups.withColumn("task", spark_partition_id())
        counts = (
            with_partition_df.groupBy("task", "doc_id", "component_id", "group_size")
            .count()
            .collect()
        )
    rows_per_partition = Counter()
    result_counts = Counter()
    for partition_id, *result, n_rows in counts:
        rows_per_partition[partition_id] += n_rows
        result_counts[tuple(result)] += n_rows
    assert result_counts == {(7, 3, 100_001): 100_000, (3, 3, 100_001): 1, (9, 9, 1): 1}
    assert max(rows_per_partition.values()) < 34_000


def test_lm_scoring_distributes_duplicate_rows_across_partitions(spark):
    model = LanguageModel.fit(corpus.make_documents_df(spark, [(1, "one two two")]))
    duplicates_df = spark.range(100_000).selectExpr(
        "7L AS doc_id", "'two unseen' AS text"
    )
    scores = model.score(duplicates_df)
    with fixed_plans(spark):
        counts = (
            scores.withColumn("task", spark_partition_id())
            .groupBy("task", *scores.columns)
            .count()
            .collect()
        )
    rows_per_partition = Counter()
    for row in counts:
        rows_per_partition[row.task] += row["count"]
        assert (row.doc_id, row.n_tokens, row.n_known) == (7, 3, 2)
        assert_close(row.base_score, math.log10(2.1 * 0.1 * 1.1 / 4.4**3))
    assert (
        rows_per_partition.total() == 100_000
        and max(rows_per_partition.values()) < 20_000
    )
