"""Mine hard negatives for contrastive training from labelled embeddings.

A good negative scores almost as high against its anchor as a positive does. One that scores even higher is
probably mislabelled, so negatives are selected from a range below each positive's score. See Moreira et al.,
"NV-Retriever: Improving Text Embedding Models with Effective Hard-Negative Mining", 2024.

Vectors are quantized to integers, so scores, ties and range bounds are exact on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
)

from kernelframe.llm.angles import EXCLUDED, MAX_SCORE, AngularIndex
from kernelframe.storage import materialize


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``vec_id, label, embedding`` to ``id, label, vec``, quantizing each component to ``floor(scale * x)``.

    Rows are dropped if the id, label or vector is null, or if any component is null, non-finite or too
    large for a 64-bit integer. An empty vector is treated as a zero vector.
    """
    scaled_expr = f"{scale} * double(x)"
    non_null_rows = embeddings.select("vec_id", "label", "embedding").dropna()
    return non_null_rows.filter(
        f"forall(embedding, x -> abs({scaled_expr}) < {2**63}D)"
    ).selectExpr(
        "bigint(vec_id) AS id",
        "bigint(label) AS label",
        f"transform(embedding, x -> floor({scaled_expr})) AS vec",
    )


def find_top_positives(
    index: AngularIndex, is_anchor: Column, n_positives: int = 5
) -> DataFrame:
    """Return each ``anchor`` row number with ``positives``: the ``id, score`` of the top other rows with its label."""
    anchors = index.rows.filter(is_anchor).withColumn(
        "windows", array(_score_range(lit(EXCLUDED), lit(MAX_SCORE)))
    )
    ranked = sort_array(collect_list(struct("rank", "id", "score")))
    return (
        index.search(anchors, n_positives, same_label=True)
        .groupBy("anchor")
        .agg(ranked.alias("positives"))
    )


def mine_hard_negatives(
    index: AngularIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return triplets as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a predicate on ``id`` and ``label``. For each of an anchor's top ``n_positives``, the
    negatives are the top ``n_negatives`` rows with a different label that score within ``percent_range``
    (inclusive) of the positive's score. Rows are ranked by descending score, then ascending id. A positive
    scoring below zero has no negatives, and an anchor whose label has no other rows produces no output.
    Duplicate rows count separately and can be each other's positives. Pairs whose score overflows 64 bits
    are skipped.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "the counts must be positive, and the percentages in rising order from 0 to 100"
        )
    min_percent, max_percent = percent_range

    def get_negative_score_range(positive):
        one_percent = positive["score"].cast("decimal(19, 0)") / 100
        return _score_range(
            ceil(one_percent * min_percent), floor(one_percent * max_percent)
        )

    positives = find_top_positives(index, is_anchor, n_positives).withColumnRenamed(
        "anchor", "row"
    )
    anchors = materialize(
        index.rows.filter(is_anchor).join(positives.hint("merge"), "row")
    )
    queries = anchors.withColumn(
        "windows", transform("positives", get_negative_score_range)
    ).drop("positives")
    pairs = anchors.selectExpr(
        "row AS anchor",
        "id AS anchor_id",
        "posexplode(positives) AS (window, positive)",
    )
    triplets = index.search(queries, n_negatives, same_label=False).join(
        pairs.hint("merge"), ["anchor", "window"]
    )
    return triplets.selectExpr(
        "anchor_id",
        "positive.id AS positive_id",
        "rank",
        "id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )


def _score_range(low: Column, high: Column) -> Column:
    return struct(
        greatest(low.cast("long"), lit(EXCLUDED + 1)).alias("low"),
        high.cast("long").alias("high"),
    )
