"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures, verified on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. The multi-index finds all nodes whose signatures are within its radius. These pairs are merged into
   candidate groups rather than enumerated, and a bucket too large to compare is merged as a whole.
3. Only texts in a candidate group are read again. The final groups are the connected components under the
   exact Jaccard test within each one. Pages that only share a template are separated by their rarest shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A text that is null or has no words never matches
another.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    when,
)

from kernelframe.llm import minhash, rare_shingles
from kernelframe.llm.columns import doc_key
from kernelframe.llm.components import with_components
from kernelframe.llm.keys import KeyFilter, join_groups
from kernelframe.llm.linking import (
    find_exact_components,
    plan_group_blocks,
    find_approximate_components,
)
from kernelframe.session import task_slots
from kernelframe.storage import materialize

BLOCK_SIGNATURES = 128
BLOCK_SETS = 128
BLOCK_SHINGLES = 1 << 18


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. ``miss_rate`` is the probability that a pair exactly at the threshold is
    missed because its signatures are too far apart; it falls quickly for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a duplicate group, returning ``doc_id, n_shingles, component_id, kept, group_size``.

        ``component_id`` is the group's smallest id, with nulls ordered last. ``kept`` is true for every row
        with that id, including duplicate rows.
        """
        return self._grouped(docs).selectExpr(
            "doc.doc_id",
            "n_shingles",
            "first.doc.doc_id AS component_id",
            "doc.doc_id <=> first.doc.doc_id AS kept",
            "group_size",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the row with the smallest id in each group.

        Ties between rows with the same id and text are broken arbitrarily. Singleton groups are not shuffled.
        """
        duplicates = self._grouped(docs).filter("group_size > 1")
        keep_flags = materialize(
            duplicates.selectExpr("doc", "doc = first.doc AS stays").distinct()
        )
        rows = docs.select(struct("*").alias("row"), doc_key())
        candidates, singletons = KeyFilter.of(keep_flags, "doc").split(rows, "doc")
        deduplicated = candidates.dropDuplicates(["doc"]).join(
            keep_flags.filter("NOT stays"), "doc", "left_anti"
        )
        return singletons.select("row.*").union(deduplicated.select("row.*"))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc, n_shingles`` with its group's ``first`` document and ``group_size``."""
        sketches = docs.select(
            doc_key(), minhash.sketch("text", self.width, self.seed).alias("sketch")
        )
        fallback_digest = unhex(md5(to_json("doc")))
        digest = (
            when(col("sketch.n_shingles") > 0, col("sketch.digest"))
            .otherwise(fallback_digest)
            .alias("digest")
        )
        # Duplicate rows are otherwise identical, so a materialized row id is needed to spread them across tasks.
        row_id = monotonically_increasing_id().alias("row")
        sketches = materialize(
            sketches.select(
                "doc", "sketch.n_shingles", digest, "sketch.signature", row_id
            )
        )

        first_doc = F.min(struct(isnull("doc.doc_id").alias("has_no_id"), "doc")).alias(
            "first"
        )
        sketch_aggs = [
            any_value(name).alias(name) for name in ("n_shingles", "signature")
        ]
        nodes = sketches.groupBy("digest").agg(
            first_doc, count("*").alias("copies"), *sketch_aggs
        )
        n_rows = sketches.count()
        # Node ids are nondeterministic, but stable once materialized.
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), n_rows
        )

        components = self._confirmed(docs, nodes, self._neighbourhoods(nodes))
        nodes = materialize(
            with_components(
                nodes.select("node", "digest", "first", "copies"), components
            ),
            n_rows,
        )
        component_stats = nodes.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("group_size"),
            count("*").alias("n_nodes"),
        )
        nodes = join_groups(
            nodes.drop("first"),
            materialize(component_stats, n_rows),
            "component",
            "n_nodes",
            "node",
        )
        return join_groups(
            sketches.drop("signature"),
            materialize(nodes, n_rows),
            "digest",
            "copies",
            "row",
        )

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Run the Hamming join, returning each matched ``node``, its candidate ``group`` and its centrality ``weight``."""
        index = minhash.MultiIndex.for_similarity(self.threshold, self.miss_rate)
        signatures = nodes.filter("n_shingles > 0").select("node", "signature")
        postings = index.buckets(
            signatures.repartition(task_slots(nodes.sparkSession), "node")
        )
        collision_filter = KeyFilter.of(
            postings.groupBy("group").count().filter("count > 1"), "group"
        )
        members = _merge_buckets(
            materialize(collision_filter.narrow(postings, "group"))
        )
        blocks = plan_group_blocks(
            members.selectExpr(
                "group", "node", f"1D / {BLOCK_SIGNATURES} AS load", "-node AS weight"
            )
        )
        components = find_approximate_components(
            blocks, signatures.toDF("node", "payload"), index.within_radius
        )

        # The original of many edited copies falls in the largest buckets, which makes it the best pivot.
        centrality = members.groupBy("node").agg(F.sum("company").alias("weight"))
        roots = components.select("other", "other").distinct()
        return components.union(roots).toDF("node", "group").join(centrality, "node")

    def _confirmed(
        self, docs: DataFrame, nodes: DataFrame, candidate_groups: DataFrame
    ) -> DataFrame:
        """Verify the candidate groups with the exact Jaccard test and return the connected components."""
        load = least(
            greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS)), lit(1)
        )
        members = candidate_groups.join(
            nodes.select("node", "first.doc", load.alias("load")), "node"
        )
        members = materialize(members, nodes.count())
        texts = (
            KeyFilter.of(members, "doc")
            .narrow(docs.select(doc_key(), "text"), "doc")
            .dropDuplicates(["doc"])
        )
        sets = texts.join(members, "doc").select(
            "node", minhash.shingles("text", self.width).alias("payload")
        )
        build_predicate = partial(minhash.jaccard_at_least, self.threshold)
        regroup = partial(rare_shingles.regroup, self.threshold)
        return find_exact_components(
            plan_group_blocks(members.drop("doc")),
            materialize(sets),
            build_predicate,
            regroup,
        )


def _merge_buckets(postings: DataFrame) -> DataFrame:
    """Merge buckets with the same minimum node id, returning ``group, node`` and summed bucket sizes as ``company``.

    The probability that two buckets share their minimum node is roughly their Jaccard similarity. A cluster of
    near duplicates, which fills one bucket per symbol, is therefore compared a few times instead of a hundred.
    Both sides of the join are materialized, which lets Spark split a skewed bucket.
    """
    n_postings = postings.count()
    buckets = postings.groupBy("group").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    members = postings.join(
        materialize(buckets.filter("size > 1"), n_postings).hint("merge"), "group"
    )
    return materialize(
        members.groupBy("least", "node").sum("size").toDF("group", "node", "company"),
        n_postings,
    )
