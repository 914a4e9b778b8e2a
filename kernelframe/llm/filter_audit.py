"""Audit how many documents, including labelled ones, each filter removes under every filter ordering.

The texts are scanned once, and the rows that fail each filter are saved to a table. All counts come from
left-anti and left-semi joins against those tables. A step's result depends on which filters precede it
but not on their order, so the joins run over the 2^n filter subsets, encoded as bitmasks, and only the
counts are expanded to the n! orderings. The join key is a unique row id, so large sources and duplicate
groups cannot cause skew. Rows are exploded by subset only after the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    size,
    split,
    unhex,
    when,
)

from kernelframe.functions.batches import create_df_from_rows
from kernelframe.llm.columns import text_or_empty
from kernelframe.llm.keys import MIN_ROWS_PER_SALT, join_groups
from kernelframe.operators.joins import Salting
from kernelframe.session import run_concurrently, task_slots
from kernelframe.storage import materialize, new_output_path, save_table

# Limits the broadcast table of steps across all orderings to 35,280 rows.
MAX_FILTERS = 7
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DuplicateFilter:
    """Reject a row if one with a smaller ``doc_id`` has the same ``key``, even if that row is itself filtered out.

    Comparisons with null keys or null ids never match.
    """

    key: Column


def fewer_words_than(min_words: int) -> Column:
    """Reject texts with fewer than ``min_words`` words, splitting on ASCII whitespace."""
    return size(_words()) < min_words


def distinct_words_below(percent: int) -> Column:
    """Reject texts whose case-sensitive distinct word count is below ``percent`` of their total word count."""
    return (
        size(array_distinct(_words())).cast("long") * 100
        < size(_words()).cast("long") * percent
    )


def capitals_above(percent: int) -> Column:
    """Reject texts in which A-Z make up more than ``percent`` of the code points."""
    text = text_or_empty()
    return (
        regexp_count(text, lit("[A-Z]")).cast("long") * 100
        > length(text).cast("long") * percent
    )


def matches(pattern: str) -> Column:
    """Reject texts that contain a match for the regular expression."""
    return text_or_empty().rlike(pattern)


def duplicate_text_filter() -> DuplicateFilter:
    """Reject texts that exactly duplicate a document with a smaller id."""
    return DuplicateFilter(unhex(sha2(text_or_empty(), 256)))


@dataclass(frozen=True)
class FilterAudit:
    """The audited ``population`` (``row, part, marks``) and each filter's ``failing`` rows (``row, doc_id``)."""

    population: DataFrame
    failing: Mapping[str, DataFrame]
    mark_names: tuple[str, ...]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        filters: Mapping[str, Column | DuplicateFilter],
        part: Column | str = "source",
        labels: DataFrame | None = None,
        output: str | None = None,
    ) -> FilterAudit:
        """Apply each filter to all rows and save the failing ids under the filter's name in ``output``.

        A filter is either a failure condition, where null passes, or a :class:`DuplicateFilter`. Counts are
        grouped by ``part``, with null treated as the empty string. ``labels`` has a ``doc_id`` and boolean label
        columns, and removals are counted for each label. A document has a label if it is true in any of its
        label rows. Duplicate rows are counted separately.
        """
        if not 1 <= len(filters) <= MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
        spark = docs.sparkSession
        output = output or new_output_path(spark, "failing-ids")
        filter_exprs = [
            rule.key if isinstance(rule, DuplicateFilter) else rule
            for rule in filters.values()
        ]
        evaluated = docs.select(
            "doc_id",
            coalesce(concat(part).cast("string"), lit("")).alias("part"),
            *(expr.alias(f"test_{index}") for index, expr in enumerate(filter_exprs)),
        )
        # Row ids are nondeterministic, so materialize them to keep them stable.
        evaluated = materialize(
            evaluated.withColumn("row", monotonically_increasing_id())
        )

        def save_failing_rows(index, name):
            results = evaluated.select(
                "row", "doc_id", col(f"test_{index}").alias("test")
            )
            failing = (
                _find_duplicate_rows(results)
                if isinstance(filters[name], DuplicateFilter)
                else results.filter("test")
            )
            return save_table(failing.select("row", "doc_id"), f"{output}/{name}")

        tables = run_concurrently(
            spark,
            [
                partial(save_failing_rows, index, name)
                for index, name in enumerate(filters)
            ],
        )
        label_cols = tuple(labels.drop("doc_id").columns) if labels is not None else ()
        population = evaluated.select("row", "doc_id", "part")
        population = _with_label_flags(population, labels) if label_cols else population
        return cls(population.drop("doc_id"), dict(zip(filters, tables)), label_cols)

    def report(self, separator: str = "") -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and ``step``, including rows with zero counts.

        ``filter_order`` is the filter names joined by ``separator``. ``kept`` counts the documents remaining after
        the step and ``removed`` those it drops. Of the documents that fail the step's ``filter``, ``redundant``
        counts those already removed and ``unique_fails`` those that fail no other filter. ``<label>_lost`` counts
        removed documents with that label, and ``shapley`` is the filter's ``removed`` summed over all orderings.
        Empty input produces no rows.
        """
        loss_cols = [f"{name}_lost" for name in self.mark_names]
        steps = self._counts(loss_cols).join(
            broadcast(self._steps(separator)), ["prefix", "bit"]
        )
        filter_window = Window.partitionBy("part", "bit")
        removed_in_last_step = when(col("step") == len(self.failing), col("removed"))
        return steps.select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            F.max(removed_in_last_step).over(filter_window).alias("unique_fails"),
            *loss_cols,
            F.sum("removed").over(filter_window).alias("shapley"),
            "filter",
        )

    def _bits(self) -> dict[str, int]:
        return {name: 1 << index for index, name in enumerate(self.failing)}

    def _steps(self, separator: str) -> DataFrame:
        """List the steps of every ordering, with the filter's ``bit`` and a ``prefix`` bitmask of preceding filters."""
        bits = self._bits()
        steps = [
            (
                separator.join(order),
                index + 1,
                name,
                sum(map(bits.get, order[:index])),
                bits[name],
            )
            for order in permutations(bits)
            for index, name in enumerate(order)
        ]
        schema = "filter_order STRING, step INT, filter STRING, prefix INT, bit INT"
        return create_df_from_rows(self.population.sparkSession, steps, schema)

    def _counts(self, loss_cols: list[str]) -> DataFrame:
        """Compute counts per ``part`` for each filter ``bit`` applied after each filter subset ``prefix``."""
        bits = self._bits()
        tables = (
            ids.selectExpr("row AS failed_row", f"{bits[name]} AS failed")
            for name, ids in self.failing.items()
        )
        failures = reduce(DataFrame.union, tables).hint("shuffle_hash")
        rows = self.population.repartition(
            task_slots(self.population.sparkSession), "row"
        )
        filter_bits = explode(lit([*bits.values()]))
        subset_masks = explode(lit([*range(1 << len(bits))]))

        def fails_any(mask_col):
            return F.expr(f"row = failed_row AND {mask_col} & failed != 0")

        def explode_prefixes(df):
            return df.withColumn("prefix", subset_masks).filter("prefix & bit = 0")

        passing_rows = rows.withColumn("applied", subset_masks).join(
            failures, fails_any("applied"), "left_anti"
        )
        failing_rows = explode_prefixes(
            rows.withColumn("bit", filter_bits).join(
                failures, fails_any("bit"), "left_semi"
            )
        )
        removed_rows = failing_rows.join(failures, fails_any("prefix"), "left_anti")
        redundant_rows = failing_rows.join(failures, fails_any("prefix"), "left_semi")

        group_cols = ["part", "prefix", "bit"]
        kept_counts = (
            passing_rows.groupBy("part", "applied")
            .count()
            .withColumn("bit", filter_bits)
            .filter("applied & bit != 0")
        )
        loss_aggs = [
            count_if(col("marks")[index]).alias(name)
            for index, name in enumerate(loss_cols)
        ]
        counts = [
            explode_prefixes(
                self.population.select("part").distinct().withColumn("bit", filter_bits)
            ),
            kept_counts.selectExpr(
                "part", "applied - bit AS prefix", "bit", "count AS kept"
            ),
            removed_rows.groupBy(*group_cols).agg(
                count("*").alias("removed"), *loss_aggs
            ),
            redundant_rows.groupBy(*group_cols).agg(count("*").alias("redundant")),
        ]
        counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts
        )
        totals = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("kept", "removed", "redundant", *loss_cols)
        )
        return counts.repartition("part", "bit").groupBy(*group_cols).agg(*totals)


def _words() -> Column:
    return array_remove(split(text_or_empty(), WHITE_SPACE), "")


def _find_duplicate_rows(results: DataFrame) -> DataFrame:
    """Return rows whose ``test`` value also occurs in a row with a smaller ``doc_id``."""
    groups = results.groupBy("test").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    groups = materialize(groups.filter("size > 1")).hint("merge")
    return join_groups(results, groups, "test", "size", by="row").filter(
        "doc_id > first_id"
    )


def _with_label_flags(population: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``marks``, an array with one boolean per label column, or null for unlabelled rows."""
    label_flags = labels.groupBy("doc_id").agg(
        array(*map(bool_or, labels.drop("doc_id").columns)).alias("marks")
    )
    salting = Salting.of(population, "doc_id", min_rows=MIN_ROWS_PER_SALT)
    return materialize(
        salting.join(population, label_flags.hint("merge"), "doc_id", "left", by="row")
    )
