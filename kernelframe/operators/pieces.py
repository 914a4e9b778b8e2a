"""Run iterative algorithms on many large groups in parallel.

Each group's rows are split into shards of bounded size, and each group has a small state, such as its
centres, stored in a DataFrame. Each pass cogroups every shard with its group's state, so the number of
Spark jobs does not depend on the number of groups, and no per-group data is collected to the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kernelframe.functions.batches import (
    arrow_schema,
    extend_schema,
    to_batch,
    to_table,
)
from kernelframe.operators import tiles

STATE_SCHEMA = "state BINARY, is_done BOOLEAN"


def serialize_state(state: Any) -> bytes:
    """Serialize a state for a binary column, including its class, since executors may not have this package."""
    return cloudpickle.dumps(state)


@dataclass(frozen=True)
class ShardedGroups:
    """Grouped ``rows`` with an ``id``, a ``group`` column and ``_blocks``, the group's shard count.

    Rows are assigned to shards by id, unless a ``_piece`` column already specifies the shard.
    """

    rows: DataFrame
    group: str

    def initial(self, state: Any) -> DataFrame:
        """Return ``group, _blocks, state`` with every group initialized to the same state."""
        return (
            self.rows.select(self.group, "_blocks")
            .distinct()
            .withColumn("state", lit(serialize_state(state)))
        )

    def map(
        self,
        states: DataFrame,
        func: Callable[[pa.Table, Any], Sequence[Any]],
        keep_cols: Sequence[str],
        added_schema: str,
    ) -> DataFrame:
        """Return ``keep_cols`` plus the columns from ``func(shard, state)``, skipping groups without a state."""

        def map_shard(shard, state):
            return [
                *(shard[name] for name in keep_cols),
                *func(shard, pickle.loads(state)),
            ]

        return self._meet(states, map_shard, keep_cols, added_schema)

    def update(
        self,
        states: DataFrame,
        summarize: Callable[[pa.Table, Any], Any],
        merge: Callable[[Any, Any], Any],
        update_state: Callable[..., tuple[Any, bool]],
        side_inputs: DataFrame | None = None,
    ) -> DataFrame:
        """Merge each group's shard summaries and return its next state and ``is_done`` from ``update_state(state, total)``.

        A group's ``reserve`` value in ``side_inputs`` is passed to ``update_state`` as an extra argument
        without being replicated to the shards.
        """
        keys = [self.group, "_blocks"]
        schema = extend_schema(self.rows, keys, STATE_SCHEMA)
        pa_schema = arrow_schema(schema)

        def summarize_shard(shard, state):
            summary = pickle.dumps(summarize(shard, pickle.loads(state)))
            return [*(shard[name][:1] for name in keys), [state], [summary]]

        def update_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, extra_args, last_batch = [], [], None
            for batch in batches:
                extra_args += batch["reserve"].drop_null().to_pylist()
                if len(summaries := batch.drop_columns("reserve").drop_null()):
                    totals, last_batch = [
                        reduce(
                            merge,
                            [
                                *totals,
                                *map(pickle.loads, summaries["summary"].to_pylist()),
                            ],
                        )
                    ], summaries
            if totals:
                state, is_done = update_state(
                    pickle.loads(last_batch["state"][0].as_py()),
                    *totals,
                    *map(pickle.loads, extra_args),
                )
                yield to_batch(
                    [
                        *(last_batch[name][:1] for name in keys),
                        [serialize_state(state)],
                        [bool(is_done)],
                    ],
                    pa_schema,
                )

        summaries = self._meet(
            states, summarize_shard, keys, "state BINARY, summary BINARY"
        )
        summaries = summaries.withColumn("reserve", lit(None).cast("binary"))
        if side_inputs is not None:
            summaries = summaries.unionByName(
                side_inputs.select(self.group, "reserve"), allowMissingColumns=True
            )
        return summaries.groupBy(self.group).applyInArrow(update_group, schema)

    def _meet(
        self,
        states: DataFrame,
        func: Callable[[pa.Table, bytes], Sequence[Any]],
        keep_cols: Sequence[str],
        added_schema: str,
    ) -> DataFrame:
        schema = extend_schema(self.rows, keep_cols, added_schema)
        pa_schema = arrow_schema(schema)

        def process_shard(shard, state):
            if not len(shard) or not len(state):
                return pa_schema.empty_table()
            return to_table(func(shard, state["state"][0].as_py()), pa_schema)

        shards = self.rows.withColumn(
            "_piece", tiles.block_id_for_row(self.rows, col("_blocks"))
        )
        replicated_states = states.select(
            self.group, "state", tiles.explode_block_ids(col("_blocks")).alias("_piece")
        )
        return tiles.cogroup_by_keys(
            shards, replicated_states, [self.group, "_piece"]
        ).applyInArrow(process_shard, schema)
