"""Helpers to run NumPy on a DataFrame's Arrow batches and to move small results to and from the driver.

Data is size-checked before it is held in a single process. ``spark.kernelframe.localBytes`` limits
collected and broadcast tables, and ``spark.kernelframe.matrixBytes`` limits each matrix of a model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.session import get_size_limit

LOCAL_BYTES_SETTING = "spark.kernelframe.localBytes"
LOCAL_BYTES = 256 << 20
MATRIX_BYTES_SETTING = "spark.kernelframe.matrixBytes"
MATRIX_BYTES = 1 << 30
ROW_OVERHEAD_BYTES = 256
OUTPUT_NUMBERS = 1 << 20
MERGE_FAN_IN = 64
MERGED_BYTES = 64 << 20
PARTIAL = "partial BINARY"


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in a single process exceeds its configured size limit."""


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """View a vector column as a matrix, raising on null, ragged or non-finite vectors."""
    if not len(vectors):
        return np.zeros((0, width or 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    lengths = np.diff(vectors.offsets.to_numpy())
    if width is None:
        width = int(lengths[0])
    if vectors.null_count or (lengths != width).any():
        raise ValueError(f"every vector must have {width} elements")
    elements = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if not np.isfinite(elements).all():
        raise ValueError("vector elements must be finite and not null")
    return elements.reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow vector column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def build_arrow_table(**columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    """Build an Arrow table from named columns. Matrices are converted to vector columns."""
    return pa.table(
        {
            name: to_vectors(col) if getattr(col, "ndim", 1) == 2 else col
            for name, col in columns.items()
        }
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, for use as a single value in a binary column."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table` (zero-copy)."""
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns in schema order. Matrices are converted to vector columns."""
    arrays = []
    for values, field in zip(columns, schema, strict=True):
        if isinstance(values, np.ndarray) and values.ndim == 2:
            values = to_vectors(values)
        elif isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        arrays.append(
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_table(columns: Iterable[Any], schema: pa.Schema) -> pa.Table:
    """Like :func:`to_batch`, but return an Arrow table for Spark APIs that require one."""
    return pa.Table.from_batches([to_batch(columns, schema)])


def extend_schema(df: DataFrame, keep: Sequence[str], added_schema: str) -> StructType:
    """Return the schema of the ``keep`` columns of ``df``, followed by the fields of ``added_schema``."""
    return StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(added_schema).fields
    )


def map_vectors(
    rows: DataFrame,
    func: Callable[..., Sequence[Any]],
    added_schema: str,
    inputs: Mapping[str, int | None],
    keep: Sequence[str] | None = None,
    output_width: int = 1,
) -> DataFrame:
    """Derive columns from vector columns, one batch at a time and without a shuffle.

    ``inputs`` maps column names to their widths (``None`` for any). ``func`` receives one matrix
    per input and returns one array per column of ``added_schema``. The result starts with the
    columns in ``keep`` (default: all non-input columns). ``output_width`` is the number of values
    produced per row and is used to split batches whose output would be too large.
    """
    if keep is None:
        keep = [name for name in rows.columns if name not in inputs]

    def process_batch(batch):
        return func(*(to_matrix(batch[name], width) for name, width in inputs.items()))

    return map_batches(
        rows.select(*dict.fromkeys([*keep, *inputs])),
        process_batch,
        added_schema,
        keep,
        output_width,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    added_schema: str,
    keep: Sequence[str],
    output_width: int = 1,
) -> DataFrame:
    """Like :func:`map_vectors`, but ``func`` receives the Arrow record batch directly."""
    schema = extend_schema(rows, keep, added_schema)
    pa_schema = arrow_schema(schema)
    max_rows = max(1, OUTPUT_NUMBERS // max(1, output_width))

    def process_partition(batches):
        freeze_worker_gc()
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                chunk = batch.slice(start, max_rows)
                yield to_batch(
                    [*(chunk[name] for name in keep), *func(chunk)], pa_schema
                )

    return rows.mapInArrow(process_partition, schema)


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Reduce a DataFrame in one pass to an array with the shape and dtype of ``zero_value``.

    ``summarize`` turns a partition's batches into such arrays, and ``merge`` combines two of them. The input
    partitioning is preserved and each task emits one partial aggregate. If the partials are numerous or large,
    they are merged on the executors with ``treeAggregate``, so only a few are collected to the driver.
    """
    pa_schema = arrow_schema(PARTIAL)
    shape = zero_value.shape
    dtype = zero_value.dtype

    def aggregate_partition(batches):
        freeze_worker_gc()
        summaries = summarize(batches)
        if (first := next(summaries, None)) is not None:
            yield to_batch(
                [[reduce(merge, summaries, first).astype(dtype, copy=False).tobytes()]],
                pa_schema,
            )

    def deserialize_partial(partial):
        return np.frombuffer(partial, dtype).reshape(shape)

    partials = df.mapInArrow(aggregate_partition, PARTIAL)
    fan_in = max(2, min(MERGE_FAN_IN, MERGED_BYTES // max(1, zero_value.nbytes)))
    n_partitions = partials.rdd.getNumPartitions()
    if n_partitions <= fan_in:
        return reduce(
            merge,
            map(deserialize_partial, partials.toArrow()["partial"].to_pylist()),
            zero_value,
        )

    def null_safe_merge(left, right):
        return right if left is None else left if right is None else merge(left, right)

    arrays = partials.rdd.map(lambda row: deserialize_partial(row.partial))
    depth = math.ceil(math.log(n_partitions, fan_in))
    return null_safe_merge(
        zero_value, arrays.treeAggregate(None, null_safe_merge, null_safe_merge, depth)
    )


def sum_over_rows(
    rows: DataFrame, summarize: Callable[..., Sequence[Any]], inputs: Mapping[str, int]
) -> list[np.ndarray]:
    """Sum fixed-size statistics over all batches in one pass.

    ``summarize`` receives one matrix per input column and returns scalars or arrays whose shapes do
    not depend on the batch.
    """
    zeros = summarize(*(np.zeros((0, width)) for width in inputs.values()))
    shapes = [np.shape(zero) for zero in zeros]
    end_offsets = np.cumsum([np.size(zero) for zero in zeros])
    check_local_size(int(end_offsets[-1]), "the summed statistics")

    def summarize_batches(batches):
        for batch in batches:
            statistics = summarize(
                *(to_matrix(batch[name], width) for name, width in inputs.items())
            )
            yield np.concatenate(
                [np.ravel(statistic) for statistic in statistics], dtype=np.float64
            )

    total = reduce_partitions(
        rows.select(*inputs), summarize_batches, np.add, np.zeros(end_offsets[-1])
    )
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(total, end_offsets[:-1]), shapes)
    ]


def max_local_rows(width: int = 0) -> int:
    """Return the maximum number of rows that may be collected or broadcast at this vector width."""
    return get_size_limit(LOCAL_BYTES_SETTING, LOCAL_BYTES) // (
        8 * width + ROW_OVERHEAD_BYTES
    )


def check_local_size(n_elements: int, description: str) -> None:
    """Fail fast if an array would be too large to hold in one process and send to every task."""
    limit = get_size_limit(MATRIX_BYTES_SETTING, MATRIX_BYTES)
    if 8 * n_elements > limit:
        raise SizeLimitExceededError(
            f"{description} would take {8 * n_elements} bytes; the limit {MATRIX_BYTES_SETTING} is {limit}"
        )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if len(table) <= max_rows else None


def collect_small(df: DataFrame, description: str, width: int = 0) -> pa.Table:
    """Collect a DataFrame that is expected to be small, such as cluster centres; raise if it exceeds the limit."""
    table = collect_if_small(df, max_local_rows(width))
    if table is None:
        raise SizeLimitExceededError(
            f"{description} must have at most {max_local_rows(width)} rows to stay within {LOCAL_BYTES_SETTING}"
        )
    return table


def create_df_from_columns(
    spark: SparkSession, columns: Iterable[Any], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small local columns in schema order, coalesced so it is written as a single file."""
    return spark.createDataFrame(
        to_table(columns, arrow_schema(schema)), schema
    ).coalesce(1)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Spark can read it without starting Python workers."""
    fields = StructType.fromDDL(schema)
    return create_df_from_columns(
        spark, list(zip(*rows)) or [[] for _ in fields], fields
    )
