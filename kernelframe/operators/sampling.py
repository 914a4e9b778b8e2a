"""Exact-size uniform sampling without replacement.

Rows are ordered by the MD5 hash of ``<seed>:<id>``, and a sample takes the first rows in that order.
For a given seed, a sample is therefore reproducible on any cluster and is a prefix of every larger sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from kernelframe.functions.batches import (
    SizeLimitExceededError,
    create_df_from_columns,
    check_local_size,
    to_matrix,
)
from kernelframe.functions.vectors import get_vector_width
from kernelframe.session import run_concurrently, get_size_limit
from kernelframe.storage import checkpoint

TOP_ROWS_SETTING = "spark.kernelframe.orderedSampleRows"
MAX_TOP_ROWS = 100_000
MERGED_ROWS = 1_000_000
# monotonically_increasing_id() starts each partition at its partition id times this value.
ROW_NUMBERS_PER_TASK = 1 << 33
DIGITS_PER_PASS = 3


class Sample(NamedTuple):
    """A small in-memory sample, in sampling order."""

    ids: np.ndarray
    vectors: np.ndarray


def random_sort_key(seed: int, key: str = "id") -> Column:
    """Return a row's seeded pseudorandom sort key as 32 hexadecimal digits."""
    return md5(concat_ws(":", lit(seed), key))


def sample_key_fraction(seed: int) -> Column:
    """Estimate the fraction of rows that precede this row in sampling order."""
    return conv(substring(random_sort_key(seed), 1, 13), 16, 10).cast("double") / 16**13


def take_ordered(rows: DataFrame, count: int, *order: str | Column) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``, without shuffling the full table.

    The scan keeps its input splits, and each task emits only its own top rows. These are merged by tree reduction,
    with at most about ``MERGED_ROWS`` rows per task. ``spark.kernelframe.orderedSampleRows`` limits ``count``.
    """
    limit = get_size_limit(TOP_ROWS_SETTING, MAX_TOP_ROWS)
    if count < 0:
        raise ValueError("a sample size cannot be negative")
    if count > limit:
        raise SizeLimitExceededError(
            f"an ordered sample holds up to {limit} rows; raise {TOP_ROWS_SETTING} or use mark_sample"
        )
    n_partitions = rows.rdd.getNumPartitions()
    fan_in = max(2, MERGED_ROWS // max(1, count))
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        numbered = rows.sortWithinPartitions(*order).withColumn(
            "_number", monotonically_increasing_id()
        )
        top_rows = numbered.filter(col("_number") % ROW_NUMBERS_PER_TASK < count)
        target_partition = expr(f"int(_number DIV {ROW_NUMBERS_PER_TASK * fan_in})")
        rows = top_rows.repartitionById(n_partitions, target_partition).drop("_number")
    return rows.orderBy(*order).limit(count)


def take_sample(
    rows: DataFrame, count: int, seed: int = 42, key: str = "id"
) -> DataFrame:
    """Sample ``count`` rows, or all rows if there are fewer, and add a one-based ``draw_no``."""
    sample = take_ordered(
        rows.withColumn("_draw", random_sort_key(seed, key)), count, "_draw", key
    )
    # This unpartitioned window only processes the sampled rows.
    return sample.withColumn(
        "draw_no", row_number().over(Window.orderBy("_draw", key))
    ).drop("_draw")


def sample_rows(rows: DataFrame, count: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``count`` rows and add ``draw_no``. Raises ``ValueError`` if there are too few rows."""
    sample = take_sample(rows, count, seed)
    validate_sample_size(len(rows.select("id").take(count)), count)
    return sample


def sample_landmarks(
    rows: DataFrame, count: int, seed: int = 42, width: int | None = None
) -> Sample:
    """Sample ``count`` rows, or all rows if there are fewer, and collect them as ids and a local matrix."""
    width = get_vector_width(rows) if width is None else width
    check_local_size(count * width, f"{count} landmarks")
    table = _collect_sample(rows.select("id", "vec"), count, seed)
    return Sample(table["id"].to_numpy(), to_matrix(table["vec"], width))


def sample_landmark_sets(
    rows: DataFrame, count: int, seeds: Sequence[int], width: int
) -> list[Sample]:
    """Return one sample per seed. Sampling uses only the ids, so the vectors are read just twice in total."""
    check_local_size(
        len(seeds) * count * width, f"{len(seeds)} samples of {count} landmarks"
    )
    spark = rows.sparkSession
    candidates = checkpoint(rows.select("id"))

    def collect_sample_ids(seed):
        return _collect_sample(candidates, count, seed)["id"].to_numpy()

    ids_per_seed = run_concurrently(
        spark, [partial(collect_sample_ids, seed) for seed in seeds]
    )
    unique_ids = create_df_from_columns(
        spark, [np.unique(np.concatenate(ids_per_seed))], "id BIGINT"
    )
    matched_rows = (
        rows.select("id", "vec")
        .join(broadcast(unique_ids), "id", "left_semi")
        .toArrow()
        .sort_by("id")
    )
    ids = matched_rows["id"].to_numpy()
    vectors = to_matrix(matched_rows["vec"], width)
    return [
        Sample(sample_ids, vectors[np.searchsorted(ids, sample_ids)])
        for sample_ids in ids_per_seed
    ]


def take_sample_per_group(
    rows: DataFrame, group_col: str, count: int, seed: int = 42
) -> DataFrame:
    """Sample up to ``count`` rows from each group and add a one-based ``draw_no``.

    Below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to ``count`` rows per
    task before the shuffle. For larger counts, the groups are salted and each bucket is ranked first.
    """
    order = [random_sort_key(seed), "id"]
    if count >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64("id"), lit(1024))
        rank = row_number().over(Window.partitionBy(group_col, salt).orderBy(*order))
        rows = rows.withColumn("draw_no", rank).filter(col("draw_no") <= count)
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("draw_no", rank).filter(col("draw_no") <= count)


def mark_sample(rows: DataFrame, count: int, seed: int = 42) -> DataFrame:
    """Add an ``in_sample`` flag that is true for exactly ``count`` rows, with no cap on the sample size.

    The rows are neither sorted nor shuffled: each row's sort key is compared with the largest sampled key.
    """
    if count < 0:
        raise ValueError("a sample size cannot be negative")
    cutoff_key = (
        _find_key_at_rank(rows.select(random_sort_key(seed).alias("key")), count)
        if count
        else ""
    )
    return rows.withColumn("in_sample", random_sort_key(seed) <= cutoff_key)


def split_sample(
    rows: DataFrame, count: int, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split the input into a sample of exactly ``count`` rows and the remaining rows."""
    marked = mark_sample(rows, count, seed)
    return marked.filter("in_sample").drop("in_sample"), marked.filter(
        "NOT in_sample"
    ).drop("in_sample")


def validate_sample_size(available: int, count: int) -> None:
    """Raise ``ValueError`` if ``count`` exceeds the number of available rows."""
    if available < count:
        raise ValueError(f"a sample of {count} exceeds the {available} rows available")


def _collect_sample(rows: DataFrame, count: int, seed: int) -> pa.Table:
    return take_ordered(
        rows.withColumn("_draw", random_sort_key(seed)), count, "_draw", "id"
    ).toArrow()


def _find_key_at_rank(keys: DataFrame, rank: int) -> str:
    """Return the key at the given one-based rank in ascending order.

    Histograms of key prefixes narrow the search until the remaining bucket is small enough to sort.
    """
    target_rank, prefix = rank, ""
    while len(prefix) < 32:
        prefix_col = substring("key", 1, len(prefix) + DIGITS_PER_PASS)
        for prefix, bucket_size in sorted(keys.groupBy(prefix_col).count().collect()):
            if rank <= bucket_size:
                break
            rank -= bucket_size
        else:
            validate_sample_size(target_rank - rank, target_rank)
        keys = keys.filter(col("key").startswith(prefix))
        if bucket_size <= MAX_TOP_ROWS:
            return keys.orderBy("key").limit(rank).agg(F.max("key")).first()[0]
    raise ValueError("ids must be unique")
