"""Helpers for creating and configuring a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import TaskContext, inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.runtime import use_one_blas_thread

Result = TypeVar("Result")

TASKS_PER_SLOT = 4
MAX_TASKS = 200_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative solvers write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "kernelframe", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``settings``.

    Also limits OpenBLAS to one thread in this process; see :func:`use_one_blas_thread`.
    """
    use_one_blas_thread()
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_size_limit(key: str, default: int) -> float:
    """Read a size limit from the active session's config, falling back to ``default``.

    Returns infinity inside a task, because its job has already checked the limit.
    """
    try:
        return int(SparkSession.active().conf.get(key, str(default)))
    except PySparkRuntimeError:
        return math.inf if TaskContext.get() else default


@contextmanager
def unless_configured(
    spark: SparkSession, key: str, value: int | str
) -> Iterator[None]:
    """Temporarily set a config value, unless the key is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution (AQE) and auto-broadcast joins, and pin the shuffle partition count.

    Iterative algorithms repeat the same joins on co-partitioned tables. AQE would replan at every shuffle
    and coalesce partitions by data size, which is a poor proxy for their compute cost.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(task_slots(spark)),
    }
    # Skip keys that already have the target value, so concurrent threads do not restore each other's overrides.
    previous_conf = {
        key: previous
        for key, value in overrides.items()
        if (previous := spark.conf.get(key, None)) != value
    }
    for key in previous_conf:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key, previous in previous_conf.items():
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even if it has not scaled up yet."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local_mode(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def ample_tasks(spark: SparkSession) -> int:
    """Return a task count high enough that a straggler or lost task does not stall a stage."""
    return min(TASKS_PER_SLOT * task_slots(spark), MAX_TASKS)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has few partitions. Use before work that costs far more than a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, "id")
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 6
) -> list[Result]:
    """Run independent jobs in a thread pool, so each can use cores left idle between another's stages."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
