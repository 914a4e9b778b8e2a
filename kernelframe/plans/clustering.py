"""The spectral clustering job: embed with an RBF kernel, run k-means, save the result and score it."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from kernelframe.functions.batches import collect_small, create_df_from_rows
from kernelframe.functions.kernels import RbfKernel
from kernelframe.functions.vectors import is_valid_vector, get_shape, get_vector_width
from kernelframe.operators.agreement import PAIR_COUNTS, PAIR_SCORES_SCHEMA, rand_index
from kernelframe.operators.decomposition import fit_double, fit_one_shot
from kernelframe.operators.eigensolver import Eigenpairs
from kernelframe.operators.exact import FullKernel
from kernelframe.operators.kmeans import Clusters, assign_clusters, fit_kmeans
from kernelframe.operators.silhouette import mean_silhouette
from kernelframe.session import run_concurrently
from kernelframe.sources import text
from kernelframe.storage import cached, save_table

logger = logging.getLogger(__name__)

EXACT = "exact"
ONE_SHOT = "oneshot"
DOUBLE = "double"
INVALID = "invalid"
REQUEST_ARGUMENTS = (
    "gamma",
    "num_clusters",
    "num_iterations",
    "sample_size",
    "sample2_size",
    "inner_rank",
)
REQUEST_RESULTS = (
    "request_id BIGINT, method STRING, eigen_sum DOUBLE, wssse DOUBLE, rand_index DOUBLE, silhouette DOUBLE, "
    "problem STRING"
)
REPORT = (
    f"method STRING, n_points BIGINT, eigen_sum DOUBLE, wssse DOUBLE, {PAIR_SCORES_SCHEMA}, "
    "silhouette DOUBLE, embedding_seconds DOUBLE"
)


class InvalidArgumentsError(ValueError):
    """Raised when clustering arguments are missing, out of range or inconsistent."""


class RequestsFailedError(RuntimeError):
    """Raised when valid requests fail, after the results of all other requests have been saved."""


@dataclass(frozen=True)
class ClusteringArguments:
    """Parameters for a clustering job. The sample sizes also determine the embedding method.

    A ``sample_size`` up to ``num_clusters`` selects the exact embedding. A larger value is the number of
    landmarks for the normalized one-shot embedding or, given ``sample2_size`` inner landmarks and an
    ``inner_rank``, for the unnormalized double embedding.
    """

    gamma: float | None
    num_clusters: int | None
    num_iterations: int | None = 20
    sample_size: int | None = 0
    sample2_size: int | None = None
    inner_rank: int | None = None
    seed: int = 42

    def method(self) -> str:
        """Validate the arguments and return the embedding method they select."""
        self.validate()
        return self._chosen_method()

    def validate(self, n_points: float = math.inf) -> None:
        """Raise :class:`InvalidArgumentsError` for invalid arguments, checking against ``n_points`` if given."""
        if None in (
            self.gamma,
            self.num_clusters,
            self.num_iterations,
            self.sample_size,
        ):
            raise InvalidArgumentsError(
                "gamma, num_clusters, num_iterations and sample_size are required"
            )
        if not 0 < self.gamma < math.inf:
            raise InvalidArgumentsError("gamma must be finite and positive")
        if self.num_iterations < 1:
            raise InvalidArgumentsError("num_iterations must be at least 1")
        if not 2 <= self.num_clusters <= n_points:
            raise InvalidArgumentsError(
                "num_clusters must lie between 2 and the number of points"
            )
        if self.sample_size > n_points:
            raise InvalidArgumentsError(
                f"a sample of {self.sample_size} exceeds the {n_points} points"
            )
        sizes = [
            self.num_clusters,
            self.inner_rank,
            self.sample2_size,
            self.sample_size,
        ]
        if self._chosen_method() == DOUBLE and sizes != sorted(sizes):
            raise InvalidArgumentsError(
                "need num_clusters <= inner_rank <= sample2_size <= sample_size"
            )

    def _chosen_method(self) -> str:
        if self.sample_size <= self.num_clusters:
            return EXACT
        return DOUBLE if self.sample2_size and self.inner_rank is not None else ONE_SHOT


@dataclass(frozen=True)
class ClusteringReport:
    """Metrics for a clustering job.

    ``wssse`` is computed in the embedding space and ``silhouette`` on the input vectors.
    The pair counts and the Rand index cover only points with a ground-truth label.
    """

    method: str
    n_points: int
    eigen_sum: float
    wssse: float
    tp: int
    tn: int
    fp: int
    fn: int
    rand_index: float | None
    silhouette: float | None
    embedding_seconds: float

    @classmethod
    def of(
        cls,
        method: str,
        spectrum: np.ndarray,
        clusters: Clusters,
        pair_scores: Row,
        silhouette: float | None,
        seconds: float,
    ) -> ClusteringReport:
        """Build a report from the embedding, clustering and evaluation results."""
        metrics = int(clusters.sizes.sum()), float(spectrum.sum()), clusters.scatter
        pair_counts = (int(pair_scores[name]) for name in PAIR_COUNTS)
        return cls(
            method,
            *metrics,
            *pair_counts,
            pair_scores["rand_index"],
            silhouette,
            seconds,
        )

    def save(self, spark: SparkSession, output: str) -> None:
        """Write the ``report`` table under ``output`` and log the metrics."""
        create_df_from_rows(spark, [astuple(self)], REPORT).write.parquet(
            f"{output}/report"
        )
        logger.info("%s, saved in %s", self, output)


class ClusteringResult(NamedTuple):
    """The saved cluster assignments (``id, truth, row_norm, cluster_no``) and their metrics."""

    assignments: DataFrame
    report: ClusteringReport

    def with_scores(
        self, metrics: Sequence[str] = ("wssse", "rand_index", "silhouette")
    ) -> DataFrame:
        """Return the assignments with the given report metrics added as constant columns."""
        return self.assignments.withColumns(
            {name: lit(getattr(self.report, name)).cast("double") for name in metrics}
        )


def spectral_embedding(
    points: DataFrame, arguments: ClusteringArguments, width: int | None = None
) -> Eigenpairs:
    """Add ``coords`` and ``row_norm`` using the method selected by ``arguments``. Rows are not rescaled.

    Fails if the sample size or the number of clusters exceeds the number of points.
    """
    method = arguments.method()
    k = arguments.num_clusters
    seed = arguments.seed
    kernel = RbfKernel(arguments.gamma)
    if method == EXACT:
        full_kernel = FullKernel.of(points, kernel)
        arguments.validate(full_kernel.n_points)
        return full_kernel.normalized_eigenpairs(k, "coords", seed)
    if method == ONE_SHOT:
        decomposition = fit_one_shot(
            points,
            arguments.sample_size,
            k,
            kernel,
            normalized=True,
            seed=seed,
            width=width,
        )
    else:
        sizes = arguments.sample_size, arguments.sample2_size, arguments.inner_rank
        decomposition = fit_double(points, *sizes, k, kernel, seed=seed, width=width)
    return Eigenpairs(decomposition.eigenvalues, decomposition.embed(points, "coords"))


def cluster_points(
    points: DataFrame,
    truth: DataFrame | None,
    arguments: ClusteringArguments,
    output: str,
    width: int | None = None,
) -> ClusteringResult:
    """Cluster validated points and write ``assignments`` and ``report`` under ``output``.

    ``truth`` holds ground-truth labels (``id, truth``) for any subset of the points.
    """
    spark = points.sparkSession
    width = width or get_vector_width(points)
    start_time = time.perf_counter()
    eigenvalues, embedded_df = spectral_embedding(
        points.select("id", "vec"), arguments, width
    )
    with cached(embedded_df.select("id", "coords")) as coords_df:
        coords_df.count()
        embedding_seconds = time.perf_counter() - start_time
        kmeans_args = arguments.num_clusters, arguments.num_iterations
        clusters = fit_kmeans(
            coords_df,
            *kmeans_args,
            vector="coords",
            width=len(eigenvalues),
            seed=arguments.seed,
        )
    with cached(
        assign_clusters(embedded_df, clusters.centres, "coords")
    ) as labelled_df:
        save = partial(save_and_compare, labelled_df, truth, "row_norm", output)
        (assignments_df, pair_scores), silhouette = run_concurrently(
            spark, [save, partial(mean_silhouette, labelled_df, width)]
        )
    report = ClusteringReport.of(
        arguments.method(),
        eigenvalues,
        clusters,
        pair_scores,
        silhouette,
        embedding_seconds,
    )
    report.save(spark, output)
    return ClusteringResult(assignments_df, report)


def cluster_text_files(
    spark: SparkSession,
    points_path: str,
    labels_path: str | None,
    arguments: ClusteringArguments,
    output: str,
    width: int | None = None,
    delimiter: str = ",",
) -> ClusteringResult:
    """Run :func:`cluster_points` on text files, also saving the parsed and quarantined lines."""
    arguments.validate()

    def load_points():
        return text.save_lines(
            text.read_vectors(spark, points_path, width, delimiter), f"{output}/points"
        ).accepted

    def load_ground_truth():
        if labels_path is None:
            return None
        labels_df = text.save_lines(
            text.read_labels(spark, labels_path), f"{output}/labels"
        ).accepted
        return labels_df.selectExpr("id", "label AS truth")

    with text.fixed_file_splits(spark):
        points_df, ground_truth_df = run_concurrently(
            spark, [load_points, load_ground_truth]
        )
    return cluster_points(points_df, ground_truth_df, arguments, output, width)


def cluster_table(
    rows: DataFrame,
    truth: DataFrame | None,
    width: int,
    arguments: ClusteringArguments,
    output: str,
) -> ClusteringResult:
    """Write rows with invalid vectors to ``quarantine`` and run :func:`cluster_points` on the rest."""
    arguments.validate()
    is_valid = is_valid_vector("vec", width)
    rows.filter(~is_valid).write.parquet(f"{output}/quarantine")
    return cluster_points(rows.filter(is_valid), truth, arguments, output, width)


def run_requests(
    requests: DataFrame, points: DataFrame, truth: DataFrame | None, output: str
) -> DataFrame:
    """Run a queue of clustering requests on one dataset and return one result row per request.

    Invalid requests are reported with method ``invalid`` and the validation error in ``problem``. Duplicate
    requests are computed once. Assignments are written to ``request-<id>/assignments`` under ``output``.

    Neither invalid nor failed requests stop the others. If valid requests fail, the remaining results are
    saved to ``results`` and :class:`RequestsFailedError` is raised, listing the failures.

    Exact requests run sequentially because each saturates the Spark cluster, and running them concurrently
    would increase peak disk usage.
    """
    spark = points.sparkSession
    results = []
    ids_by_arguments = {}
    failures = {}

    def run_request(arguments, request_ids):
        first_id, *duplicate_ids = request_ids
        try:
            assignments_df, report = cluster_points(
                cached_df, truth, arguments, f"{output}/request-{first_id}", shape.width
            )
            for request_id in duplicate_ids:
                assignments_df.write.parquet(
                    f"{output}/request-{request_id}/assignments"
                )
        except Exception as exc:
            logger.exception("request %d failed", first_id)
            failures.update(dict.fromkeys(request_ids, exc))
            return []
        metrics = (
            report.method,
            report.eigen_sum,
            report.wssse,
            report.rand_index,
            report.silhouette,
        )
        return [(request_id, *metrics, None) for request_id in request_ids]

    def run_sequentially(queue):
        return [
            result
            for arguments in queue
            for result in run_request(arguments, ids_by_arguments[arguments])
        ]

    with cached(points.select("id", "vec")) as cached_df:
        shape = get_shape(cached_df)
        for request in (
            collect_small(requests, "the request queue")
            .sort_by("request_id")
            .to_pylist()
        ):
            arguments = ClusteringArguments(
                *(request[name] for name in REQUEST_ARGUMENTS)
            )
            try:
                arguments.validate(shape.n_rows)
            except InvalidArgumentsError as exc:
                logger.info("request %d is invalid: %s", request["request_id"], exc)
                results.append(
                    (request["request_id"], INVALID, None, None, None, None, str(exc))
                )
            else:
                ids_by_arguments.setdefault(arguments, []).append(request["request_id"])
        queues = [[args for args in ids_by_arguments if args.method() == EXACT]]
        queues += [[args] for args in ids_by_arguments if args.method() != EXACT]
        for queue_results in run_concurrently(
            spark, [partial(run_sequentially, queue) for queue in queues]
        ):
            results += queue_results
    results_df = create_df_from_rows(spark, sorted(results), REQUEST_RESULTS)
    if failures:
        results_df.write.parquet(f"{output}/results")
        reasons = "; ".join(
            f"request {request_id}: {failures[request_id]}"
            for request_id in sorted(failures)
        )
        raise RequestsFailedError(
            f"{reasons}. The other results are in {output}/results"
        ) from failures[min(failures)]
    return results_df


def save_and_compare(
    labelled: DataFrame, truth: DataFrame | None, detail: str, output: str
) -> tuple[DataFrame, Row]:
    """Save the cluster assignments and evaluate them against the ground truth.

    Returns the saved ``id, truth, <detail>, cluster_no`` table and a row with the pair counts and Rand index.
    """
    if truth is None:
        labelled = labelled.withColumn("truth", lit(None).cast("int"))
    else:
        labelled = labelled.join(truth.select("id", "truth"), "id", "left")
    saved_df = save_table(
        labelled.selectExpr("id", "truth", detail, "label AS cluster_no"),
        f"{output}/assignments",
    )
    return (
        saved_df,
        rand_index(saved_df.withColumnRenamed("cluster_no", "label")).first(),
    )
