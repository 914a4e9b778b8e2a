"""Command line: ``python -m kernelframe {cluster,neighbours,graph,classify,decompose,accuracy} ...``."""

from __future__ import annotations

import argparse
import dataclasses
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kernelframe.functions.kernels import RbfKernel, kernel_from_spec
from kernelframe.operators.eigensolver import MAX_STEPS
from kernelframe.plans.classification import classify_table
from kernelframe.plans.clustering import ClusteringArguments, cluster_text_files
from kernelframe.plans.comparison import MethodComparison
from kernelframe.plans.decomposition import decompose_text_files
from kernelframe.plans.graph_clustering import build_neighbour_graph, cluster_graph
from kernelframe.session import build_session
from kernelframe.sources.synthetic import generate_gaussian_rows


def cluster(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Cluster the points in text files and score the result."""
    arguments = ClusteringArguments(
        options.gamma,
        options.clusters,
        options.iterations,
        options.landmarks,
        options.inner_landmarks,
        options.inner_rank,
        options.seed,
    )
    clustering = cluster_text_files(
        spark,
        options.points,
        options.labels,
        arguments,
        options.output,
        options.width,
        options.delimiter,
    )
    return [dataclasses.asdict(clustering.report)]


def neighbours(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Save the RBF graph of every point's nearest neighbours, as input for the command graph."""
    points = spark.read.parquet(options.points)
    kernel = RbfKernel(options.gamma)
    found = build_neighbour_graph(
        points, options.count, kernel, options.output, options.accuracy, options.seed
    )
    return [
        {
            "n_points": found.n_points,
            "accuracy": found.accuracy,
            "n_curves": found.n_curves,
        }
    ]


def graph(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Cluster the nodes of a weighted graph and score the result."""
    cells = spark.read.parquet(options.cells)
    truth = options.truth and spark.read.parquet(options.truth)
    sizes = options.clusters, options.iterations
    clustering = cluster_graph(
        cells, truth, *sizes, options.output, options.seed, options.max_steps
    )
    return [dataclasses.asdict(clustering.report)]


def classify(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Train and save a kernel classifier on the labelled points, and give every point a class."""
    points = spark.read.parquet(options.points)
    truth = spark.read.parquet(options.truth)
    settings = (
        options.kernel,
        options.landmarks,
        options.output,
        options.penalty,
        options.seed,
    )
    return [classify_table(points, truth, *settings)[1]._asdict()]


def decompose(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Save the leading eigenpairs of the kernel matrix of the points in text files."""
    summary = decompose_text_files(
        spark,
        options.points,
        options.output,
        options.components,
        options.landmarks,
        options.kernel,
        inner_landmarks=options.inner_landmarks,
        inner_rank=options.inner_rank,
        delimiter=options.delimiter,
        width=options.width,
        normalized=options.normalized,
        seed=options.seed,
        rtol=options.rtol,
    )
    return [row.asDict() for row in summary.orderBy("component").collect()]


def accuracy(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Measure the errors of both landmark methods on generated Gaussian points."""
    points = generate_gaussian_rows(
        spark, options.rows, options.width, options.scale, options.seed
    )
    sizes = options.landmarks, options.inner_landmarks, options.inner_rank
    comparison = MethodComparison.of(
        points, options.kernel, *sizes, options.seed, options.width
    )
    return [row.asDict() for row in comparison.errors(options.components).collect()]


def build_parser() -> argparse.ArgumentParser:
    """The arguments of all commands."""
    parser = argparse.ArgumentParser(
        prog="kernelframe", description="Kernel approximation and spectral clustering."
    )
    commands = parser.add_subparsers(required=True)

    def add(command, reads_text):
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--seed", type=int, default=42)
        if reads_text:
            subparser.add_argument(
                "points",
                help="a text file, or a folder of them, with one vector per line",
            )
            subparser.add_argument("output", help="a new folder for the results")
            subparser.add_argument(
                "--delimiter", default=",", help="a regular expression, SPACE or TAB"
            )
            subparser.add_argument(
                "--width",
                type=int,
                help="numbers per line (default: the most common count)",
            )
            subparser.add_argument(
                "--inner-landmarks",
                type=int,
                help="with --inner-rank, chooses the double method",
            )
            subparser.add_argument("--inner-rank", type=int)
        return subparser

    clustering = add(cluster, reads_text=True)
    clustering.add_argument(
        "--labels", help="text files with the true class of each line"
    )
    clustering.add_argument("--gamma", type=float, required=True)
    clustering.add_argument("--clusters", type=int, required=True)
    clustering.add_argument("--iterations", type=int, default=20)
    clustering.add_argument(
        "--landmarks",
        type=int,
        default=0,
        help="up to --clusters means the exact method",
    )

    linking = add(neighbours, reads_text=False)
    classifying = add(classify, reads_text=False)
    for subparser in (linking, classifying):
        subparser.add_argument("points", help="a Parquet table of id, vec")
        subparser.add_argument("output", help="a new folder for the results")
    linking.add_argument("--gamma", type=float, required=True)
    linking.add_argument("--count", type=int, default=10, help="neighbours per point")
    linking.add_argument(
        "--accuracy",
        type=float,
        default=0.97,
        help="share of links within a tenth of the best",
    )
    classifying.add_argument(
        "--truth", required=True, help="a Parquet table of id, truth"
    )
    classifying.add_argument(
        "--kernel", type=kernel_from_spec, default="rbf", help="dot, rbf or rbf_<gamma>"
    )
    classifying.add_argument("--landmarks", type=int, required=True)
    classifying.add_argument("--penalty", type=float, default=1.0)

    graphing = add(graph, reads_text=False)
    graphing.add_argument("cells", help="a Parquet table of row_id, col_id, value")
    graphing.add_argument("output", help="a new folder for the results")
    graphing.add_argument("--truth", help="a Parquet table of id, truth")
    graphing.add_argument("--clusters", type=int, required=True)
    graphing.add_argument("--iterations", type=int, default=20)
    graphing.add_argument(
        "--max-steps",
        type=int,
        default=MAX_STEPS,
        help="of the eigensolver, before it gives up",
    )

    decomposing = add(decompose, reads_text=True)
    decomposing.add_argument(
        "--kernel", type=kernel_from_spec, default="dot", help="dot, rbf or rbf_<gamma>"
    )
    decomposing.add_argument("--landmarks", type=int, required=True)
    decomposing.add_argument("--components", type=int, help="default: all")
    decomposing.add_argument(
        "--normalized",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="one-shot only",
    )
    decomposing.add_argument(
        "--rtol",
        type=float,
        help="share of the largest landmark eigenvalue that counts as zero",
    )

    measuring = add(accuracy, reads_text=False)
    measuring.add_argument(
        "--kernel", type=kernel_from_spec, default="rbf", help="dot, rbf or rbf_<gamma>"
    )
    measuring.add_argument("--rows", type=int, default=2000)
    measuring.add_argument("--width", type=int, default=16)
    measuring.add_argument(
        "--scale",
        type=float,
        default=1.0,
        help="the standard deviation of each element",
    )
    measuring.add_argument("--landmarks", type=int, default=70)
    measuring.add_argument("--inner-landmarks", type=int, default=50)
    measuring.add_argument("--inner-rank", type=int, default=30)
    measuring.add_argument("--components", type=int, default=30)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print its report, one JSON object per line."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        report = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (ValueError, AnalysisException) as problem:
        parser.error(str(problem))
    for line in report:
        print(json.dumps(line))


if __name__ == "__main__":
    main()
