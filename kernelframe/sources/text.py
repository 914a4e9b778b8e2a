"""Read and write headerless text files with one vector or one integer label per line.

A line's id is its zero-based line number across all files, sorted by file name. It is the only
join key between points and labels, so invalid lines are assigned ids too. A large file may be
delivered as Spark part files under a folder named ``file_name=<name>``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    desc,
    lit,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from kernelframe.functions.vectors import is_valid_vector
from kernelframe.operators.indexing import (
    assign_global_row_numbers,
    with_partition_row_numbers,
)
from kernelframe.session import task_slots, unless_configured
from kernelframe.storage import (
    ValidationResult,
    checkpoint,
    save_table,
    split_by_status,
    with_status,
)

# Accepted formats: a decimal number with optional exponent and padding, and an unpadded integer.
NUMBER_PATTERN = (
    r"[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Aliases for delimiters that are awkward to pass on the command line.
NAMED_DELIMITERS = {"SPACE": " ", "TAB": "\t"}

FILE_PARTITION_PREFIX = "/file_name="
# Spark pads part numbers to five digits, so only this many files sort in the order written.
MAX_ORDERED_FILES = 100_000


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines under ``path`` as a batch or stream of ``file_name, part, block_start, line_text``."""
    file_path = col("_metadata.file_path")
    partition_value = substring_index(
        substring_index(file_path, FILE_PARTITION_PREFIX, -1), "/", 1
    )
    file_name = when(
        file_path.contains(FILE_PARTITION_PREFIX),
        _percent_decode(_percent_decode(partition_value)),
    ).otherwise(_percent_decode(col("_metadata.file_name")))
    return reader.text(path, recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        file_path.alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def parse_vectors(lines: DataFrame, width: int, delimiter: str = ",") -> DataFrame:
    """Parse each line into ``vec``, which is null unless the line has exactly ``width`` finite numbers.

    The delimiter is a regular expression. Trailing empty fields are dropped.
    ``line_text`` is kept only for invalid lines.
    """
    if width < 1:
        raise ValueError("vectors need at least one element")
    # Fields cannot contain newlines, so joining them with one lets a single regex validate the whole line.
    is_well_formed = array_join("fields", "\n").rlike(
        rf"\A(?:{NUMBER_PATTERN}\n){{{width - 1}}}+{NUMBER_PATTERN}\n*+\z"
    )
    return (
        lines.withColumn("fields", _split_fields(delimiter))
        .withColumn(
            "vec",
            when(is_well_formed, F.slice("fields", 1, width).cast("array<double>")),
        )
        .withColumn("vec", when(is_valid_vector("vec", width), col("vec")))
        .withColumn("line_text", when(col("vec").isNull(), col("line_text")))
        .drop("fields")
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse each line into ``label``, which is null unless the entire line is a 32-bit integer.

    ``line_text`` is kept only for invalid lines.
    """
    text = col("line_text")
    labelled = lines.withColumn(
        "label", when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    )
    return labelled.withColumn("line_text", when(col("label").isNull(), text))


def infer_vector_dim(lines: DataFrame, delimiter: str = ",") -> int:
    """Return the most common count of non-empty fields per line, ignoring lines with none. Defaults to 1."""
    widths = lines.select(
        size(array_remove(_split_fields(delimiter), "")).alias("width")
    ).filter("width > 0")
    most_common = (
        widths.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    return most_common["width"] if most_common else 1


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits stable even if the executor count changes. Read and save lines inside this context."""
    return unless_configured(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )


def read_vectors(
    spark: SparkSession, path: str, width: int | None = None, delimiter: str = ","
) -> DataFrame:
    """Read all lines as ``id, file_name, vec, line_text``. ``width`` defaults to the most common field count.

    Lines are counted eagerly but parsed lazily; see :func:`fixed_file_splits`.
    """
    lines = scan_lines(spark.read, path)
    parsed = parse_vectors(
        _assign_line_ids(lines), width or infer_vector_dim(lines, delimiter), delimiter
    )
    return parsed.select("id", "file_name", "vec", "line_text")


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines as ``id, file_name, label, line_text``. Evaluation works as in :func:`read_vectors`."""
    return parse_labels(_assign_line_ids(scan_lines(spark.read, path))).select(
        "id", "file_name", "label", "line_text"
    )


def save_lines(parsed: DataFrame, folder: str) -> ValidationResult:
    """Write valid lines to ``status=accepted`` and the rest to ``status=quarantined``, in one pass."""
    return split_by_status(
        save_table(with_status(parsed, col("line_text").isNull()), folder, "status")
    )


def write_aligned_text(
    labelled_points: DataFrame, points_path: str, labels_path: str, delimiter: str = ","
) -> None:
    """Write ``id, vec, label`` as line-aligned point and label files, sorted by id.

    Numbers are written with enough precision to round-trip exactly.
    """
    df = labelled_points.select("id", "vec", "label")
    if task_slots(df.sparkSession) > MAX_ORDERED_FILES:
        df = df.repartitionByRange(MAX_ORDERED_FILES, "id")
    else:
        df = df.repartitionByRange("id")
    sorted_df = checkpoint(df.sortWithinPartitions("id"))
    separator = NAMED_DELIMITERS.get(delimiter, delimiter)
    sorted_df.select(
        array_join(col("vec").cast("array<string>"), separator)
    ).write.text(points_path)
    sorted_df.select(col("label").cast("string")).write.text(labels_path)


def _split_fields(delimiter: str) -> Column:
    return split("line_text", NAMED_DELIMITERS.get(delimiter, delimiter))


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    return assign_global_row_numbers(
        with_partition_row_numbers(lines), ["file_name", "part", "block_start"], "id"
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, preserving plus signs rather than converting them to spaces."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
