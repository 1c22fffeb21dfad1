"""Raw log lines: selecting the files a load reads, and reading a log folder.

A log line is identified by ``(file_name, line_no)``; ``line_no`` is 1-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_SUFFIX = ".log"


def log_file_lines(lines: DataFrame, suffix: str = LOG_SUFFIX) -> DataFrame:
    """Lines of files whose name ends in ``suffix`` (case-sensitive).

    Rotated copies (``.log.1``) and other clutter do not end in ``.log`` and
    are left out.  The filter reaches the Parquet scan as a pushed predicate.
    """
    return lines.where(F.col("file_name").endswith(suffix))


def read_log_folder(spark: SparkSession, folder: str, glob: str = "*" + LOG_SUFFIX) -> DataFrame:
    """Read a folder of text log files into ``(file_name, line_no, line)``.

    Files are split across tasks like any text input.  Line numbers are
    exact: each split's rows keep their file order and get consecutive ids,
    so a line's number is its position in its split plus the number of lines
    in the file's earlier splits.  Only one row per split is aggregated; the
    lines themselves are never grouped by file.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    return number_lines(raw)


def number_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``line_no`` to rows carrying ``file_name, block_start, row_id``.

    ``row_id`` must come straight from the scan (no filter in between) so that
    ids are consecutive within a split.  Columns in ``keep`` are carried along.
    """
    keep = keep or []
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    in_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(in_file), F.lit(0)))
    return raw.join(splits.drop("n"), ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_id") + F.col("before") + 1).cast("bigint").alias("line_no"),
        "line",
        *keep,
    )
