"""Data-quality views of the raw logs and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.geo import parse_networks
from trafficlens.operators.parse import NO_REQUEST_ID, invalid_lines, valid_request_lines, valid_time_lines
from trafficlens.plans import inputs


def arrival_order(files: DataFrame) -> DataFrame:
    """Files with ``position`` (by name) and ``arrival_rank`` (by arrival, then name).

    One row per file: the listing grows with the number of servers and
    weeks, not with traffic, so ranking it in one window is cheap.
    """
    by_name = Window.orderBy("file_name")
    by_arrival = Window.orderBy("modified_at", "file_name")
    return files.select(
        "file_name",
        "modified_at",
        F.row_number().over(by_name).cast("int").alias("position"),
        F.row_number().over(by_arrival).cast("int").alias("arrival_rank"),
    )


def select_log_files(files: DataFrame) -> DataFrame:
    """The ``.log`` files a folder load reads, with name position and arrival rank."""
    return arrival_order(files.where(F.col("file_name").endswith(".log"))).drop("modified_at")


def duplicate_request_ids(classified: DataFrame) -> DataFrame:
    """Request ids on two or more valid lines: line count, distinct texts and the winning line."""
    # Digests tell texts apart, so no text is shuffled.
    digest = F.unhex(F.sha2(F.col("line").cast("binary"), 256)).alias("digest")
    valid = valid_request_lines(classified).select(F.col("rec.request_id").alias("request_id"), "file_name", "line_no", digest)
    grouped = valid.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("digest").alias("variants"),
        F.min(F.struct("file_name", "line_no")).alias("first"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        "request_id", "lines", "variants", F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line_no")
    )


def ingest_batch_stats(classified: DataFrame) -> DataFrame:
    """Per file: lines read, valid lines (repeats included) and their time range."""
    is_valid = classified["reason"].isNull() | (classified["reason"] == NO_REQUEST_ID)
    t = F.when(is_valid, F.col("rec.time_iso8601"))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(t).alias("valid_lines"),
        F.min(t).alias("min_time"),
        F.max(t).alias("max_time"),
    )


def file_ingest_yield(classified: DataFrame) -> DataFrame:
    """Per file in name order: valid lines, requests first seen there, and repeats."""
    valid = valid_request_lines(classified).select(F.col("rec.request_id").alias("request_id"), "file_name", "line_no")
    per_file = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("valid_lines"))
    firsts = valid.groupBy("request_id").agg(F.min(F.struct("file_name", "line_no")).alias("f"))
    new = firsts.groupBy(F.col("f.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("new_requests"))
    files = classified.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left").join(new, "file_name", "left")
    valid_lines = F.coalesce("valid_lines", F.lit(0)).cast("bigint")
    new_requests = F.coalesce("new_requests", F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        valid_lines.alias("valid_lines"),
        new_requests.alias("new_requests"),
        (valid_lines - new_requests).alias("repeated_lines"),
    )


def late_lines_by_file(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Per arriving file: valid lines older than anything that arrived before it, and by how much."""
    valid = valid_time_lines(classified).select("file_name", F.col("rec.time_iso8601").alias("time"))
    latest = valid.groupBy("file_name").agg(F.max("time").alias("_max"), F.count(F.lit(1)).alias("valid_lines"))
    listing = files.where(F.col("file_name").endswith(".log")).select("file_name", "modified_at")
    earlier = Window.orderBy("modified_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    ordered = listing.join(latest, "file_name", "left").withColumn("max_before", F.max("_max").over(earlier))
    bounds = ordered.select("file_name", "max_before")
    late = valid.join(bounds, "file_name").where(F.col("time") < F.col("max_before"))
    per_file = late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.timestamp_diff("SECOND", F.col("time"), F.col("max_before"))).alias("max_lateness_seconds"),
    )
    return ordered.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.col("max_lateness_seconds").cast("bigint").alias("max_lateness_seconds"),
    )


def validate_geo_networks(geo: DataFrame) -> DataFrame:
    """Per block: well-formed network and known zone name, with the failing check."""
    checked = parse_networks(geo)
    return checked.select(
        "network",
        (F.col("network_ok") & F.col("zone_ok")).alias("ok"),
        F.when(~F.col("network_ok"), F.lit("bad_network")).when(~F.col("zone_ok"), F.lit("bad_timezone")).alias("reason"),
    )


# Jobs over the input folder ------------------------------------------------


def invalid_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_lines(inputs.classified_lines(spark, folder))


def duplicate_request_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_request_ids(inputs.classified_lines(spark, folder))


def ingest_batch_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_batch_stats(inputs.classified_lines(spark, folder))


def file_ingest_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_ingest_yield(inputs.classified_lines(spark, folder))


def late_lines_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_lines_by_file(inputs.classified_lines(spark, folder), inputs.log_files(spark, folder))


def select_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_log_files(inputs.log_files(spark, folder))


def validate_geo_networks_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_geo_networks(inputs.geo_networks(spark, folder))
