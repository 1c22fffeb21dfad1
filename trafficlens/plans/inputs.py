"""Shared inputs of the jobs: log lines, the access log and page views,
derived from the raw tables in one place so every job agrees on them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.pageviews import derive_page_views
from trafficlens.operators.parse import classify_lines, valid_request_lines
from trafficlens.session import prepare_session
from trafficlens.sources.log_lines import log_file_lines
from trafficlens.sources.tables import read_table


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``.log`` files only."""
    prepare_session(spark)
    return log_file_lines(read_table(spark, folder, "log_lines"))


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``.log`` lines with ``reason`` and the typed request ``rec``."""
    return classify_lines(log_lines(spark, folder))


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The access log: first valid line per request id, files in name order.

    Not persisted, so a job parses and carries only the fields it uses.
    """
    return first_requests(valid_request_lines(classified_lines(spark, folder)))


def geo_networks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_networks")


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views of the access log, enriched with geography and local time.

    Persisted (memory, spilling to disk), because reports read them several
    times. Lost blocks are computed again from the lines.
    """
    views = derive_page_views(access_log(spark, folder), geo_networks(spark, folder))
    return views.persist(StorageLevel.MEMORY_AND_DISK)


def segment_filters(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "segment_filters")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "log_files")


def log_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """``.log`` files with their arrival order key ``(modified_at, file_name)``."""
    return log_files(spark, folder).where(F.col("file_name").endswith(".log"))
