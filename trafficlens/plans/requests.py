"""Analyses of the access log: every stored request, any method or status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import extract_page_name, first_forwarded_addr, is_page_path
from trafficlens.functions.time import hour_start, iso_weekday
from trafficlens.functions.ip import network_address
from trafficlens.operators.geo import lookup_addresses
from trafficlens.operators.rate_limit import rate_limit_effects
from trafficlens.operators.series import fill_time_gaps
from trafficlens.operators.sessions import has_visitor
from trafficlens.plans import inputs
from trafficlens.session import new_run_dir, shared_work_dir

TIME = "time_iso8601"


def status_counts(access: DataFrame) -> DataFrame:
    """Requests per HTTP status; a null status is its own row."""
    return access.groupBy("status").agg(F.count(F.lit(1)).alias("counts"))


def status_by_day(access: DataFrame) -> DataFrame:
    """Requests per UTC day and status."""
    return access.groupBy(F.to_date(F.col(TIME)).alias("day_date"), "status").agg(F.count(F.lit(1)).alias("counts"))


def requests_by_elapsed_day(access: DataFrame) -> DataFrame:
    """Requests per whole 24 hours elapsed since the first request."""
    timed = access.where(F.col(TIME).isNotNull())
    t0 = timed.select(F.min(F.col(TIME))).scalar()
    elapsed = F.timestamp_diff("MICROSECOND", t0, F.col(TIME))
    days = F.floor(elapsed / F.lit(86_400_000_000)).cast("int")
    return timed.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("counts"))


def requests_by_calendar_day(access: DataFrame) -> DataFrame:
    """Requests per calendar day since the first request's UTC date."""
    timed = access.where(F.col(TIME).isNotNull())
    d0 = timed.select(F.min(F.to_date(F.col(TIME)))).scalar()
    days = F.datediff(F.to_date(F.col(TIME)), d0).cast("int")
    return timed.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("counts"))


def requests_by_weekday(access: DataFrame) -> DataFrame:
    """Requests per weekday (1 = Monday) of their UTC time; no gap filling."""
    return access.groupBy(iso_weekday(F.col(TIME)).alias("weekday")).agg(F.count(F.lit(1)).alias("counts"))


def requests_per_connection(access: DataFrame) -> DataFrame:
    """For each request count n, how many connections made n requests."""
    per_conn = access.where(F.col("connection").isNotNull()).groupBy("connection").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    return per_conn.groupBy("n_requests").agg(F.count(F.lit(1)).alias("connections"))


def requests_in_time_range(access: DataFrame, start, end) -> DataFrame:
    """Requests with ``start <= time <= end`` (both inclusive, UTC).

    The bounds are literals, so the predicate reaches the scan, and on a
    stored table partitioned by date the partition filter prunes files.
    """
    start_ts, end_ts = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    cond = (F.col(TIME) >= start_ts) & (F.col(TIME) <= end_ts)
    if "date" in access.columns:
        cond = cond & (F.col("date") >= F.to_date(start_ts)) & (F.col("date") <= F.to_date(end_ts))
    return access.where(cond)


def classify_request_uris(access: DataFrame) -> DataFrame:
    """Per distinct URI: whether it can be a page and the page name it maps to."""
    uris = access.select("request_uri").where(F.col("request_uri").isNotNull()).distinct()
    return uris.select(
        "request_uri",
        is_page_path(F.col("request_uri")).alias("is_page_path"),
        extract_page_name(F.col("request_uri")).alias("page_name"),
    )


def connection_page_counts(access: DataFrame, views: DataFrame) -> DataFrame:
    """Per connection: requests, page views and distinct pages viewed."""
    reqs = access.where(F.col("connection").isNotNull()).groupBy("connection").agg(
        F.count(F.lit(1)).alias("requests")
    )
    pv = views.where(F.col("connection").isNotNull()).groupBy("connection").agg(
        F.count(F.lit(1)).alias("page_views"), F.countDistinct("page_name").alias("distinct_pages")
    )
    return reqs.join(pv, "connection", "left").select(
        "connection",
        "requests",
        F.coalesce(F.col("page_views"), F.lit(0)).cast("bigint").alias("page_views"),
        F.coalesce(F.col("distinct_pages"), F.lit(0)).cast("bigint").alias("distinct_pages"),
    )


def hourly_request_counts(access: DataFrame) -> DataFrame:
    """Requests per hour, every hour from the first to the last, zeros included."""
    counts = access.where(F.col(TIME).isNotNull()).groupBy(hour_start(F.col(TIME)).alias("time")).agg(F.count(F.lit(1)).alias("counts"))
    return fill_time_gaps(counts, [], "time", 1)


def export_counts_csv(counts: DataFrame, path: str) -> DataFrame:
    """Write counts as one CSV file with a header; return the rows read back.

    Hourly counts are one row per hour of the span, a small table, so one
    output file is what a reader of the export expects.
    """
    (
        counts.orderBy("time")
        .coalesce(1)
        .write.mode("error")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    spark = counts.sparkSession
    return spark.read.schema("time timestamp_ntz, counts bigint").option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(path)


def broken_links(access: DataFrame) -> DataFrame:
    """URIs answered with 404: requests, visitors, first and last time, and the page that links them most.

    URIs are compared as they are. Of equally frequent referers the smallest one
    is named; null, empty and '-' are none.
    """
    missing = access.where((F.col("status") == 404) & F.col("request_uri").isNotNull())
    addr = first_forwarded_addr(F.col("http_x_forwarded_for"))
    missing = missing.select(
        "request_uri", TIME, F.when(has_visitor(addr), addr).alias("addr"),
        F.when(has_visitor(F.col("http_referer")), F.col("http_referer")).alias("referer"))
    by_referer = missing.groupBy("request_uri", "referer").agg(
        F.count("*").alias("n"), F.min(TIME).alias("first"), F.max(TIME).alias("last"))
    most = F.when(F.col("referer").isNotNull(), F.struct(-F.col("n"), "referer"))
    found = by_referer.groupBy("request_uri").agg(
        F.sum("n").alias("requests"), F.min("first").alias("first_time"), F.max("last").alias("last_time"),
        F.min_by("referer", most).alias("top_referer"))
    visitors = missing.groupBy("request_uri").agg(F.countDistinct("addr").alias("visitors"))
    return found.join(visitors, "request_uri").select(
        "request_uri", "requests", "visitors", "first_time", "last_time", "top_referer")


def anonymize_addresses(access: DataFrame) -> DataFrame:
    """``access`` with client and proxy addresses cut down to the network of their first part; other text becomes null."""
    cut = {name: network_address(first_forwarded_addr(F.col(name))) for name in ("http_x_forwarded_for", "remote_addr")}
    return access.withColumns(cut)


def geo_lookup(access: DataFrame, geo: DataFrame) -> DataFrame:
    """Each distinct client address with its most specific network and geography."""
    addrs = access.select(first_forwarded_addr(F.col("http_x_forwarded_for")).alias("addr"))
    return lookup_addresses(addrs, geo).drop("zone_ok")


# Jobs over the input folder ------------------------------------------------


def status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_counts(inputs.access_log(spark, folder))


def status_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_day(inputs.access_log(spark, folder))


def requests_by_elapsed_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_by_elapsed_day(inputs.access_log(spark, folder))


def requests_by_calendar_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_by_calendar_day(inputs.access_log(spark, folder))


def requests_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_by_weekday(inputs.access_log(spark, folder))


def requests_per_connection_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_per_connection(inputs.access_log(spark, folder))


def requests_in_time_range_job(
    spark: SparkSession,
    folder: str,
    start=dt.datetime(2024, 3, 31, 0, 0, 0),
    end=dt.datetime(2024, 3, 31, 23, 59, 59),
) -> DataFrame:
    return requests_in_time_range(inputs.access_log(spark, folder), start, end)


def classify_request_uris_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify_request_uris(inputs.access_log(spark, folder))


def connection_page_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    access = inputs.access_log(spark, folder)
    return connection_page_counts(access, inputs.page_views(spark, folder))


def export_hourly_counts_csv_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Gap-filled hourly request counts written as CSV under the shared work folder."""
    path = path or new_run_dir(spark, "hourly-counts-csv")
    return export_counts_csv(hourly_request_counts(inputs.access_log(spark, folder)), path)


def geo_lookup_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo_lookup(inputs.access_log(spark, folder), inputs.geo_networks(spark, folder))


def broken_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requested URIs that the site doesn't have, and where they are linked."""
    return broken_links(inputs.access_log(spark, folder))


def anonymize_access_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the access log without whole addresses as a table of its own, and return it."""
    path = new_run_dir(spark, "anonymized-access-log")
    copy = anonymize_addresses(inputs.access_log(spark, folder))
    copy.write.parquet(path)
    return spark.read.schema(copy.schema).parquet(path)


def rate_limit_effects_job(
    spark: SparkSession, folder: str, most: int = 5, window: dt.timedelta = dt.timedelta(minutes=1)
) -> DataFrame:
    """Whom a limit of ``most`` requests per ``window`` and address would have stopped."""
    is_page = is_page_path(F.col("request_uri")) & (F.col("status") == 200)
    requests = inputs.access_log(spark, folder).select(
        first_forwarded_addr(F.col("http_x_forwarded_for")).alias("addr"), F.col(TIME).alias("time"), "request_id",
        F.coalesce(is_page, F.lit(False)).alias("is_page"))
    shared_work_dir(spark)
    return rate_limit_effects(requests.checkpoint(), most, window)
