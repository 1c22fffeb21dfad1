"""Ingestion into the keyed store, page-view refresh, rebuilds and log periods.

A store is a folder holding four append-only Parquet tables:

* ``access_log``  - one row per request id, partitioned by date;
* ``pages_log``   - one row per page view, partitioned by date;
* ``quarantine``  - bad lines with file name, line number and reason;
* ``batch_stats`` - per ingested file: lines read and valid time range.

Writes are ordered for safe replays: requests first, then page views
derived from the *stored* requests of the batch's time range, so a batch
interrupted between the two writes heals when it is ingested again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens import schemas
from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.pageviews import derive_page_views
from trafficlens.operators.parse import BAD_TIME, NOT_JSON, classify_lines, valid_request_lines
from trafficlens.operators.periods import assign_periods, find_openers
from trafficlens.plans import inputs
from trafficlens.plans.quality import ingest_batch_stats
from trafficlens.session import new_run_dir, shared_work_dir
from trafficlens.sources.store import append_rows, append_unseen, read_stored, unseen_rows

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
    ]
)
BATCH_STATS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines_read", T.LongType()),
        T.StructField("valid_lines", T.LongType()),
        T.StructField("min_time", T.TimestampNTZType()),
        T.StructField("max_time", T.TimestampNTZType()),
    ]
)


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


# The stored access log also records which stream micro-batch first stored a
# request (null for batch ingests), so per-batch aggregates can be recomputed
# exactly when a micro-batch is replayed.
STORED_ACCESS_LOG = T.StructType([*schemas.ACCESS_LOG.fields, T.StructField("ingest_batch", T.LongType())])


# Loads of whole files also record which file a request came from.
SOURCE_FILE = "source_file"
WITH_SOURCE_FILE = T.StructType([*STORED_ACCESS_LOG.fields, T.StructField(SOURCE_FILE, T.StringType())])


def stored_access_log(spark: SparkSession, store: str) -> DataFrame:
    """The stored access log with ``date`` and ``ingest_batch`` columns."""
    return read_stored(spark, table_path(store, "access_log"), STORED_ACCESS_LOG)


def stored_page_views(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, table_path(store, "pages_log"), schemas.PAGES_LOG)


def _append_keyed_by_line(df: DataFrame, path: str, schema: T.StructType, time_col: str) -> None:
    """Append rows keyed by ``(file_name, line_no)`` that are not stored yet."""
    spark = df.sparkSession
    stored = read_stored(spark, path, schema)
    new = df.join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    new.withColumn("date", F.to_date(F.col(time_col))).write.mode("append").partitionBy("date").parquet(path)


def refresh_page_views(spark: SparkSession, store: str, geo: DataFrame, start, end) -> DataFrame:
    """Derive page views of stored requests with ``start <= time <= end`` and append the unseen ones.

    Returns the appended rows.  The range reaches the scan as a date
    partition filter plus a time filter.  An empty range appends nothing.
    """
    start_ts, end_ts = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    dates = F.col("date").between(F.to_date(start_ts), F.to_date(end_ts))
    in_range = stored_access_log(spark, store).where(dates & F.col("time_iso8601").between(start_ts, end_ts))
    # A view has its request's time, so a stored one lies in the same dates.
    unseen = unseen_rows(in_range, stored_page_views(spark, store).where(dates), "request_id")
    views = derive_page_views(unseen.select(*schemas.ACCESS_LOG_COLUMNS), geo)
    return append_rows(views, table_path(store, "pages_log"), schemas.PAGES_LOG, "request_id", "time")


def ingest_lines(
    lines: DataFrame,
    store: str,
    geo: DataFrame,
    order: list | None = None,
    offset: str = "convert",
    ingest_batch: int | None = None,
    fail_on_bad_line: bool = False,
) -> DataFrame:
    """Ingest a batch of raw lines (``file_name, line_no, line``); return the requests it adds.

    Bad lines go to the quarantine with their reason; lines without a
    request id are dropped; the first valid line per id wins (``order``,
    default file name then line number) and stored rows win over the batch.
    Page views are then refreshed over the batch's valid time range.
    Running the same batch again adds nothing anywhere.  With
    ``fail_on_bad_line`` a batch that holds a bad line raises ``ValueError``
    and stores nothing.
    """
    spark = lines.sparkSession
    # Four writes read the parsed batch; parse it once and keep it until done.
    classified = classify_lines(lines, offset).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if fail_on_bad_line:
            bad = classified.where(F.col("reason").isin(NOT_JSON, BAD_TIME)).select("file_name", "line_no", "reason").first()
            if bad:
                raise ValueError(f"{bad.file_name}, line {bad.line_no}: {bad.reason}")
        return ingest_classified( classified, store, geo, order, ingest_batch)
    finally:
        classified.unpersist()


def ingest_classified(
    classified: DataFrame, store: str, geo: DataFrame, order: list | None = None, ingest_batch: int | None = None
) -> DataFrame:
    """Like :func:`ingest_lines`, for lines that are parsed already. They are read several times."""
    spark = classified.sparkSession
    bad = classified.where(F.col("reason").isin(NOT_JSON, BAD_TIME)).select(
        "file_name", "line_no", "reason", "line", F.localtimestamp().alias("quarantined_at")
    )
    _append_keyed_by_line(bad, table_path(store, "quarantine"), QUARANTINE, "quarantined_at")
    stats = ingest_batch_stats(classified)
    stats_path = table_path(store, "batch_stats")
    stored_stats = read_stored(spark, stats_path, BATCH_STATS)
    stats.join(stored_stats.select("file_name"), "file_name", "left_anti").withColumn(
        "date", F.to_date(F.coalesce("min_time", F.lit("1970-01-01").cast("timestamp_ntz")))
    ).write.mode("append").partitionBy("date").parquet(stats_path)
    batch = first_requests(valid_request_lines(classified), order).withColumn(
        "ingest_batch", F.lit(ingest_batch).cast("long")
    )
    added = append_unseen(batch, table_path(store, "access_log"), STORED_ACCESS_LOG, "request_id", "time_iso8601")
    bounds = valid_request_lines(classified).agg(
        F.min("rec.time_iso8601").alias("lo"), F.max("rec.time_iso8601").alias("hi")
    ).first()
    if bounds["lo"] is not None:
        refresh_page_views(spark, store, geo, bounds["lo"], bounds["hi"])
    return added.select(*schemas.ACCESS_LOG_COLUMNS)


def load_whole_files(lines: DataFrame, store: str) -> DataFrame:
    """Load only the files without a bad line; return one row per file with what became of it.

    A file with a line that isn't a JSON object with a valid time is rejected as
    a whole: nothing of it is stored, and the report names its first bad line.
    Lines without a request id are dropped, but don't reject their file. Among
    the accepted files the first line per request id wins.

    The stored requests name their file, so ``new_requests`` is counted from
    the store. A load that was interrupted can be repeated: it adds what is
    missing, and its report is the same.
    """
    shared_work_dir(lines.sparkSession)
    classified = classify_lines(lines)
    bad_line = F.when(F.col("reason").isin(NOT_JSON, BAD_TIME), F.struct("line_no", "reason"))
    files = classified.groupBy("file_name").agg(F.min(bad_line).alias("bad")).checkpoint()
    accepted = classified.join(files.where("bad IS NULL").select("file_name"), "file_name", "left_semi")
    named = valid_request_lines(accepted).withColumn("rec", F.col("rec").withField(SOURCE_FILE, F.col("file_name")))
    batch = first_requests(named, more_fields=[SOURCE_FILE]).withColumn("ingest_batch", F.lit(None).cast("long"))
    path = table_path(store, "access_log")
    append_unseen(batch, path, WITH_SOURCE_FILE, "request_id", "time_iso8601")
    stored = read_stored(lines.sparkSession, path, WITH_SOURCE_FILE)
    added = stored.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count("*").alias("n"))
    return files.join(added, "file_name", "left").select(
        "file_name",
        F.col("bad").isNull().alias("accepted"),
        F.col("bad.line_no").alias("first_bad_line_no"),
        F.col("bad.reason").alias("reason"),
        F.coalesce("n", F.lit(0)).alias("new_requests"),
    )


def rebuild_dataset(lines: DataFrame, new_store: str, geo: DataFrame) -> DataFrame:
    """Recompute both tables from all raw lines into ``new_store``; return its page views.

    Other stores are left untouched.  The result equals ingesting the files
    one by one in name order.
    """
    ingest_lines(lines, new_store, geo)
    return stored_page_views(lines.sparkSession, new_store).select(*schemas.PAGES_LOG_COLUMNS)


def split_log_periods(classified: DataFrame, out_path: str | None = None) -> DataFrame:
    """Valid lines (repeats included) numbered by anchored seven-day periods.

    When ``out_path`` is given the lines are written there unchanged, one
    folder per period (``period=<n>``).
    """
    valid = classified.where(F.col("rec.time_iso8601").isNotNull() & F.col("reason").isNull() | (F.col("reason") == "no_request_id"))
    timed = valid.select("file_name", "line_no", "line", F.col("rec.time_iso8601").alias("time"))
    openers = find_openers(timed, "time")
    periods = assign_periods(timed, openers, "time")
    if out_path:
        periods.select("line", "period").write.mode("error").partitionBy("period").text(out_path)
    return periods.select("file_name", "line_no", "period", "period_start")


def assign_log_periods(access: DataFrame) -> DataFrame:
    """Stored requests numbered by anchored seven-day periods of their time."""
    openers = find_openers(access, "time_iso8601")
    return assign_periods(access, openers, "time_iso8601").select("request_id", "period", "period_start")


# Jobs over the input folder ------------------------------------------------


def ingest_access_log_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest every ``.log`` line into a store (a fresh one under the shared folder by default).

    Returns the stored access log.
    """
    store = store or new_run_dir(spark, "store")
    ingest_lines(inputs.log_lines(spark, folder), store, inputs.geo_networks(spark, folder))
    return stored_access_log(spark, store).select(*schemas.ACCESS_LOG_COLUMNS)


def load_files_all_or_nothing_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load every ``.log`` file that has no bad line into a store, and report on all of them."""
    return load_whole_files(inputs.log_lines(spark, folder), store or new_run_dir(spark, "store"))


def rebuild_dataset_job(spark: SparkSession, folder: str, new_store: str | None = None) -> DataFrame:
    """Rebuild access log and page views from all ``.log`` lines into a new store."""
    new_store = new_store or new_run_dir(spark, "rebuild")
    return rebuild_dataset(inputs.log_lines(spark, folder), new_store, inputs.geo_networks(spark, folder))


def derive_page_views_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the access log, derive all its page views into ``pages_log`` and return that table."""
    store = store or new_run_dir(spark, "store")
    access = inputs.access_log(spark, folder).withColumn("ingest_batch", F.lit(None).cast("long"))
    append_unseen(access, table_path(store, "access_log"), STORED_ACCESS_LOG, "request_id", "time_iso8601")
    stored = stored_access_log(spark, store).select(*schemas.ACCESS_LOG_COLUMNS)
    views = derive_page_views(stored, inputs.geo_networks(spark, folder))
    append_unseen(views, table_path(store, "pages_log"), schemas.PAGES_LOG, "request_id", "time")
    return stored_page_views(spark, store).select(*schemas.PAGES_LOG_COLUMNS)


def split_log_periods_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or new_run_dir(spark, "log-periods")
    return split_log_periods(inputs.classified_lines(spark, folder), out_path)


def assign_log_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_log_periods(inputs.access_log(spark, folder))


def refresh_page_views_job(
    spark: SparkSession,
    folder: str,
    store: str,
    start=dt.datetime(2024, 3, 31, 0, 0, 0),
    end=dt.datetime(2024, 4, 1, 0, 0, 0),
) -> DataFrame:
    """Refresh the page views of ``store`` over ``[start, end]`` with the geography in ``folder``."""
    return refresh_page_views(spark, store, inputs.geo_networks(spark, folder), start, end)
