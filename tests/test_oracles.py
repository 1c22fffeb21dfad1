"""Spark jobs against their reference SQL, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from trafficlens.plans import pages, quality, requests
from trafficlens.plans.oracles import ORACLES

JOBS = {
    "status_counts": requests.status_counts_job,
    "status_by_day": requests.status_by_day_job,
    "requests_by_weekday": requests.requests_by_weekday_job,
    "requests_per_connection": requests.requests_per_connection_job,
    "requests_by_calendar_day": requests.requests_by_calendar_day_job,
    "classify_request_uris": requests.classify_request_uris_job,
    "requests_by_elapsed_day": requests.requests_by_elapsed_day_job,
    "requests_in_time_range": requests.requests_in_time_range_job,
    "export_hourly_counts_csv": requests.export_hourly_counts_csv_job,
    "invalid_log_lines": quality.invalid_log_lines_job,
    "select_log_files": quality.select_log_files_job,
    "ingest_batch_stats": quality.ingest_batch_stats_job,
    "duplicate_request_ids": quality.duplicate_request_ids_job,
    "file_ingest_yield": quality.file_ingest_yield_job,
    "page_name_counts": pages.page_name_counts_job,
    "frequent_pages": pages.frequent_pages_job,
    "page_popularity_all": pages.page_popularity_all_job,
    "hourly_view_counts": pages.hourly_view_counts_job,
    "six_hour_view_counts": pages.six_hour_view_counts_job,
    "time_of_day_counts": pages.time_of_day_counts_job,
    "pages_per_connection": pages.pages_per_connection_job,
    "weekday_hour_views": pages.weekday_hour_views_job,
    "page_date_bounds": pages.page_date_bounds_job,
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["log_lines", "log_files", "geo_networks", "segment_filters"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def normalised(pdf, cols):
    return pdf[cols].astype(str).sort_values(cols).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such data folder")
    got = JOBS[name](spark, folder).toPandas()
    expected = duck(folder).sql(ORACLES[name]).df()
    cols = list(got.columns)
    assert normalised(got, cols).equals(normalised(expected, cols))
