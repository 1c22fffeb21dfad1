"""Ingestion rules on small hand-built logs (all log lines below are made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from trafficlens import schemas
from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.parse import classify_lines, invalid_lines, valid_request_lines
from trafficlens.plans.ingest import ingest_lines, rebuild_dataset, refresh_page_views, stored_access_log, stored_page_views
from trafficlens.sources.log_lines import read_log_folder

GEO = [
    ("10.0.0.0/8", "Outer", "OU", "Europe", "Europe/Amsterdam"),
    ("10.1.0.0/16", "Inner", "IN", "Asia", "Asia/Kathmandu"),
    ("2001:db8::/32", "Six", "SX", "Oceania", None),
]


def line(rid, t, uri="/", status="200", xff="10.1.2.3", **extra):
    record = {"request_id": rid, "connection": "7", "connection_requests": "1", "http_referer": "",
              "http_x_forwarded_for": xff, "remote_addr": "172.18.0.2", "request_method": "GET",
              "request_uri": uri, "request_time": "0.004", "body_bytes_sent": "512", "status": status,
              "time_iso8601": t, "http_user_agent": "dropped"}
    record.update(extra)
    if rid is None:
        del record["request_id"]
    return json.dumps(record)


def lines_df(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def geo(spark):
    return spark.createDataFrame(GEO, "network string, country string, country_iso string, continent string, timezone string")


FILES = {
    "web00-week0.log": [
        line("a", "2024-01-01T10:00:00+02:00", uri="/blog/post-1/"),
        line("a", "2024-01-01T09:00:00+00:00", uri="/other/"),
        line("b", "2024-01-01T11:00:00Z", status=200, xff="2001:db8::1, 10.0.0.1"),
        "not json",
        line("c", "2024-02-30T00:00:00Z"),
        line(None, "2024-01-01T12:00:00Z"),
    ],
    "web00-week1.log": [
        line("b", "2024-01-02T11:00:00Z", uri="/x/"),
        line("d", "20240105T101700Z", uri="/blog/", xff="-"),
        line("e", "2023-01-05T10:00:00Z", uri="/late/", xff="::ffff:10.1.9.9"),
    ],
}


def test_parse_dedupe_and_quarantine(spark):
    classified = classify_lines(lines_df(spark, FILES))
    access = {r.request_id: r for r in first_requests(valid_request_lines(classified)).collect()}
    assert set(access) == {"a", "b", "d", "e"}
    assert access["a"].time_iso8601 == dt.datetime(2024, 1, 1, 8) and access["a"].request_uri == "/blog/post-1/"
    assert access["b"].request_uri == "/" and access["b"].status == 200
    assert access["d"].time_iso8601 == dt.datetime(2024, 1, 5, 10, 17)
    bad = {(r.file_name, r.line_no): r.reason for r in invalid_lines(classified).collect()}
    assert bad == {("web00-week0.log", 4): "not_json", ("web00-week0.log", 5): "bad_time", ("web00-week0.log", 6): "no_request_id"}


def test_ingest_twice_changes_nothing_and_views_have_geo(spark, scratch):
    store = os.path.join(scratch, "store")
    lines = lines_df(spark, FILES)
    added = ingest_lines(lines, store, geo(spark)).count()
    assert added == 4
    assert ingest_lines(lines, store, geo(spark)).count() == 0
    assert stored_access_log(spark, store).count() == 4
    views = {r.request_id: r for r in stored_page_views(spark, store).collect()}
    assert set(views) == {"a", "b", "d", "e"}
    assert views["a"].country == "Inner" and views["a"].local_time == dt.datetime(2024, 1, 1, 13, 45)
    assert views["b"].country == "Six" and views["b"].timezone == "UTC"
    assert views["d"].country == "unknown" and views["d"].timezone == "UTC"
    assert views["e"].country == "Inner"  # IPv4-mapped address, a year-old line kept
    assert views["a"].page_name == "post-1" and views["a"].weekday == 1


def test_files_one_by_one_equal_a_rebuild(spark, scratch):
    lines = lines_df(spark, FILES)
    one_by_one = os.path.join(scratch, "incremental")
    for name in sorted(FILES):
        ingest_lines(lines.where(F.col("file_name") == name), one_by_one, geo(spark))
    rebuilt = os.path.join(scratch, "rebuilt")
    rebuild_dataset(lines, rebuilt, geo(spark))
    cols = ["request_id", "request_uri", "time_iso8601"]
    assert sorted(stored_access_log(spark, one_by_one).select(*cols).collect()) == sorted(
        stored_access_log(spark, rebuilt).select(*cols).collect()
    )
    assert stored_page_views(spark, one_by_one).count() == stored_page_views(spark, rebuilt).count() == 4


def test_refresh_includes_both_bounds(spark, scratch):
    store = os.path.join(scratch, "store")
    ingest_lines(lines_df(spark, FILES), store, geo(spark))
    empty = os.path.join(scratch, "refresh")
    # Copy only the access log into a store without page views.
    stored_access_log(spark, store).write.partitionBy("date").parquet(os.path.join(empty, "access_log"))
    added = refresh_page_views(spark, empty, geo(spark), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 11))
    assert {r.request_id for r in added.collect()} == {"a", "b"}
    assert refresh_page_views(spark, empty, geo(spark), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 11)).count() == 0


def test_failing_on_a_bad_line_stores_nothing(spark, scratch):
    with pytest.raises(ValueError, match="web00-week0.log, line"):
        ingest_lines(lines_df(spark, FILES), scratch, geo(spark), fail_on_bad_line=True)
    assert os.listdir(scratch) == []


def test_read_log_folder_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    for name, texts in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(texts) + "\n")
    with open(os.path.join(folder, "web00-week0.log.1"), "w") as out:
        out.write("rotated copy\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_log_folder(spark, folder).collect())
    expected = sorted((n, i + 1, t) for n, texts in FILES.items() for i, t in enumerate(texts))
    assert got == expected


def test_filters_on_parsed_lines_do_not_parse_again(spark):
    line = '{"request_id":"a","status":"200","time_iso8601":"2024-01-01T00:00:00+01:00"}'
    lines = spark.createDataFrame([("a.log", 1, line)], schemas.LOG_LINES)
    requests = valid_request_lines(classify_lines(lines)).select("rec.time_iso8601")
    assert requests.first()[0] == dt.datetime(2023, 12, 31, 23)
    plan = requests._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "Filter" in step and "RLIKE" in step]
