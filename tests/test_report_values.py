"""Reports over a handful of page views, requests and lines, with the rows they must give."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from trafficlens import schemas
from trafficlens.operators.parse import classify_lines
from trafficlens.operators.segments import segment_specs
from trafficlens.plans import pages, quality, requests, segments
from trafficlens.plans.ingest import split_log_periods

D = dt.datetime
DAY = dt.date
SWEDEN = ("Europe/Stockholm", "Sweden", "SE", "Europe")
JAPAN = ("Asia/Tokyo", "Japan", "JP", "Asia")
UNKNOWN = ("UTC", "unknown", "unknown", "unknown")
# addr, time (UTC), connection, page, geography, visitor's local time
VIEWS = [
    ("10.0.0.1", D(2024, 1, 1, 10, 5), 1, "home", SWEDEN, D(2024, 1, 1, 11, 5)),
    ("10.0.0.1", D(2024, 1, 1, 10, 20), 1, "about", SWEDEN, D(2024, 1, 1, 11, 20)),
    ("10.0.0.2", D(2024, 1, 7, 23, 30), 2, "home", JAPAN, D(2024, 1, 8, 8, 30)),
    (None, D(2024, 1, 8, 0, 10), 2, "test", UNKNOWN, D(2024, 1, 8, 0, 10)),
    ("10.0.0.3", D(2024, 1, 20, 12, 0), 3, "home", ("UTC", "Sweden", "XX", "Europe"), D(2024, 1, 20, 13, 0)),
]
FILTERS = [
    # filter_id, request_no, idx, countries, page_names
    (1, 10, 0, None, None),
    (2, 10, 1, ["Sweden"], None),
    (3, 11, 0, ["Atlantis"], None),
    (4, 12, 0, None, ["test"]),
]


def view_table(spark, views):
    rows = []
    for i, (addr, time, connection, page, (zone, country, iso, continent), local) in enumerate(views):
        row = {
            "request_id": f"r{i}", "addr": addr, "time": time, "connection": connection, "page_name": page,
            "hour": time.replace(minute=0, second=0), "day": D(time.year, time.month, time.day),
            "weekday": time.isoweekday(), "timezone": zone, "country": country, "country_iso": iso,
            "continent": continent, "local_time": local,
        }
        rows.append(tuple(row[name] for name in schemas.PAGES_LOG_COLUMNS))
    return spark.createDataFrame(rows, schemas.PAGES_LOG)


@pytest.fixture(scope="module")
def views(spark):
    return view_table(spark, VIEWS).cache()


@pytest.fixture(scope="module")
def specs(spark):
    rows = [(f, r, i, "", "", countries, None, names, D(2024, 6, 1)) for f, r, i, countries, names in FILTERS]
    schema = (
        "filter_id bigint, request_no bigint, idx int, date_from string, date_to string, countries array<string>, "
        "continents array<string>, page_names array<string>, saved_at timestamp"
    )
    return segment_specs(spark.createDataFrame(rows, schema)).cache()


@pytest.fixture(scope="module")
def cells(views, specs):
    return segments.matched_cells(views, specs)


def rows(df):
    return {tuple(row) for row in df.collect()}


def smooth(x, sigma, pad):
    """Gaussian smoothing by padding the series as ``numpy.pad`` does."""
    r = math.floor(4 * sigma + 0.5)
    weights = np.exp(-(np.arange(-r, r + 1) ** 2) / (2 * sigma**2))
    return np.convolve(np.pad(np.asarray(x, float), r, pad), weights / weights.sum(), "valid")


def test_filter_options(spark, views):
    assert [tuple(r) for r in pages.filter_options(views).collect()] == [
        ("2024-01-01", "2024-01-20", ["Japan", "Sweden", "unknown"], ["Asia", "Europe", "unknown"], ["about", "home", "test"])
    ]
    assert [tuple(r) for r in pages.filter_options(views.limit(0)).collect()] == [(None, None, [], [], [])]


def test_views_by_day_country_and_page(views):
    assert rows(pages.daily_page_summary(views)) == {
        (DAY(2024, 1, 1), "Sweden", "home", 1, 1),
        (DAY(2024, 1, 1), "Sweden", "about", 1, 1),
        (DAY(2024, 1, 7), "Japan", "home", 1, 1),
        (DAY(2024, 1, 8), "unknown", "test", 1, 0),
        (DAY(2024, 1, 20), "Sweden", "home", 1, 1),
    }
    assert rows(pages.top_pages_by_country(views)) == {("Sweden", 1, "home", 2), ("Sweden", 2, "about", 1), ("Japan", 1, "home", 1)}
    assert rows(pages.country_page_views(views)) == {("Sweden", "SE", 3, 0.6), ("Japan", "JP", 1, 0.2), ("unknown", "unknown", 1, 0.2)}
    home = pages.page_date_bounds(views).where("page_name = 'home'")
    assert rows(home) == {("home", VIEWS[0][1], VIEWS[4][1], 3, 3)}


def test_local_hours_and_weekdays(views):
    hours = pages.local_hour_by_continent(views).collect()
    assert len(hours) == 3 * 24
    assert {(r.continent, r.local_hour, r.views, round(r.share, 6)) for r in hours if r.views} == {
        ("Europe", 11, 2, 0.666667), ("Europe", 13, 1, 0.333333), ("Asia", 8, 1, 1.0), ("unknown", 0, 1, 1.0),
    }
    assert rows(pages.page_views_by_weekday_local(views)) == {
        (1, 3, 4), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 1, 1), (7, 1, 0),
    }


def test_pages_of_connections(spark, views):
    access = spark.createDataFrame([(c,) for c in (1, 1, 1, 2, 2, 3, 4, None)], "connection bigint")
    assert rows(requests.connection_page_counts(access, views)) == {(1, 3, 2, 2), (2, 2, 2, 2), (3, 1, 1, 1), (4, 1, 0, 0)}


def test_estimates_are_exact_for_few_values(views, specs):
    assert rows(pages.approx_distinct_addresses_by_day(views)) == {
        (DAY(2024, 1, 1), 2, 1.0), (DAY(2024, 1, 7), 1, 1.0), (DAY(2024, 1, 8), 1, 0.0), (DAY(2024, 1, 20), 1, 1.0),
    }
    assert rows(pages.approx_frequent_pages(views)) == {("home", 0.6), ("about", 0.2), ("test", 0.2)}
    assert rows(pages.approx_frequent_pages(views, 0.3)) == {("home", 0.6)}
    assert rows(segments.approx_segment_visitors(views, specs)) == {(1, 3.0), (2, 2.0), (3, 0.0), (4, 0.0)}


def test_page_time_of_day(views):
    got = sorted((r.hours, r.smoothed) for r in pages.page_time_of_day(views).where("page_name = 'home'").collect())
    counts = np.zeros(144)
    counts[[60, 141, 72]] = 1
    assert np.allclose([h for h, _ in got], np.arange(144) / 6)
    assert np.allclose([y for _, y in got], smooth(counts, 3, "wrap"))


def test_page_trend_of_a_series_with_missing_buckets(spark):
    # 60 buckets of six hours with views, one gap longer than a week.
    steps = np.array([1, 1, 2, 1, 5, 1, 1, 3, 1, 2] * 6)
    steps[20] = 36
    times = [D(2024, 1, 1, 6) + dt.timedelta(hours=6 * int(n)) for n in np.cumsum(steps)]
    counts = [1 + k % 4 for k in range(len(times))]
    seen = [("10.0.0.1", t + dt.timedelta(minutes=7 * n), 1, "home", UNKNOWN, t) for t, c in zip(times, counts) for n in range(c)]
    means = []
    for t in times:
        week = [c for b, c in zip(times, counts) if t - dt.timedelta(days=7) < b < t]
        means.append(np.mean(week) if week else np.nan)
    got = {r.time: r.smoothed for r in pages.page_trend(view_table(spark, seen)).collect()}
    assert sorted(got) == times
    expected = smooth(means, 4, "symmetric")
    for t, y in zip(times, expected):
        assert got[t] is None or math.isnan(got[t]) if math.isnan(y) else got[t] == pytest.approx(y)


def test_segment_shares_days_and_labels(cells):
    assert rows(segments.continent_share(cells)) == {
        (1, "Europe", 3, 0.6), (1, "Asia", 1, 0.2), (1, "unknown", 1, 0.2), (2, "Europe", 3, 1.0), (4, "unknown", 1, 1.0),
    }
    assert {r for r in rows(segments.segment_daily_views(cells)) if r[0] != 1} == {
        (2, DAY(2024, 1, 1), 2), (2, DAY(2024, 1, 20), 1), (4, DAY(2024, 1, 8), 1),
    }
    labels = {(r.request_no, r.dimension): (r.labels, r.n_labels) for r in segments.segment_label_union(cells).collect()}
    assert labels == {
        (10, "page_name"): (["about", "home"], 2),
        (10, "continent"): (["Asia", "Europe", "unknown"], 3),
        (12, "page_name"): ([], 0),  # the only page is one that reports leave out
        (12, "continent"): (["unknown"], 1),
    }


def test_traffic_trend(cells):
    got = sorted((r.date, r.relative_counts) for r in segments.traffic_trend(cells).where("filter_id = 1").collect())
    start = D(2024, 1, 1, 10)
    counts = np.zeros(len(got))
    for _, time, *_ in VIEWS:
        counts[int((time - start).total_seconds() // 3600)] += 1
    means = [counts[max(0, h - 167) : h].mean() if h else 0.0 for h in range(len(counts))]
    assert [d for d, _ in got] == [start + dt.timedelta(hours=h) for h in range(19 * 24 + 3)]
    assert np.allclose([y for _, y in got], smooth(means, 20, "wrap") / 5)


def test_compare_segments_holds_all_reports(views, specs):
    found = segments.compare_segments_long(segments.compare_segments(views, specs)).collect()
    of = lambda report, segment: {(r.label, r.counts, r.value) for r in found if (r.report, r.filter_id) == (report, segment)}
    hits = {r.filter_id: r.counts for r in found if r.report == "hit_counts"}
    assert hits == {1: 5, 2: 3, 3: 0, 4: 1}
    assert {r.report for r in found if r.filter_id == 3} == {"hit_counts"}
    assert of("page_popularity", 1) == {("home", 3, 0.75), ("about", 1, 0.25)}
    assert of("continent_share", 2) == {("Europe", 3, 1.0)}
    assert of("top_countries", 2) == {("Sweden", None, 1.0), ("Japan", None, 0.0), ("unknown", None, 0.0)}
    assert {(n, share) for _, n, share in of("weekday_share", 4)} == {(1, 1.0), (0, 0.0)}
    assert len(of("time_of_day_profile", 1)) == 144 and len(of("traffic_trend", 4)) == 1


def log_line(time, request_id="a"):
    return json.dumps({"request_id": request_id, "time_iso8601": f"{time:%Y-%m-%dT%H:%M:%SZ}"})


def test_late_lines_by_file(spark):
    hour = lambda h: log_line(D(2024, 1, 1, h))
    lines = [("b.log", 1, hour(10)), ("b.log", 2, hour(12)), ("a.log", 1, hour(11)), ("a.log", 2, hour(13)), ("a.log", 3, "-"), ("c.log", 1, hour(14))]
    files = [("b.log", D(2024, 1, 2)), ("a.log", D(2024, 1, 3)), ("c.log", D(2024, 1, 4)), ("d.log", D(2024, 1, 5)), ("notes.txt", D(2024, 1, 1))]
    classified = classify_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    listing = spark.createDataFrame(files, "file_name string, modified_at timestamp")
    assert rows(quality.late_lines_by_file(classified, listing)) == {
        ("b.log", 2, 0, None), ("a.log", 2, 1, 3600), ("c.log", 1, 0, None), ("d.log", 0, 0, None),
    }


def test_repeated_ids_count_distinct_lines(spark):
    early, late = log_line(D(2024, 1, 1)), log_line(D(2024, 1, 2))
    lines = [("b.log", 1, early), ("a.log", 7, late), ("b.log", 2, early), ("b.log", 3, log_line(D(2024, 1, 1), "once"))]
    classified = classify_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert rows(quality.duplicate_request_ids(classified)) == {("a", 3, 2, "a.log", 7)}


def test_validate_geo_networks(spark):
    cases = {
        ("10.0.0.0/8", "UTC"): None, ("0.0.0.0/0", None): None, ("2001:db8::/32", "EST"): None, ("10.0.0.1/32", "Asia/Tokyo"): None,
        ("10.0.0.1/8", "UTC"): "bad_network", ("10.0.0.0/33", "UTC"): "bad_network", ("10.0.0.0", "UTC"): "bad_network",
        ("2001:db8::1/32", "UTC"): "bad_network", ("10.0.0/8", "Nowhere"): "bad_network", ("11.0.0.0/8", "utc+1"): "bad_timezone",
    }
    geo = spark.createDataFrame([(n, "x", "x", "x", z) for n, z in cases], "network string, country string, country_iso string, continent string, timezone string")
    assert rows(quality.validate_geo_networks(geo)) == {(n, reason is None, reason) for (n, _), reason in cases.items()}


def test_periods_are_written_as_folders_of_unchanged_lines(spark, scratch):
    start = D(2024, 1, 1, 12)
    texts = [log_line(start + dt.timedelta(days=d, seconds=s), str(s)) for d, s in [(0, 0), (7, 0), (7, 1)]]
    lines = spark.createDataFrame([("a.log", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    numbered = split_log_periods(classify_lines(lines), f"{scratch}/periods")
    assert {(r.line_no, r.period) for r in numbered.collect()} == {(0, 0), (1, 0), (2, 1)}
    written = {p: {r.value for r in spark.read.text(f"{scratch}/periods/period={p}").collect()} for p in (0, 1)}
    assert written == {0: set(texts[:2]), 1: {texts[2]}}
