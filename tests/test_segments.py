import datetime as dt
import re
import time

from pyspark.sql import functions as F

from trafficlens.operators.segments import segment_specs, validate_filters
from trafficlens.plans import segments as reports

FILTER_SCHEMA = (
    "filter_id bigint, request_no bigint, idx int, date_from string, date_to string, "
    "countries array<string>, continents array<string>, page_names array<string>, saved_at timestamp"
)
VIEW_SCHEMA = (
    "request_id string, addr string, time timestamp_ntz, country string, continent string, page_name string, "
    "local_time timestamp_ntz"
)

D = dt.datetime
VIEWS = [
    ("v1", "1.1.1.1", D(2024, 1, 1, 10), "Niger", "Africa", "home", D(2024, 1, 1, 11)),
    ("v2", "1.1.1.2", D(2024, 1, 2, 0, 0, 0), "Nigeria", "Africa", "post-1", D(2024, 1, 2, 1)),
    ("v3", "1.1.1.3", D(2024, 1, 2, 0, 0, 1), "Sweden", "Europe", "home", D(2024, 1, 2, 1)),
    ("v4", None, D(2024, 1, 3, 5), "unknown", "unknown", "test", D(2024, 1, 3, 5)),
    ("v5", "1.1.1.5", D(2024, 1, 5, 23, 30), "United States", "North America", "about", D(2024, 1, 5, 18, 30)),
]
FILTERS = [
    (1, 1, 0, "", "", ["Niger"], None, None),  # regex: Niger and Nigeria
    (2, 1, 1, "2024-01-01", "2024-1-2", None, [], None),  # end day only at midnight
    (3, 1, 2, "", "", ["Atlantis"], None, None),  # empty segment
    (4, 2, 0, "", "", None, ["Oceania|Europe"], ["home"]),
    (5, 2, 1, "", "", [""], None, None),  # empty pattern matches everything
    (6, 3, 0, "2024/01/01", "", None, None, None),  # bad date: whole request invalid
    (7, 3, 1, "", "", None, None, None),
    (8, 4, 0, "", "", ["(draft"], None, None),  # bad pattern
    (9, 5, 0, "", "", None, None, None),  # repeated idx
    (10, 5, 0, "", "", None, None, None),
    (11, 6, 0, "2024-01-05", "2024-01-01", None, None, None),  # end before start: valid, empty
]


def filters(spark):
    rows = [(*r, D(2024, 6, 1)) for r in FILTERS]
    return spark.createDataFrame(rows, FILTER_SCHEMA)


def views(spark):
    return spark.createDataFrame(VIEWS, VIEW_SCHEMA)


def brute_force():
    """Evaluate every filter row against every view with Python's own rules."""
    bad = {6, 7, 8, 9, 10}
    out = set()
    for fid, _req, _idx, dfrom, dto, countries, continents, pages in FILTERS:
        if fid in bad:
            continue
        start = dt.datetime.strptime(dfrom, "%Y-%m-%d") if dfrom else None
        end = dt.datetime.strptime(dto, "%Y-%m-%d") if dto else None
        for rid, _addr, t, country, continent, page, _lt in VIEWS:
            ok = (start is None or t >= start) and (end is None or t <= end)
            for values, field in ((countries, country), (continents, continent), (pages, page)):
                if values:
                    ok = ok and re.search("|".join(values), field) is not None
            if ok:
                out.add((fid, rid))
    return out


def test_validation_flags_rows_and_requests(spark):
    got = {r.filter_id: (r.row_ok, r.request_ok, r.reason) for r in validate_filters(filters(spark)).collect()}
    assert got[6] == (False, False, "bad_date_from")
    assert got[7] == (True, False, None)
    assert got[8] == (False, False, "bad_pattern")
    assert got[9] == (True, False, None) and got[10] == (True, False, None)
    assert got[1] == (True, True, None) and got[11] == (True, True, None)


def test_members_equal_brute_force(spark):
    specs = segment_specs(filters(spark))
    got = {(r.filter_id, r.request_id) for r in reports.segment_members(views(spark), specs).collect()}
    assert got == brute_force()


def test_many_pages_and_segments_that_only_have_dates(spark):
    start = D(2024, 1, 1)
    times = [start + dt.timedelta(hours=7 * i) for i in range(400)]
    rows = [(f"r{i}", "1.1.1.1", t, "Sweden", "Europe", f"page-{i}", t) for i, t in enumerate(times)]
    bounds = [(start + dt.timedelta(days=d), start + dt.timedelta(days=2 * d)) for d in range(1, 41)]
    saved = [(d, d, 0, f"{a:%Y-%m-%d}", f"{b:%Y-%m-%d}", None, None, None, a) for d, (a, b) in enumerate(bounds)]
    saved.append((99, 99, 0, "2024-01-10", "", ["Swe"], ["Europe", "Asia"], ["page-1.*7$"], start))
    specs = segment_specs(spark.createDataFrame(saved, FILTER_SCHEMA))
    got = {(r.filter_id, r.request_id) for r in reports.segment_members(spark.createDataFrame(rows, VIEW_SCHEMA), specs).collect()}
    expected = {(d, f"r{i}") for d, (a, b) in enumerate(bounds) for i, t in enumerate(times) if a <= t <= b}
    expected |= {(99, f"r{i}") for i, t in enumerate(times) if t >= D(2024, 1, 10) and re.search("page-1.*7$", f"page-{i}")}
    assert got == expected


def test_whole_values_and_whole_end_day(spark):
    saved = [
        (1, 1, 0, "", "", ["Niger", "(draft"], None, None, None),
        (2, 1, 1, "", "2024-01-02", None, None, None, None),
        (3, 1, 2, "", "", [r"a\Eb"], None, None, None),
    ]
    odd = ("v6", None, D(2024, 1, 9), r"a\Eb", "unknown", "home", D(2024, 1, 9))
    rows = spark.createDataFrame([*VIEWS, odd], VIEW_SCHEMA)
    specs = segment_specs(spark.createDataFrame(saved, FILTER_SCHEMA), whole_values=True, whole_end_day=True)
    got = {(r.filter_id, r.request_id) for r in reports.segment_members(rows, specs).collect()}
    assert got == {(1, "v1"), (2, "v1"), (2, "v2"), (2, "v3"), (3, "v6")}


def test_cells_and_rows_give_the_same_hit_counts(spark):
    specs = segment_specs(filters(spark))
    v = views(spark).withColumn("day", F.to_date("time").cast("timestamp_ntz")).withColumn(
        "hour", F.date_trunc("hour", "time").cast("timestamp_ntz")
    )
    hits = {r.filter_id: r.hits for r in reports.segment_hit_counts(reports.matched_cells(v, specs), specs).collect()}
    expected = {}
    for fid, _ in brute_force():
        expected[fid] = expected.get(fid, 0) + 1
    assert set(hits) == {1, 2, 3, 4, 5, 11}
    assert all(hits[f] == expected.get(f, 0) for f in hits)
    assert hits[3] == 0 and hits[11] == 0


def test_reports_share_sums_and_shapes(spark):
    specs = segment_specs(filters(spark))
    v = views(spark).withColumn("day", F.to_date("time").cast("timestamp_ntz")).withColumn(
        "hour", F.date_trunc("hour", "time").cast("timestamp_ntz")
    )
    cells = reports.matched_cells(v, specs)
    weekday = reports.weekday_share(cells).collect()
    assert {r.filter_id for r in weekday} == {1, 2, 4, 5}
    assert all(sum(r.counts for r in weekday if r.filter_id == f) > 0 for f in (1, 2, 4, 5))
    assert len([r for r in weekday if r.filter_id == 1]) == 7
    popularity = reports.page_popularity(cells).collect()
    assert "test" not in {r.page_name for r in popularity}
    profile = reports.time_of_day_profile(cells).collect()
    for f in (1, 2, 4, 5):
        rows = [r for r in profile if r.filter_id == f]
        assert len(rows) == 144
        assert abs(sum(r.relative_frequency for r in rows) - 1.0) < 1e-9


def test_long_date_ranges_are_counted_from_few_sums(spark):
    start = D(2024, 1, 1)
    times = [start + dt.timedelta(hours=8 * i) for i in range(600)]  # every third one at midnight
    countries = ["Niger", "Nigeria", "Sweden"]
    rows = [(f"r{i}", None, t, countries[i % 7 % 3], "x", "home", t) for i, t in enumerate(times)]
    day = lambda n: start + dt.timedelta(days=n)
    bounds = [(None, None), (None, 70), (9, None), (3, 3), (-5, 64), (8, 16), (1, 199), (70, 400), (50, 20), (-9, -2), (300, 400)]
    saved = [
        (i, i // 4, i % 4, "" if a is None else f"{day(a):%Y-%m-%d}", "" if b is None else f"{day(b):%Y-%m-%d}", names, None, None, start)
        for i, ((a, b), names) in enumerate((bound, names) for bound in bounds for names in (None, ["Niger"]))
    ]
    inside = {
        i: {r[0] for r in rows if (not f or r[2] >= D.fromisoformat(f)) and (not t or r[2] <= D.fromisoformat(t)) and (not c or c[0] in r[3])}
        for i, _, _, f, t, c, *_ in saved
    }
    specs = segment_specs(spark.createDataFrame(saved, FILTER_SCHEMA))
    cells = reports.matched_cells(spark.createDataFrame(rows, VIEW_SCHEMA), specs)
    assert {r.filter_id: r.hits for r in reports.segment_hit_counts(cells, specs).collect()} == {i: len(v) for i, v in inside.items()}
    both = {(r.filter_a, r.filter_b): r.both for r in reports.segment_overlap_counts(cells, specs).collect()}
    assert both == {(a, b): len(inside[a] & inside[b]) for a in inside for b in inside if a < b and a // 4 == b // 4}
    assert cells.range_blocks().groupBy("filter_id", "_country").count().agg(F.max("count")).first()[0] < 30


def test_a_single_very_early_view_does_not_slow_counting_down(spark):
    early = ("v0", "1.1.1.1", D(1900, 1, 1, 10), "Niger", "Africa", "home", D(1900, 1, 1, 11))
    page_views = spark.createDataFrame([early, *VIEWS], VIEW_SCHEMA)
    dates = [("", ""), ("2024-01-02", ""), ("", "2024-01-03"), ("2023-12-31", "2024-01-05")]
    rows = [(i, i, 0, *dates[i % 4], None, None, None, D(2024, 6, 1)) for i in range(2000)]
    specs = segment_specs(spark.createDataFrame(rows, FILTER_SCHEMA))
    started = time.monotonic()
    hits = {r.filter_id: r.hits for r in reports.segment_hit_counts(reports.matched_cells(page_views, specs), specs).collect()}
    assert hits == {i: (6, 4, 4, 4)[i % 4] for i in range(2000)}
    assert time.monotonic() - started < 40


def test_values_that_the_same_patterns_select_share_their_sums(spark):
    time = D(2024, 1, 1, 10)
    rows = [(f"r{i}", None, time, ["Niger", "Nigeria", None][i % 3], "Africa", f"tips-{i}" if i < 60 else None, time) for i in range(63)]
    lists = [(None, ["tips"]), (["Niger"], [""]), (["Nigeria"], ["tips-1", "tips-2"]), (None, None)]
    saved = [(i, 1, i, "", "", countries, None, pages, time) for i, (countries, pages) in enumerate(lists)]
    specs = segment_specs(spark.createDataFrame(saved, FILTER_SCHEMA))
    cells = reports.matched_cells(spark.createDataFrame(rows, VIEW_SCHEMA), specs)
    hits = {
        i: sum(all(not c or v and any(x in v for x in c) for v, c in ((r[3], countries), (r[5], pages))) for r in rows)
        for i, (countries, pages) in enumerate(lists)
    }
    assert {r.filter_id: r.hits for r in reports.segment_hit_counts(cells, specs).collect()} == hits
    # 60 pages, but only two kinds of them for these patterns.
    assert cells.selections.groupBy("filter_id").count().agg(F.max("count")).first()[0] <= 4


def test_overlaps_count_shared_views(spark):
    specs = segment_specs(filters(spark))
    v = views(spark).withColumn("day", F.to_date("time").cast("timestamp_ntz")).withColumn(
        "hour", F.date_trunc("hour", "time").cast("timestamp_ntz")
    )
    got = {(r.filter_a, r.filter_b): (r.both, r.only_a, r.only_b) for r in reports.segment_overlap_counts(reports.matched_cells(v, specs), specs).collect()}
    members = brute_force()
    for (a, b), (both, only_a, only_b) in got.items():
        sa = {rid for f, rid in members if f == a}
        sb = {rid for f, rid in members if f == b}
        assert (both, only_a, only_b) == (len(sa & sb), len(sa - sb), len(sb - sa))
    assert (1, 2) in got and (4, 5) in got and (1, 4) not in got


def test_top_countries_ties_break_by_name(spark):
    rows = [(f"r{i}", "1.1.1.1", D(2024, 1, 1, 10), f"C{i:02d}", "Europe", "home", D(2024, 1, 1, 10)) for i in range(11)]
    v = spark.createDataFrame(rows, VIEW_SCHEMA).withColumn("day", F.to_date("time").cast("timestamp_ntz")).withColumn(
        "hour", F.date_trunc("hour", "time").cast("timestamp_ntz")
    )
    specs = segment_specs(spark.createDataFrame([(1, 1, 0, "", "", None, None, None, D(2024, 6, 1))], FILTER_SCHEMA))
    got = sorted(r.country for r in reports.top_countries(reports.matched_cells(v, specs)).collect())
    assert got == [f"C{i:02d}" for i in range(10)]
