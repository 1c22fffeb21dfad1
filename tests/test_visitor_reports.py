"""Broken links, sources, spellings, request limits, anonymous copies and segment options, on rows made up for the test."""

import datetime as dt
import random

from tests.test_ingest import geo, line, lines_df
from trafficlens.functions.ip import network_address
from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.parse import classify_lines, valid_request_lines
from trafficlens.operators.rate_limit import rate_limit_effects
from trafficlens.plans import segments
from trafficlens.plans.pages import merge_page_spellings
from trafficlens.plans.requests import anonymize_addresses, broken_links
from trafficlens.plans.segments import filter_option_effects
from trafficlens.plans.visits import traffic_sources

D = dt.datetime
VIEWS = "addr string, time timestamp_ntz, request_id string, is_page boolean"
FILTERS = (
    "filter_id bigint, request_no bigint, idx int, date_from string, date_to string, countries array<string>, "
    "continents array<string>, page_names array<string>, saved_at timestamp")


def test_broken_links(spark):
    def missing(rid, hour, uri, xff, referer, status="404"):
        return line(rid, f"2024-01-01T{hour:02}:00:00Z", uri=uri, xff=xff, http_referer=referer, status=status)

    lines = lines_df(spark, {"a.log": [
        missing("a", 3, "/x", "1.1.1.1", "b"), missing("b", 1, "/x", "1.1.1.1, 2.2.2.2", "a"), missing("c", 2, "/x", "-", "-"),
        missing("d", 4, "/x", "3.3.3.3", ""), missing("e", 5, "/x", "1.1.1.1", "a", status="200"), missing("f", 6, "/X", "1.1.1.1", None)]})
    found = {tuple(r) for r in broken_links(first_requests(valid_request_lines(classify_lines(lines)))).collect()}
    assert found == {("/x", 4, 2, D(2024, 1, 1, 1), D(2024, 1, 1, 4), "a"), ("/X", 1, 1, D(2024, 1, 1, 6), D(2024, 1, 1, 6), None)}


def test_traffic_sources(spark):
    referers = {
        None: "direct", "": "direct", "-": "direct", "https://user@News.example.org:8080/a?b": "news.example.org", "no scheme": "unknown",
        "https:///path": "unknown", "http://SITE.example#x": "internal", "https://a.example?u=b://c": "a.example", "https://[2001:db8::1]:80/": "[2001:db8::1]",
    }
    rows = [(referer, source, addr) for referer, source in referers.items() for addr in ("1", "1", "-", None)]
    found = {tuple(r) for r in traffic_sources(spark.createDataFrame(rows, "http_referer string, page_name string, addr string"), "Site.example").collect()}
    assert found == {(source, source, 4 * [*referers.values()].count(source), 1) for source in referers.values()}


def test_page_spellings(spark):
    views = {"Caf%C3%A9": 2, "caf\u00e9": 3, "cafe\u0301": 3, "a%2520b": 1, "a%20b": 1, "%ff": 1, "%FF": 2, "100%": 1, "a+b": 1}
    rows = [(name,) for name, n in views.items() for _ in range(n)]
    found = {r["page_name"]: tuple(r)[1:] for r in merge_page_spellings(spark.createDataFrame(rows, "page_name string")).collect()}
    cafe = {name: ("cafe\u0301", views[name], 8) for name in ("Caf%C3%A9", "caf\u00e9", "cafe\u0301")}
    alone = {name: (name, 1, 1) for name in ("a%2520b", "a%20b", "100%", "a+b")}
    assert found == cafe | alone | {"%ff": ("%FF", 1, 3), "%FF": ("%FF", 2, 3)}


def test_networks_of_addresses(spark):
    networks = {
        "71.88.3.9": "71.88.3.0", "::ffff:71.88.3.9": "71.88.3.0", "2001:DB8:1:2::5": "2001:db8:1::", "2001:db8::7": "2001:db8::", "::1": "::",
        "fe80:0:a0::": "fe80:0:a0::", "0:0:5::1": "0:0:5::", "10::": "10::", "255.255.255.255": "255.255.255.0", "-": None, "": None, None: None,
    }
    df = spark.createDataFrame([(text,) for text in networks], "text string")
    once = df.select("text", network_address(df.text).alias("once"))
    assert {r[0]: r[1:] for r in once.select("*", network_address(once.once)).collect()} == {k: (v, v) for k, v in networks.items()}
    access = spark.createDataFrame([("a", "71.88.3.9, 172.18.0.2", None)], "request_id string, http_x_forwarded_for string, remote_addr string")
    assert tuple(anonymize_addresses(access).first()) == ("a", "71.88.3.0", None)


def test_rate_limit_against_following_every_request(spark):
    pick = random.Random(3)
    rows = [("three", D(2024, 1, 1, 0, s // 60, s % 60), str(s), True) for s in (0, 10, 20, 60)]
    midnight = D(2024, 1, 1, 23, 50)
    for addr in ("a", "b", "c"):  # "a" hardly ever pauses, so that its requests stay together over midnight
        for i in range(400):
            seconds = pick.randrange({"a": 1200, "b": 20_000, "c": 90_000}[addr])
            rows.append((addr, midnight + dt.timedelta(seconds=seconds), f"{addr}{i:03}", pick.random() < 0.5))
    rows += [("-", midnight, "x", True), (None, midnight, "y", True)]
    expected = {}
    for addr, time, _, is_page in sorted(rows[:-2], key=lambda r: (r[0], r[1], r[2])):
        accepted, counts = expected.setdefault(addr, ([], [0, 0, 0]))
        counts[0] += 1
        if sum(time - t < dt.timedelta(minutes=1) for t in accepted) >= 2:
            counts[1] += 1
            counts[2] += is_page
        else:
            accepted.append(time)
    assert expected["three"][1] == [4, 1, 1]
    found = rate_limit_effects(spark.createDataFrame(rows, VIEWS), 2, dt.timedelta(minutes=1))
    assert {r[0]: [*r[1:]] for r in found.collect()} == {addr: counts for addr, (_, counts) in expected.items()}
    assert rate_limit_effects(spark.createDataFrame([], VIEWS), 2, dt.timedelta(minutes=1)).count() == 0


def test_filter_options(spark):
    times = {"Niger": D(2024, 1, 2), "Nigeria": D(2024, 1, 2, 23, 59, 59, 999999), "Japan": D(2024, 1, 3)}
    views = spark.createDataFrame(
        [(c, "Asia", "", t, t.replace(minute=0, second=0, microsecond=0), D(t.year, t.month, t.day), t) for c, t in times.items()],
        "country string, continent string, page_name string, time timestamp_ntz, hour timestamp_ntz, day timestamp_ntz, local_time timestamp_ntz")
    filters = spark.createDataFrame([
        (1, 1, 0, "", "2024-1-2", ["Niger"], None, None, None), (2, 1, 1, "", "", ["Niger"], None, None, None),
        (3, 1, 2, "", "2024-1-2", None, None, None, None), (4, 1, 3, "", "", ["Peru"], None, None, None),
        (5, 1, 4, "", "", None, None, [None], None), (6, 2, 0, "", "", ["("], None, None, None)], FILTERS)
    found = {r[0]: tuple(r[1:]) for r in filter_option_effects(views, filters).collect()}
    assert found == {1: (1, 1, 2, 1), 2: (2, 1, 2, 1), 3: (1, 1, 2, 2), 4: (0, 0, 0, 0), 5: (3, 0, 3, 0)}


def test_hits_when_saved(spark, monkeypatch):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    tables = {
        "log_files": spark.createDataFrame([("a.log", day(9)), ("b.log", day(4)), ("c.log", day(20))], "file_name string, modified_at timestamp"),
        "segment_filters": spark.createDataFrame(
            [(1, 1, 0, "", "", None, None, None, day(4)), (2, 1, 1, "", "", ["Inner"], None, None, day(9)),
             (3, 1, 2, "", "", None, None, None, day(1)), (4, 1, 3, "", "", ["Peru"], None, None, day(9))], FILTERS),
        "geo_networks": geo(spark),
        "classified_lines": classify_lines(lines_df(spark, {
            "a.log": [line("x", "2024-01-03T10:00:00Z"), line("y", "2024-01-02T10:00:00Z"), line("z", "2024-01-08T10:00:00Z")],
            "b.log": [line("x", "2024-01-03T11:00:00Z", xff="10.9.9.9")], "unlisted.log": [line("w", "2024-01-01T10:00:00Z")]})),
    }
    for name, table in tables.items():
        monkeypatch.setattr(segments.inputs, name, lambda *_, table=table: table)
    found = {r[0]: tuple(r[1:]) for r in segments.segment_hits_when_saved_job(spark, "").collect()}
    assert found == {1: (1, 1, 3), 2: (2, 0, 2), 3: (0, 0, 3), 4: (0, 0, 0)}
