"""Visits and the reports on them, over page views made up for the test."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from trafficlens.plans import visits

SCHEMA = "request_id string, addr string, time timestamp_ntz, page_name string"
D = dt.datetime
VIEWS = [
    ("r1", "a", D(2024, 1, 1, 10, 0), "home"),
    ("r2", "a", D(2024, 1, 1, 10, 30), "about"),
    ("r3", "a", D(2024, 1, 1, 11, 0, 0, 1), "home"),
    # One visit over two midnights, with a whole day in it.
    *[(f"n{i:03}", "b", D(2024, 1, 1, 23, 50) + dt.timedelta(minutes=30 * i), f"p{i % 3}") for i in range(60)],
    ("s2", "c", D(2024, 1, 2), "late"),
    ("s1", "c", D(2024, 1, 2), "early"),
    ("t1", None, D(2024, 1, 2), "home"),
    ("t2", "", D(2024, 1, 2), "home"),
    ("t3", "-", D(2024, 1, 2), "home"),
]


def _many_views():
    """One visitor with most of the views, over many days."""
    rng = random.Random(1)
    start = D(2024, 1, 1)
    rows = []
    for i in range(3000):
        addr = "busy" if i % 10 < 7 else f"v{rng.randrange(20)}"
        rows.append((f"r{i:05}", addr, start + dt.timedelta(minutes=rng.randrange(60 * 24 * 40)), f"p{rng.randrange(12)}"))
    return rows


def _plain_sessions(rows):
    of_visitor = defaultdict(list)
    for request_id, addr, time, page in rows:
        of_visitor[addr].append((time, request_id, page))
    found = []
    for views in of_visitor.values():
        views.sort()
        for i, view in enumerate(views):
            if i == 0 or view[0] - views[i - 1][0] > dt.timedelta(minutes=30):
                found.append([])
            found[-1].append(view)
    return found


def test_crawlers(spark, scratch):
    """Log lines made up for the test."""
    agents = ["Mozilla/5.0", "NiceBot/2.1", None, "", "a SPIDER", "Mozilla/5.0"]
    uris = ["/a/", "/a/", "/b/", "/test/", "/a/", "/b/"]
    lines = []
    for i, (agent, uri) in enumerate(zip(agents, uris, strict=True)):
        record = {"request_id": f"r{i}", "time_iso8601": f"2024-01-01T10:0{i}:00Z", "request_uri": uri, "status": 200,
                  "http_x_forwarded_for": "10.0.0.1", "http_user_agent": agent}
        lines.append(("web.log", i + 1, json.dumps(record)))
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(os.path.join(scratch, "log_lines.parquet"))
    found = {tuple(r) for r in visits.crawler_views_by_page_job(spark, scratch).collect()}
    assert found == {("a", 3, 2, 0.25), ("b", 2, 0, 0.5), ("test", 1, 0, 0.25)}
    related = {tuple(r) for r in visits.related_pages_job(spark, scratch).collect()}
    assert related == {("a", 1, "b", 1, 1.0), ("b", 1, "a", 1, 1.0)}
    assert visits.visitor_sessions_job(spark, scratch).count() == 1
    assert visits.page_transitions_job(spark, scratch).count() == 4
