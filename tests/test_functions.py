import datetime as dt
import ipaddress

from pyspark.sql import functions as F

from trafficlens.functions.text import extract_page_name, first_forwarded_addr, is_page_path
from trafficlens.functions.time import format_slot_label, iso_weekday, parse_log_time, time_of_day_slot, to_local_time
from trafficlens.functions.validate import is_known_zone, is_valid_date_text, is_valid_regex
from trafficlens.functions.ip import with_ip_columns
from trafficlens.operators.parse import classify_lines


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_log_time_forms(spark):
    values = [
        "2024-01-01T10:00:00+02:00",
        "2024-01-01T10:00:00+00:00",
        "2024-01-01T10:00:00Z",
        "2024-01-01T10:00:00",
        "20240105T101700Z",
        "2024-02-30T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "-",
        "yesterday",
        "",
        None,
        "2024-0101T10:17",
        "2024-01-01T1017",
        "20240101T10:17:00Z",
    ]
    got = one_col(spark, values, parse_log_time)
    assert got[:5] == [
        dt.datetime(2024, 1, 1, 8),
        dt.datetime(2024, 1, 1, 10),
        dt.datetime(2024, 1, 1, 10),
        dt.datetime(2024, 1, 1, 10),
        dt.datetime(2024, 1, 5, 10, 17),
    ]
    assert got[5:] == [None] * 9
    dropped = one_col(spark, ["2024-01-01T10:00:00+02:00"], lambda c: parse_log_time(c, "drop"))
    assert dropped == [dt.datetime(2024, 1, 1, 10)]


def test_page_names_follow_the_whole_uri(spark):
    uris = ["/", "/blog/post/", "/a//", "/home/", "/s?q=/", "/Blog/Python-Tips/", "/search/?q=a/"]
    assert one_col(spark, uris, extract_page_name) == ["home", "post", "home", "home", "s?q=", "Python-Tips", "?q=a"]
    assert one_col(spark, ["/blog", "/blog/?p=1", "/x/"], is_page_path) == [False, False, True]


def test_first_forwarded_addr(spark):
    got = one_col(spark, ["10.1.2.3, 172.18.0.2", " 10.1.2.3", "-", None], first_forwarded_addr)
    assert got == ["10.1.2.3", "10.1.2.3", "-", None]


def test_weekday_slot_and_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),), (dt.datetime(2024, 1, 7, 0, 5),)], "t timestamp_ntz")
    rows = df.select(iso_weekday(F.col("t")), time_of_day_slot(F.col("t")), format_slot_label(time_of_day_slot(F.col("t")))).collect()
    assert [tuple(r) for r in rows] == [(1, 1430, "23:50"), (7, 0, "00:00")]


def test_local_time_across_daylight_saving(spark):
    rows = [
        (dt.datetime(2024, 3, 10, 6, 59, 59), "America/New_York"),
        (dt.datetime(2024, 3, 10, 7, 0, 0), "America/New_York"),
        (dt.datetime(2024, 11, 3, 5, 30), "America/New_York"),
        (dt.datetime(2024, 11, 3, 6, 30), "America/New_York"),
        (dt.datetime(2024, 1, 1, 23, 0), "Asia/Kathmandu"),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string")
    got = [r[0] for r in df.select(to_local_time(F.col("t"), F.col("z"))).collect()]
    assert got == [
        dt.datetime(2024, 3, 10, 1, 59, 59),
        dt.datetime(2024, 3, 10, 3, 0, 0),
        dt.datetime(2024, 11, 3, 1, 30),
        dt.datetime(2024, 11, 3, 1, 30),
        dt.datetime(2024, 1, 2, 4, 45),
    ]


def test_ip_parsing_matches_ipaddress(spark):
    texts = ["10.1.2.3", "255.255.255.255", "0.0.0.0", "2001:db8::1", "::", "::1", "::ffff:10.1.2.3",
             "fe80::1:2:3:4:5:6", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "1.2.3", "01.2.3.4", "-", "", "10.1.2.3 ", "gggg::1"]
    df = with_ip_columns(spark.createDataFrame([(t,) for t in texts], "a string"), "a")
    got = {r.a: (r.ip_family, r.ip_hi, r.ip_lo) for r in df.collect()}
    for t in texts:
        try:
            addr = ipaddress.ip_address(t)
        except ValueError:
            assert got[t][0] is None, t
            continue
        if addr.version == 6 and addr.ipv4_mapped:
            addr = addr.ipv4_mapped
        value = int(addr)
        fam, hi, lo = got[t]
        assert fam == addr.version
        unsigned = ((hi % (1 << 64)) << 64) | (lo % (1 << 64)) if fam == 6 else lo
        assert unsigned == value, t


def test_filter_value_checks(spark):
    dates = ["", "2024-03-01", "2024-5-1", "2024/03/01", "2024-02-30", " 2024-05-01", "2024-13-01"]
    assert one_col(spark, dates, is_valid_date_text) == [True, True, True, False, False, False, False]
    patterns = ["Niger", "[Ss]weden", "Oceania|Asia", "(draft", ""]
    assert one_col(spark, patterns, is_valid_regex) == [True, True, True, False, True]
    zones = ["Asia/Kathmandu", "asia/kathmandu", "UTC", "+05:00", "Mars/Olympus", "Australia/Lord_Howe"]
    assert one_col(spark, zones, is_known_zone) == [True, False, True, False, False, True]


def test_parse_log_time_without_seconds_and_with_comma_fractions(spark):
    values = ["2024-01-05T10:17Z", "20240105T1017Z", "2024-01-05T10:17", "2024-01-05T10:17+02:00", "2024-01-05T10:17:00,5Z", "2024-01-05T10:17:00Z\n"]
    minute = dt.datetime(2024, 1, 5, 10, 17)
    expected = [minute, minute, minute, minute.replace(hour=8), minute.replace(microsecond=500_000), None]
    assert one_col(spark, values, parse_log_time) == expected
    expected[3] = minute
    assert one_col(spark, values, lambda c: parse_log_time(c, "drop")) == expected


def test_zone_names_are_those_of_the_zone_database(spark):
    zones = ["EST", "MST", "GMT+0", "ROC", "Asia/Kathmandu", "UTC", "Z", "UT", "SystemV/PST8", "+02:00", "est", None]
    assert one_col(spark, zones, is_known_zone) == [True] * 6 + [False] * 6
    frame = spark.createDataFrame([(dt.datetime(2024, 7, 1, 12), z) for z in ("EST", "MST", "GMT+0", "ROC")], "t timestamp_ntz, z string")
    local = [r[0].hour for r in frame.select(to_local_time(F.col("t"), F.col("z"), is_known_zone(F.col("z")))).collect()]
    assert local == [7, 5, 12, 20]


def test_dates_have_nothing_after_them(spark):
    assert one_col(spark, ["2024-05-01", "2024-05-01\n", ""], is_valid_date_text) == [True, False, True]


def test_lines_are_one_json_object_and_nothing_else(spark):
    good = '{"request_id":"a","time_iso8601":"2024-01-05T10:17:00Z","status":"200"}'
    lines = [good, good + "\r", "\t" + good + "\t ", good + good, good + " junk }", good.replace('"', "'"), "[]", "5", "", good + ",", "{}"]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    reasons = [r["reason"] for r in classify_lines(frame).orderBy("line_no").collect()]
    assert reasons == [None] * 3 + ["not_json"] * 7 + ["bad_time"]
    plan = classify_lines(frame).filter("reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_odd_addresses_are_read_as_ipaddress_reads_them(spark):
    texts = """0.0.0.0 255.255.255.255 256.1.1.1 01.2.3.4 1.2.3 1.2.3.4.5 :: ::: ::1 1:: :1 1: 1::2::3 1:2:3:4:5:6:7:8
        1:2:3:4:5:6:7:: ::2:3:4:5:6:7:8 1:2:3:4::5:6:7:8 1:2:3:4:5:6:7:8:9 ::FFFF:102:304 ::1.2.3.4 1:2:3:4:5:6:1.2.3.4
        1:2:3:4:5:6:7:1.2.3.4 1.2.3.4:: fe80::1%eth0 fe80::1% fe80::1/64 12345:: g:: ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff""".split()
    frame = spark.createDataFrame([(t,) for t in [*texts, "", " 1.2.3.4", "1.2.3.4\n"]], "text string")
    for row in with_ip_columns(frame, "text").collect():
        try:
            address = ipaddress.ip_address(row.text)
        except ValueError:
            assert row.ip_family is None, row
            continue
        address = getattr(address, "ipv4_mapped", None) or address
        assert (row.ip_family, (row.ip_hi % 2**64 << 64) + row.ip_lo % 2**64) == (address.version, int(address)), row


def test_lines_with_more_than_one_object_are_bad(spark):
    """Lines made up for the test."""
    good = '{"request_id":"r","time_iso8601":"2024-01-01T10:00:00Z"}'
    lines = [good, f" {good} ", f'{good},"x":1', f"{good},{good}", f"{good}]", f'{good},"complete":true}}', f"{good}}}", f"[{good}]",
             f"{good}],[{good}", '"text"', "1", "null", "", None, "{}", good[:-1], f"{good} x"]
    reasons = [r.reason for r in classify_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()]
    assert reasons == [None, None, *["not_json"] * 12, "bad_time", "not_json", "not_json"]
