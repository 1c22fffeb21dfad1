import datetime as dt
import ipaddress
import random

from trafficlens.operators.geo import lookup_addresses
from trafficlens.operators.periods import assign_periods, find_openers


def brute_periods(times):
    out, opener, period = {}, None, -1
    for t in sorted(times):
        if opener is None or t - opener > dt.timedelta(days=7):
            opener, period = t, period + 1
        out[t] = (period, opener)
    return out


def test_periods_example_and_random(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = [t, t + dt.timedelta(days=7), t + dt.timedelta(days=7, seconds=1)]
    df = spark.createDataFrame([(x,) for x in rows], "time timestamp_ntz")
    got = sorted((r.time, r.period) for r in assign_periods(df, find_openers(df)).collect())
    assert [p for _, p in got] == [0, 0, 1]
    rng = random.Random(3)
    times = sorted({t + dt.timedelta(seconds=rng.randrange(0, 90 * 86400)) for _ in range(400)})
    times += [times[-1] + dt.timedelta(days=40)]
    df = spark.createDataFrame([(x,) for x in times], "time timestamp_ntz")
    got = {r.time: (r.period, r.period_start) for r in assign_periods(df, find_openers(df)).collect()}
    assert got == brute_periods(times)


def test_longest_prefix_matches_ipaddress(spark):
    rng = random.Random(11)
    nets = {"10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "2001:db8::/32", "2001:db8:1::/48", "192.168.0.0/16"}
    for _ in range(40):
        nets.add(str(ipaddress.ip_network(f"{rng.randrange(1, 224)}.{rng.randrange(256)}.0.0/{rng.randrange(8, 25)}", strict=False)))
    geo_rows = [(n, f"country {n}", "XX", "Europe", "UTC") for n in nets]
    geo = spark.createDataFrame(geo_rows, "network string, country string, country_iso string, continent string, timezone string")
    addrs = ["10.1.2.3", "10.1.3.3", "10.200.0.1", "2001:db8:1::5", "2001:db8:2::5", "::ffff:10.1.2.9", "-", "", "192.0.2.1"]
    addrs += [f"{rng.randrange(1, 224)}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}" for _ in range(200)]
    df = spark.createDataFrame([(a,) for a in addrs], "addr string")
    got = {r.addr: r.network for r in lookup_addresses(df, geo).collect()}
    parsed = [ipaddress.ip_network(n) for n in nets]
    for a in set(addrs):
        try:
            ip = ipaddress.ip_address(a)
        except ValueError:
            assert got[a] is None
            continue
        if ip.version == 6 and ip.ipv4_mapped:
            ip = ip.ipv4_mapped
        best = max((n for n in parsed if n.version == ip.version and ip in n), key=lambda n: n.prefixlen, default=None)
        assert got[a] == (str(best) if best else None), a
