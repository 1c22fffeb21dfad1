"""IP geography: longest-prefix match of client addresses against network blocks.

The lookup is an equi-join.  Each distinct address is paired with every
prefix length that occurs in the network table of its family (at most 33
for IPv4 and 129 for IPv6, so that small table is broadcast), its prefix key
of that length is computed, and the keys are joined with the blocks' own
keys.  The longest matching block wins.  Only distinct addresses take part,
so a hot client address costs one row, and the result is joined back to the
requests afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.ip import host_bits_clear, prefix_key, with_ip_columns
from trafficlens.functions.validate import is_known_zone

GEO_FIELDS = ["country", "country_iso", "continent", "timezone"]
DEFAULTS = {"country": "unknown", "country_iso": "unknown", "continent": "unknown", "timezone": "UTC"}


def parse_networks(geo: DataFrame) -> DataFrame:
    """Parse CIDR text into ``family, plen, khi, klo`` plus validity flags.

    Adds ``network_ok`` (well-formed address, prefix length in range, no bits
    set beyond the prefix) and ``zone_ok`` (null or a known zone name).
    IPv4-mapped IPv6 blocks of length 96 or more are treated as IPv4 blocks.
    """
    text = F.col("network")
    len_text = F.substring_index(text, "/", -1)
    df = geo.select(
        "network",
        *GEO_FIELDS,
        F.substring_index(text, "/", 1).alias("_addr"),
        (F.size(F.split(text, "/", -1)) == 2).alias("_one_slash"),
        F.when(len_text.rlike(r"^\d{1,3}$"), len_text.cast("int")).alias("_plen_raw"),
    )
    df = with_ip_columns(df, "_addr", "_n_")
    written_v6 = F.col("_addr").contains(":")
    mapped = written_v6 & (F.col("_n_family") == 4)
    df = df.withColumn("plen", F.when(F.col("_one_slash"), F.when(mapped, F.col("_plen_raw") - 96).otherwise(F.col("_plen_raw"))))
    max_len = F.when(written_v6, F.lit(128)).otherwise(F.lit(32))
    parsed = (
        F.col("_one_slash")
        & F.col("_n_family").isNotNull()
        & F.col("_plen_raw").isNotNull()
        & (F.col("_plen_raw") <= max_len)
        & (F.col("plen") >= 0)
    )
    df = df.withColumn("_parsed", F.coalesce(parsed, F.lit(False))).withColumnRenamed("_n_family", "family")
    fam, hi, lo, plen = F.col("family"), F.col("_n_hi"), F.col("_n_lo"), F.col("plen")
    khi, klo = prefix_key(fam, hi, lo, plen)
    return (
        df.withColumn("network_ok", F.col("_parsed") & F.coalesce(host_bits_clear(fam, hi, lo, plen), F.lit(False)))
        .withColumn("khi", F.when(F.col("_parsed"), khi))
        .withColumn("klo", F.when(F.col("_parsed"), klo))
        .withColumn("zone_ok", F.col("timezone").isNull() | is_known_zone(F.col("timezone")))
        .drop("_addr", "_one_slash", "_plen_raw", "_n_hi", "_n_lo")
    )


def network_index(geo: DataFrame) -> DataFrame:
    """Usable blocks keyed by ``(family, plen, khi, klo)``, one row per key."""
    nets = parse_networks(geo).where(F.col("_parsed"))
    # Two texts may name the same block (host bits written); keep the smallest text.
    return nets.groupBy("family", "plen", "khi", "klo").agg(
        F.min(F.struct("network", *GEO_FIELDS, "zone_ok")).alias("n")
    ).select("family", "plen", "khi", "klo", "n.*")


def lookup_addresses(addresses: DataFrame, geo: DataFrame, addr_col: str = "addr") -> DataFrame:
    """For each distinct non-null address: the longest containing block and its fields.

    Returns ``addr, network, country, country_iso, continent, timezone,
    zone_ok``; fields are the block's own values or the defaults (``unknown``
    and ``UTC``); ``network`` is null when nothing matches.
    """
    addrs = addresses.select(F.col(addr_col).alias("addr")).where(F.col("addr").isNotNull()).distinct()
    index = network_index(geo)
    lengths = index.select("family", "plen").distinct()
    parsed = with_ip_columns(addrs, "addr", "_a_").where(F.col("_a_family").isNotNull())
    candidates = parsed.join(F.broadcast(lengths), parsed["_a_family"] == lengths["family"])
    khi, klo = prefix_key(F.col("family"), F.col("_a_hi"), F.col("_a_lo"), F.col("plen"))
    candidates = candidates.select("addr", "family", "plen", khi.alias("khi"), klo.alias("klo"))
    matched = candidates.join(index, ["family", "plen", "khi", "klo"])
    best = matched.groupBy("addr").agg(
        F.max_by(F.struct("network", *GEO_FIELDS, "zone_ok"), F.col("plen")).alias("b")
    ).select("addr", "b.*")
    out = addrs.join(best, "addr", "left")
    return out.select(
        "addr",
        "network",
        *[F.coalesce(F.col(c), F.lit(DEFAULTS[c])).alias(c) for c in GEO_FIELDS],
        F.coalesce("zone_ok", F.lit(True)).alias("zone_ok"),
    )


def enrich_with_geo(df: DataFrame, geo: DataFrame, addr_col: str = "addr") -> DataFrame:
    """Left-join geography onto rows by address; unmatched rows get the defaults.

    The address table is as large as the number of distinct clients, so the
    join is left to adaptive execution: broadcast when it turns out small,
    otherwise a sort-merge join whose skewed partitions (one busy crawler) are
    split.
    """
    found = lookup_addresses(df, geo, addr_col).drop("network").withColumnRenamed("addr", addr_col)
    joined = df.join(found, addr_col, "left")
    return joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(c), F.lit(DEFAULTS[c])).alias(c) for c in GEO_FIELDS],
        F.coalesce(F.col("zone_ok"), F.lit(True)).alias("zone_ok"),
    )
