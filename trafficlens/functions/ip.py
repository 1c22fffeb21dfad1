"""IP address parsing and prefix keys for longest-prefix matching.

An address becomes ``family`` (4 or 6) and the address as two signed 64-bit
halves ``hi`` and ``lo`` (IPv4 uses ``lo`` only).  IPv4-mapped IPv6 addresses
(``::ffff:a.b.c.d``) are family 4.  Text that is not an address gives null.
A prefix key is the address shifted right so that only its first ``n`` bits
remain; two addresses share a block of length ``n`` exactly when their keys
of length ``n`` are equal, which turns prefix lookups into equi-joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED = rf"{OCTET}(\.{OCTET}){{3}}"
# Up to eight groups of hex digits, one run of zero groups shortened to "::".
GROUPS = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})"
COLONS = rf"^({GROUPS}{{7}}|({GROUPS}{{0,6}})?::({GROUPS}{{0,6}})?)\z"
MAPPED = "0" * 20 + "ffff"


def _shr(value: Column, bits: Column) -> Column:
    """Unsigned right shift by a per-row bit count."""
    return F.call_function("shiftrightunsigned", value, bits)


def _shl(value: Column, bits: Column) -> Column:
    """Left shift by a per-row bit count."""
    return F.call_function("shiftleft", value, bits)


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _dotted_value(text: Column) -> Column:
    return F.aggregate(F.split(text, r"\."), _long(0), lambda total, octet: total * 256 + octet.try_cast("bigint"))


def _hex_value(digits: Column) -> Column:
    """Up to 16 hex digits as a signed 64-bit number."""
    return F.conv(digits, 16, -10).try_cast("bigint")


def _hex_groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def _ipv6_digits(text: Column) -> Column:
    """The 32 lower-case hex digits of an IPv6 address; null for other text."""
    # A zone (fe80::1%eth0) is no part of the address; a dotted end stands for two groups.
    bare = F.regexp_replace(text, r"%[^%/]+\z", "")
    end = F.substring_index(bare, ":", -1)
    end_digits = F.lpad(F.hex(_dotted_value(end)), 8, "0")
    start = F.substring(bare, F.lit(1), F.length(bare) - F.length(end))
    in_groups = F.when(
        end.rlike(rf"^{DOTTED}\z"), F.concat(start, F.substring(end_digits, 1, 4), F.lit(":"), F.substring(end_digits, 5, 4))
    ).otherwise(bare)

    def digits(address: Column) -> Column:
        before = _hex_groups(F.substring_index(address, "::", 1))
        after = F.when(address.contains("::"), _hex_groups(F.substring_index(address, "::", -1))).otherwise(
            F.array().cast("array<string>")
        )
        zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(before) - F.size(after))
        complete = (F.size(zeros) > 0) | ~address.contains("::")
        groups = F.transform(F.concat(before, zeros, after), lambda group: F.lpad(group, 4, "0"))
        return F.when(address.rlike(COLONS) & complete, F.lower(F.array_join(groups, "")))

    return _let(in_groups, digits)


def ip_parts(text: Column) -> Column:
    """Struct ``family, hi, lo`` of address text; null if it is no address."""

    def parts(family: int, hi: Column, lo: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), hi.alias("hi"), lo.alias("lo"))

    def from_digits(digits: Column) -> Column:
        return F.when(digits.startswith(MAPPED), parts(4, _long(0), _hex_value(F.substring(digits, 25, 8)))).when(
            digits.isNotNull(), parts(6, _hex_value(F.substring(digits, 1, 16)), _hex_value(F.substring(digits, 17, 16)))
        )

    return F.when(text.rlike(rf"^{DOTTED}\z"), parts(4, _long(0), _dotted_value(text))).when(
        text.contains(":"), _let(_ipv6_digits(text), from_digits)
    )


def with_ip_columns(df: DataFrame, text_col: str, prefix: str = "ip_") -> DataFrame:
    """Add ``<prefix>family``, ``<prefix>hi`` and ``<prefix>lo`` parsed from ``text_col``."""
    parts = f"{prefix}parts"
    df = df.withColumn(parts, ip_parts(F.col(text_col)))
    return (
        df.withColumn(f"{prefix}family", F.col(f"{parts}.family"))
        .withColumn(f"{prefix}hi", F.col(f"{parts}.hi"))
        .withColumn(f"{prefix}lo", F.col(f"{parts}.lo"))
        .drop(parts)
    )


def prefix_key(family: Column, hi: Column, lo: Column, length: Column) -> tuple[Column, Column]:
    """``(khi, klo)``: the first ``length`` bits of the address."""
    is4 = family == 4
    khi = F.when(is4 | (length == 0), _long(0)).when(length <= 64, _shr(hi, F.lit(64) - length)).otherwise(hi)
    klo = (
        F.when(length == 0, _long(0))
        .when(is4, _shr(lo, F.lit(32) - length))
        .when(length <= 64, _long(0))
        .otherwise(_shr(lo, F.lit(128) - length))
    )
    return khi, klo


def host_bits_clear(family: Column, hi: Column, lo: Column, length: Column) -> Column:
    """True when no bit beyond the first ``length`` bits is set."""
    is4 = family == 4
    low_ok4 = F.when(length == 0, lo == 0).otherwise(_shl(_shr(lo, F.lit(32) - length), F.lit(32) - length) == lo)
    hi_ok = F.when(length == 0, hi == 0).when(
        length < 64, _shl(_shr(hi, F.lit(64) - length), F.lit(64) - length) == hi
    ).otherwise(F.lit(True))
    lo_ok = F.when(length <= 64, lo == 0).otherwise(
        _shl(_shr(lo, F.lit(128) - length), F.lit(128) - length) == lo
    )
    return F.when(is4, low_ok4).otherwise(hi_ok & lo_ok)


def network_address(text: Column) -> Column:
    """The network of an address as text: the first 24 bits of an IPv4 address, the first 48 of an IPv6 one.

    All later bits are zero. IPv6 is written in its shortest lower-case form.
    Text that is no address gives null.
    """

    def written(address: Column) -> Column:
        octets = [_shr(address["lo"], F.lit(bits)).bitwiseAND(255).cast("string") for bits in (24, 16, 8)]
        digits = F.lpad(F.lower(F.hex(address["hi"])), 16, "0")
        groups = [F.regexp_replace(F.substring(digits, at, 4), "^0{1,3}", "") for at in (1, 5, 9)]
        # The zeros at the end are the longest run of them, so they are what "::" stands for.
        ipv6 = F.concat(F.regexp_replace(F.concat_ws(":", *groups), "(^0)?(:0)*$", ""), F.lit("::"))
        return F.when(address["family"] == 4, F.concat_ws(".", *octets, F.lit("0"))).when(address["family"] == 6, ipv6)

    return _let(ip_parts(text), written)
