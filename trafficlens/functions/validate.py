"""Validity tests for user-typed filter values and lookup-table fields."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d with one- or two-digit month and day, nothing else.
DATE_TEXT = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"

# IANA zones that the JVM doesn't list, but that times can be converted to.
_UNLISTED_ZONES = ("EST", "HST", "MST", "ROC")


def parse_date_text(text: Column) -> Column:
    """``yyyy-M-d`` text to a DATE; null if malformed or not a real date."""
    y = F.regexp_extract(text, DATE_TEXT, 1)
    m = F.lpad(F.regexp_extract(text, DATE_TEXT, 2), 2, "0")
    d = F.lpad(F.regexp_extract(text, DATE_TEXT, 3), 2, "0")
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def is_valid_date_text(text: Column) -> Column:
    """Empty, or a real ``yyyy-M-d`` date."""
    return (text == "") | parse_date_text(text).isNotNull()


def is_valid_regex(pattern: Column) -> Column:
    """True when the JVM regular-expression engine (used by ``rlike``) compiles it."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNull() | compiled.isNotNull()


def is_known_zone(zone: Column) -> Column:
    """True for an IANA time-zone name (case-sensitive) that times can be converted to; false otherwise."""
    resolved = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone)
    convertible = resolved.isNotNull() | zone.isin(*_UNLISTED_ZONES)
    # One literal: a column for each of the 600 names takes seconds to build.
    names = F.split(F.lit(",".join(sorted(available_timezones()))), ",")
    return F.coalesce(F.array_contains(names, zone) & convertible, F.lit(False))
