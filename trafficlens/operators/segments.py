"""Audience segments: validating saved filter rows and matching views to them.

A segment is one saved filter row: an optional date range and optional
country, continent and page-name patterns.  A value list becomes one
regular expression by joining the values with ``|``; matching is an
unanchored, case-sensitive search, so ``Niger`` also selects ``Nigeria``.
Dates are ``yyyy-M-d`` and mean midnight: the start day is included, the end
day only at exactly 00:00:00.

Matching joins on keys.  A segment is found by its narrowest constrained
dimension (page, else country, else continent) and by day: its pattern is
resolved against the values that occur, and each value and day in its date
range is a key.  The other patterns are tested on the joined rows only.  A
segment without patterns has a key for each day and part of the rows, so no key
gathers all views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.validate import is_valid_date_text, is_valid_regex, parse_date_text
from trafficlens.operators.pattern_index import matching_values
from trafficlens.session import shared_work_dir

DIMENSIONS = [("countries", "country"), ("continents", "continent"), ("page_names", "page_name")]

#: Dimensions by which segments are found, narrowest first.
LEADS = ["page_name", "country", "continent"]
#: Parts into which a day's views are split for segments without patterns.
PARTS = 16
KEY = ["_lead", "_value", "_day"]

BAD_DATE_FROM = "bad_date_from"
BAD_DATE_TO = "bad_date_to"
BAD_PATTERN = "bad_pattern"


def validate_filters(filters: DataFrame, whole_values: bool = False) -> DataFrame:
    """One row per filter row: ``filter_id, request_no, row_ok, request_ok, reason``.

    A row is valid when both dates are empty or real ``yyyy-M-d`` dates and
    every list value compiles as a regular expression.  A request is valid
    when all its rows are valid and no ``idx`` repeats within it.  With
    ``whole_values`` the values are plain text, so any will do.
    """
    patterns_ok = F.lit(True)
    for list_col, _ in [] if whole_values else DIMENSIONS:
        patterns_ok = patterns_ok & F.coalesce(
            F.forall(F.col(list_col), lambda v: is_valid_regex(v)), F.lit(True)
        )
    reason = (
        F.when(~is_valid_date_text(F.col("date_from")), F.lit(BAD_DATE_FROM))
        .when(~is_valid_date_text(F.col("date_to")), F.lit(BAD_DATE_TO))
        .when(~patterns_ok, F.lit(BAD_PATTERN))
    )
    rows = filters.select("filter_id", "request_no", "idx", reason.alias("reason"))
    per_request = rows.groupBy("request_no").agg(
        F.min(F.col("reason").isNull()).alias("_all_ok"),
        (F.count(F.lit(1)) == F.countDistinct("idx")).alias("_unique_idx"),
    )
    return rows.join(per_request, "request_no").select(
        "filter_id",
        "request_no",
        F.col("reason").isNull().alias("row_ok"),
        (F.col("_all_ok") & F.col("_unique_idx")).alias("request_ok"),
        "reason",
    )


def _whole_value(value: Column) -> Column:
    """A pattern for the text of ``value`` itself; null matches nothing."""
    text = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.coalesce(text, F.lit("(?!)"))


def segment_specs(filters: DataFrame, whole_values: bool = False, whole_end_day: bool = False) -> DataFrame:
    """Segments of valid requests with bounds and one pattern per dimension.

    Columns: ``filter_id, request_no, segment, start, end`` (midnight
    timestamps or null) and ``country_pattern, continent_pattern,
    page_name_pattern`` (null when the list is null or empty).

    With ``whole_values`` a list's values are compared as they are, so that
    ``Niger`` does not select ``Nigeria``.  With ``whole_end_day`` the end day
    counts up to its last microsecond.
    """
    checked = validate_filters(filters, whole_values).where("request_ok").select("filter_id")
    valid = filters.join(checked, "filter_id", "left_semi")
    end = parse_date_text(F.col("date_to")).cast("timestamp_ntz")
    if whole_end_day:
        end = end + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")
    cols = [
        "filter_id",
        "request_no",
        (F.col("idx") + 1).cast("int").alias("segment"),
        parse_date_text(F.col("date_from")).cast("timestamp_ntz").alias("start"),
        end.alias("end"),
    ]
    for list_col, dim in DIMENSIONS:
        values = F.col(list_col)
        pattern = F.array_join(values, "|", "")
        if whole_values:
            pattern = F.concat(F.lit(r"\A(?:"), F.array_join(F.transform(values, _whole_value), "|"), F.lit(r")\z"))
        cols.append(F.when(F.coalesce(F.size(values), F.lit(0)) > 0, pattern).alias(f"{dim}_pattern"))
    return valid.select(*cols)


def _with_keys(df: DataFrame, time_col: str, leads: DataFrame) -> DataFrame:
    """Each row once for every lead in ``leads``, with its value there and its day."""
    part = F.pmod(F.xxhash64(time_col, *LEADS), F.lit(PARTS)).cast("string")
    values = [F.col(dim) for dim in LEADS] + [part]
    entries = F.array(*[F.struct(F.lit(i).alias("_lead"), v.alias("_value")) for i, v in enumerate(values)])
    keyed = df.withColumn("_day", F.to_date(time_col)).select("*", F.inline(entries))
    return keyed.join(F.broadcast(leads), "_lead", "left_semi")  # at most one row per lead


def segment_keys(keyed: DataFrame, specs: DataFrame) -> DataFrame:
    """The keys of every segment among those of the rows in ``keyed``.

    Distinct patterns meet the distinct values of their dimension through an
    index.  The result is checkpointed, which keeps the plans of the reports
    compact.
    """
    spark = keyed.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    days = keyed.select(*KEY).where(F.col("_value").isNotNull()).distinct()
    hits = matching_values(days.select("_lead", "_value").distinct(), specs.select("_lead", "_pattern").distinct(), groups)
    in_dates = (F.col("start").isNull() | (F.col("_day") >= F.to_date("start"))) & (
        F.col("end").isNull() | (F.col("_day") <= F.to_date("end"))
    )
    keys = specs.join(hits, ["_lead", "_pattern"]).drop("_pattern").join(days, ["_lead", "_value"]).where(in_dates)
    shared_work_dir(spark)
    return keys.checkpoint()


def match_segments(
    df: DataFrame, specs: DataFrame, in_range: Column, time_col: str = "time"
) -> DataFrame:
    """Rows of ``df`` paired with every segment they belong to.

    ``df`` needs ``country, continent, page_name`` and ``time_col``;
    ``in_range`` is the date condition on the segment's ``start`` and
    ``end``.  The result has ``df``'s columns plus ``filter_id``
    and ``request_no``.
    """
    patterns = [F.col(f"{dim}_pattern") for dim in LEADS]
    lead = F.lit(len(LEADS))
    for i in reversed(range(len(LEADS))):
        lead = F.when(patterns[i].isNotNull(), i).otherwise(lead)
    # Only patterns behind the leading one are left to test on joined rows.
    led = specs.select(
        "filter_id", "request_no", "start", "end", lead.alias("_lead"),
        F.coalesce(*patterns, F.lit("")).alias("_pattern"),
        *[F.when(lead < i, patterns[i]).alias(f"_{dim}_pattern") for i, dim in enumerate(LEADS)][1:],
    )
    keyed = _with_keys(df, time_col, led.select("_lead").distinct())
    joined = keyed.join(segment_keys(keyed, led), KEY).where(in_range)
    for dim in LEADS[1:]:
        pattern = F.col(f"_{dim}_pattern")
        joined = joined.where(pattern.isNull() | F.rlike(dim, pattern)).drop(pattern)
    return joined.drop(*KEY, "start", "end")


def time_in_range(time_col: str = "time") -> Column:
    """Date condition for row-level matching: ``start <= time <= end``."""
    t = F.col(time_col)
    return (F.col("start").isNull() | (t >= F.col("start"))) & (F.col("end").isNull() | (t <= F.col("end")))
