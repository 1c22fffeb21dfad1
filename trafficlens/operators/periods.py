"""Anchored seven-day periods.

The earliest row opens period 0.  A row more than ``span`` (strictly) after
the current period's opening time opens the next period at its own time.
Periods are not calendar weeks, and each opener depends on the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = dt.timedelta(days=7)


def find_openers(times: DataFrame, time_col: str = "time", span: dt.timedelta = _SPAN) -> list[dt.datetime]:
    """Opening times of the anchored periods, in order.

    Each step is one distributed ``min`` over the distinct times after the
    current opener plus ``span``; the number of steps is the number of
    periods, which is bounded by the time span of the data divided by
    ``span`` (26 for half a year of weekly periods), not by its volume.
    """
    distinct = times.select(F.col(time_col).alias("t")).where(F.col("t").isNotNull()).distinct()
    distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
    openers: list[dt.datetime] = []
    current = distinct.agg(F.min("t")).first()[0]
    while current is not None:
        openers.append(current)
        bound = current + span
        current = distinct.where(F.col("t") > F.lit(bound).cast("timestamp_ntz")).agg(F.min("t")).first()[0]
    distinct.unpersist()
    return openers


def assign_periods(
    df: DataFrame, openers: list[dt.datetime], time_col: str = "time", span: dt.timedelta = _SPAN
) -> DataFrame:
    """Add ``period`` and ``period_start`` to every row with a time.

    A period's rows lie within ``span`` of its opener, and openers are more
    than ``span`` apart.  Counting ``span``-wide buckets from the first
    opener, period ``k`` therefore covers only its opener's bucket and the
    next, so each bucket has at most two candidate openers: rows join their
    bucket (an equi-join against one small row per opener and bucket) and
    keep the candidate whose window contains them.
    """
    spark = df.sparkSession
    if not openers:
        return df.where(F.lit(False)).withColumn("period", F.lit(None).cast("int")).withColumn(
            "period_start", F.lit(None).cast("timestamp_ntz")
        )
    t0 = openers[0]
    span_us = int(span.total_seconds() * 1_000_000)

    def bucket_of(value: dt.datetime) -> int:
        return int((value - t0) / dt.timedelta(microseconds=1)) // span_us

    rows = [(k, o, bucket_of(o) + d) for k, o in enumerate(openers) for d in (0, 1)]
    candidates = spark.createDataFrame(rows, "period int, period_start timestamp_ntz, _bucket long")
    t = F.col(time_col)
    bucket = F.floor(F.timestamp_diff("MICROSECOND", F.lit(t0).cast("timestamp_ntz"), t) / F.lit(span_us)).cast("long")
    joined = df.where(t.isNotNull()).withColumn("_bucket", bucket).join(F.broadcast(candidates), "_bucket")
    window_end = F.timestamp_add("MICROSECOND", F.lit(span_us), F.col("period_start"))
    return joined.where((t >= F.col("period_start")) & (t <= window_end)).drop("_bucket")
