"""Parsing raw log lines into typed requests, with a reason for every bad line.

Rules:

* a line is ``not_json`` unless it is a JSON object;
* an object whose ``time_iso8601`` is missing or not an ISO-8601 date-time
  (impossible dates included) is ``bad_time``;
* an object without a non-null ``request_id`` is ``no_request_id``
  (dropped rather than quarantined).

The twelve request fields are decoded as text (numbers may be quoted or
bare) and then cast; a value that does not cast, or a missing key, is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trafficlens import schemas
from trafficlens.functions.time import parse_log_time

NOT_JSON = "not_json"
BAD_TIME = "bad_time"
NO_REQUEST_ID = "no_request_id"


def _digest(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _once(value: Column) -> Column:
    """``value`` from a generator of one row, so that later filters and columns don't compute it again each time they use it."""
    return F.explode(F.array(value))


def _parsed_pair(line: Column, schema: StructType) -> Column:
    """``line`` as the first of two items of a JSON array; the second one holds a hash of the line.

    There are exactly these two if the line is one JSON object and nothing
    else: no text on a line can stand for its own hash.
    """
    pair = F.concat(F.lit("["), line, F.lit(',{"request_id":"'), _digest(line), F.lit('"}]'))
    return F.from_json(pair, ArrayType(schema), {"allowSingleQuotes": "false"})


def classify_lines(lines: DataFrame, offset: str = "convert", more_fields: Sequence[str] = ()) -> DataFrame:
    """Add ``reason`` (null for a good line) and ``rec``, the typed request.

    Input columns other than ``line`` pass through unchanged. ``more_fields``
    names further keys to keep, as text.
    """
    schema = StructType([*schemas.RAW_JSON.fields, *(StructField(name, StringType()) for name in more_fields)])
    parsed = lines.select("*", _once(_parsed_pair(F.col("line"), schema)).alias("_pair"))
    alone = (F.size("_pair") == 2) & (F.get("_pair", F.lit(1))["request_id"] == _digest(F.col("line")))
    parsed = parsed.select("*", _once(F.when(alone, F.get("_pair", F.lit(0)))).alias("_raw")).drop("_pair")
    parsed = parsed.select("*", _once(parse_log_time(F.col("_raw")["time_iso8601"], offset)).alias("_time"))
    typed = []
    for name, dtype in schemas.ACCESS_LOG_FIELDS:
        field = F.col("_raw")[name]
        if name == "time_iso8601":
            typed.append(F.col("_time").alias(name))
        elif dtype.typeName() == "string":
            typed.append(field.alias(name))
        else:
            typed.append(field.try_cast(dtype).alias(name))
    parsed = parsed.withColumn("rec", F.struct(*typed, *(F.col("_raw")[name].alias(name) for name in more_fields)))
    reason = (
        F.when(F.col("_raw").isNull(), F.lit(NOT_JSON))
        .when(F.col("_time").isNull(), F.lit(BAD_TIME))
        .when(F.col("_raw")["request_id"].isNull(), F.lit(NO_REQUEST_ID))
    )
    return parsed.withColumn("reason", reason).drop("_raw", "_time")


def valid_time_lines(classified: DataFrame) -> DataFrame:
    """Lines that are JSON objects with a parseable time (ids may be missing)."""
    return classified.where(F.col("reason").isNull() | (F.col("reason") == NO_REQUEST_ID))


def valid_request_lines(classified: DataFrame) -> DataFrame:
    """Lines that become requests: objects with a valid time and a request id."""
    return classified.where(F.col("reason").isNull())


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside or dropped, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def request_columns(rec: str = "rec") -> list[Column]:
    return [F.col(f"{rec}.{n}").alias(n) for n in schemas.ACCESS_LOG_COLUMNS]
