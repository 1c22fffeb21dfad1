"""Keeping the first line per request id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import schemas


def first_per_key(df: DataFrame, key: str, order: list[Column | str], payload: str = "rec") -> DataFrame:
    """One row per ``key``: the payload of the row that sorts first by ``order``.

    Written as ``row_number() == 1`` over the key.  Spark plans this as a
    group limit: each task first keeps only its own first row per key
    (map-side, before the shuffle), so a key repeated on many rows (a
    replayed file, a hot id) is reduced before it moves, and the final
    pass streams sorted rows without holding any group in memory.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(key).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).select(payload)


def first_requests(
    valid_lines: DataFrame, order: list[Column | str] | None = None, more_fields: Sequence[str] = ()
) -> DataFrame:
    """The access log: first valid line per ``request_id`` (default order: file name, line).

    ``more_fields`` names further fields of the lines to keep.
    """
    order = order or ["file_name", "line_no"]
    keyed = valid_lines.withColumn("_rid", F.col("rec.request_id"))
    first = first_per_key(keyed, "_rid", order)
    return first.select(*[F.col(f"rec.{n}").alias(n) for n in [*schemas.ACCESS_LOG_COLUMNS, *more_fields]])
