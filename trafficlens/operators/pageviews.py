"""Page views: successful requests for page paths, with calendar buckets,
page name, IP geography and visitor-local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import extract_page_name, first_forwarded_addr, is_page_path
from trafficlens.functions.time import day_start, hour_start, iso_weekday, to_local_time
from trafficlens.operators.geo import enrich_with_geo
from trafficlens.schemas import PAGES_LOG_COLUMNS
from trafficlens.session import shared_work_dir


def page_requests(access: DataFrame) -> DataFrame:
    """Requests that are page views: URI ends in '/' and status is 200, any method."""
    return access.where(is_page_path(F.col("request_uri")) & (F.col("status") == 200))


def page_view_fields(access: DataFrame, more_fields: Sequence[str] = ()) -> DataFrame:
    """What a page view takes from its request alone: id, client address, time, connection and page name."""
    return page_requests(access).select(
        "request_id",
        first_forwarded_addr(F.col("http_x_forwarded_for")).alias("addr"),
        F.col("time_iso8601").alias("time"),
        "connection",
        extract_page_name(F.col("request_uri")).alias("page_name"),
        *more_fields,
    )


def derive_page_views(access: DataFrame, geo: DataFrame) -> DataFrame:
    """The page-view table (``pages_log`` columns) for the given access-log rows.

    The narrow rows are written to the shared checkpoint folder first: the
    geography is looked up for their distinct addresses and then joined to
    them, and the requests are read and parsed only once for both.
    """
    shared_work_dir(access.sparkSession)
    views = page_view_fields(access).checkpoint()
    enriched = enrich_with_geo(views, geo)
    return enriched.select(
        "request_id",
        "addr",
        "time",
        "connection",
        hour_start(F.col("time")).alias("hour"),
        day_start(F.col("time")).alias("day"),
        iso_weekday(F.col("time")).alias("weekday"),
        "page_name",
        "timezone",
        "country",
        "country_iso",
        "continent",
        to_local_time(F.col("time"), F.col("timezone"), F.col("zone_ok")).alias("local_time"),
    ).select(*PAGES_LOG_COLUMNS)
