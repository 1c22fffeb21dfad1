"""Site-wide analyses of page views."""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import format_slot_label, iso_weekday, six_hour_start, time_of_day_slot
from trafficlens.operators.pageviews import page_view_fields
from trafficlens.operators.series import (
    fill_slots,
    fill_time_gaps,
    gaussian_smooth,
    trailing_mean,
)
from trafficlens.plans import inputs

# Page names left out of popularity reports: site sections, not content.
IGNORED_PAGES = ["test", "users", "images"]



def _count(alias: str = "counts"):
    return F.count(F.lit(1)).alias(alias)


def _share(df: DataFrame, value: str, out: str) -> DataFrame:
    """``value`` divided by its total over all rows (a scalar subquery)."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, F.col(value) / total)


def without_ignored_pages(views: DataFrame) -> DataFrame:
    return views.where(~F.col("page_name").isin(IGNORED_PAGES))


def filter_options(views: DataFrame) -> DataFrame:
    """One row: first and last view date and the sorted distinct dimension values.

    The value lists are bounded by the domains (countries, continents, site
    pages), so gathering them into one row is safe.
    """
    return views.agg(
        F.date_format(F.min("time"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("time"), "yyyy-MM-dd").alias("last_date"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.array_sort(F.collect_set("continent")).alias("continents"),
        F.array_sort(F.collect_set("page_name")).alias("page_names"),
    )


def frequent_pages(views: DataFrame, more_than: int = 10) -> DataFrame:
    """Pages with strictly more than ``more_than`` views."""
    return views.groupBy("page_name").agg(_count()).where(F.col("counts") > more_than)


def page_name_counts(views: DataFrame) -> DataFrame:
    """Views per page, most viewed first."""
    return views.groupBy("page_name").agg(_count()).orderBy(F.desc("counts"), "page_name")


def page_popularity_all(views: DataFrame) -> DataFrame:
    """Share of views per page, ignored pages removed before the total."""
    counts = without_ignored_pages(views).groupBy("page_name").agg(_count())
    return _share(counts, "counts", "frequency")


def hourly_view_counts(views: DataFrame) -> DataFrame:
    """Views per hour from the first to the last hour, zeros included."""
    counts = views.groupBy("hour").agg(_count())
    return fill_time_gaps(counts, [], "hour", 1).orderBy("hour")


def six_hour_view_counts(views: DataFrame) -> DataFrame:
    """Views per six-hour bucket from the first bucket to the last, zeros included."""
    counts = views.groupBy(six_hour_start(F.col("time")).alias("bucket")).agg(_count())
    return fill_time_gaps(counts, [], "bucket", 6).orderBy("bucket")


def time_of_day_counts(views: DataFrame, minutes: int = 10) -> DataFrame:
    """Views per slot of the UTC day over all days; every slot present."""
    counts = views.groupBy(time_of_day_slot(F.col("time"), minutes).alias("slot")).agg(_count())
    filled = fill_slots(counts, [], "slot", 1440 // minutes, minutes)
    return filled.select("slot", format_slot_label(F.col("slot")).alias("label"), "counts").orderBy("slot")


def with_hour_index(series: DataFrame, by: list[str], bucket: str) -> DataFrame:
    """Add ``_h``, whole hours since the epoch, as an integer window order key."""
    return series.withColumn("_h", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(bucket)))


def rolling_week_mean(
    series: DataFrame, by: list[str], bucket: str, value: str = "counts", empty=0.0, dense: bool = False
) -> DataFrame:
    """Mean over the previous 167 hours (the hour a week back and the current one excluded).

    ``dense=True`` is for gap-filled hourly series, where row offsets are
    hour offsets: the mean is then a difference of running sums read with
    ``lag``, one pass and constant work per row.  Otherwise an hour-range
    window frame is used, which also handles series with missing buckets.
    """
    if dense:
        order = Window.partitionBy(*by).orderBy(F.col(bucket))
        running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        total = F.sum(F.col(value)).over(running)
        rolled = series.withColumn("_cum", total).withColumn("_i", F.row_number().over(order) - 1)
        frame_sum = F.lag("_cum", 1, 0).over(order) - F.lag("_cum", 168, 0).over(order)
        frame_n = F.least(F.col("_i"), F.lit(167))
        rolled = rolled.withColumn("rolling_mean", F.when(frame_n > 0, frame_sum / frame_n)).drop("_cum", "_i")
    else:
        indexed = with_hour_index(series, by, bucket)
        rolled = trailing_mean(indexed, by, "_h", value, -167, -1).drop("_h")
    if empty is None:
        return rolled
    return rolled.withColumn("rolling_mean", F.coalesce(F.col("rolling_mean"), F.lit(float(empty))))


def rolling_week_mean_hourly(views: DataFrame) -> DataFrame:
    """Hourly views with their one-week trailing mean (current hour excluded)."""
    return rolling_week_mean(hourly_view_counts(views), [], "hour", dense=True).select("hour", "counts", "rolling_mean")


def smoothed_hourly_counts(views: DataFrame, sigma: float = 5.0) -> DataFrame:
    """Hourly views smoothed with each boundary mode."""
    hourly = hourly_view_counts(views)
    parts = [
        gaussian_smooth(hourly.withColumn("mode", F.lit(mode)), ["mode"], "hour", "counts", sigma, mode)
        for mode in ("wrap", "reflect", "mirror")
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("mode", "hour", "smoothed")


def page_time_of_day(views: DataFrame, sigma: float = 3.0, minutes: int = 10) -> DataFrame:
    """Per page: smoothed views per ten-minute slot of the UTC day (periodic ends)."""
    counts = views.groupBy("page_name", time_of_day_slot(F.col("time"), minutes).alias("slot")).agg(_count())
    filled = fill_slots(counts, ["page_name"], "slot", 1440 // minutes, minutes)
    smoothed = gaussian_smooth(filled, ["page_name"], "slot", "counts", sigma, "wrap")
    return smoothed.select("page_name", (F.col("slot") / 60.0).alias("hours"), "smoothed")


def page_trend(views: DataFrame, sigma: float = 4.0) -> DataFrame:
    """Per page: smoothed one-week trailing mean over its observed six-hour buckets."""
    counts = views.groupBy("page_name", six_hour_start(F.col("time")).alias("time")).agg(_count())
    rolled = rolling_week_mean(counts, ["page_name"], "time", empty=None)
    smoothed = gaussian_smooth(rolled, ["page_name"], "time", "rolling_mean", sigma, "reflect")
    return smoothed.select("page_name", "time", "smoothed")


def pages_per_connection(views: DataFrame) -> DataFrame:
    """For each n, the share of connections whose views covered n distinct pages."""
    per_conn = views.where(F.col("connection").isNotNull()).groupBy("connection").agg(
        F.countDistinct("page_name").alias("distinct_pages")
    )
    dist = per_conn.groupBy("distinct_pages").agg(_count("connections"))
    return _share(dist, "connections", "share")


def daily_page_summary(views: DataFrame) -> DataFrame:
    """Views and distinct client addresses per UTC day, country and page."""
    return views.groupBy(F.to_date("time").alias("day_date"), "country", "page_name").agg(
        _count("views"), F.countDistinct("addr").alias("visitors")
    )


def top_pages_by_country(views: DataFrame, k: int = 5) -> DataFrame:
    """Each country's ``k`` most viewed pages (ignored pages left out)."""
    counts = without_ignored_pages(views).groupBy("country", "page_name").agg(_count("views"))
    w = Window.partitionBy("country").orderBy(F.desc("views"), F.asc("page_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "page_name", "views")


def local_hour_by_continent(views: DataFrame) -> DataFrame:
    """Per continent, the share of views in each hour of the visitor's local day."""
    counts = views.groupBy("continent", F.hour("local_time").alias("local_hour")).agg(_count("views"))
    filled = fill_slots(counts, ["continent"], "local_hour", 24, 1, value="views")
    total = Window.partitionBy("continent")
    return filled.select(
        "continent",
        F.col("local_hour").cast("int").alias("local_hour"),
        "views",
        (F.col("views") / F.sum("views").over(total)).alias("share"),
    )


def page_views_by_weekday_local(views: DataFrame) -> DataFrame:
    """Views per server weekday and per visitor-local weekday, seven rows."""
    server = views.groupBy(F.col("weekday")).agg(_count("server_views"))
    local = views.groupBy(iso_weekday(F.col("local_time")).alias("weekday")).agg(_count("local_views"))
    days = views.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return (
        days.join(server, "weekday", "left")
        .join(local, "weekday", "left")
        .select(
            "weekday",
            F.coalesce("server_views", F.lit(0)).cast("bigint").alias("server_views"),
            F.coalesce("local_views", F.lit(0)).cast("bigint").alias("local_views"),
        )
    )


def weekday_hour_views(views: DataFrame) -> DataFrame:
    """Views on the full seven-by-24 grid of server weekday and hour."""
    counts = views.groupBy("weekday", F.hour("time").alias("hour_of_day")).agg(_count("views"))
    grid = views.sparkSession.range(1, 8).select(
        F.col("id").cast("int").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    return grid.join(counts, ["weekday", "hour_of_day"], "left").select(
        "weekday", "hour_of_day", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )


def country_page_views(views: DataFrame) -> DataFrame:
    """Views and share per country, with its most frequent ISO code."""
    per_iso = views.groupBy("country", "country_iso").agg(_count("n"))
    per_country = per_iso.groupBy("country").agg(
        F.sum("n").alias("views"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("country_iso").alias("iso"))).alias("best"),
    )
    out = per_country.select("country", F.col("best.iso").alias("country_iso"), F.col("views").cast("bigint").alias("views"))
    return _share(out, "views", "share")


def page_date_bounds(views: DataFrame) -> DataFrame:
    """Per page: first and last view, views and days with views."""
    return views.groupBy("page_name").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        _count("views"),
        F.countDistinct(F.to_date("time")).alias("active_days"),
    )


def approx_distinct_addresses_by_day(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Views and an estimate of distinct client addresses per UTC day (HyperLogLog++)."""
    return views.groupBy(F.to_date("time").alias("day_date")).agg(
        _count("views"), F.approx_count_distinct("addr", rsd).cast("double").alias("visitors_estimate")
    )


def approx_frequent_pages(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pages taking at least ``min_share`` of all views, with their shares.

    Page counts combine map-side, so only one partial count per page and
    task crosses the network; the shares are exact, well within tolerance.
    """
    counts = views.groupBy("page_name").agg(_count())
    shared = _share(counts, "counts", "share_estimate")
    return shared.where(F.col("share_estimate") >= min_share).select("page_name", "share_estimate")


def traffic_anomalies(views: DataFrame, weeks: int = 4) -> DataFrame:
    """Views of every day, and whether they are few or many for that weekday.

    ``expected`` is the median of the same weekday in the ``weeks`` before, days
    without views included. Less than half of it is ``low``, more than twice
    is ``high``; without earlier weeks the kind is ``unknown``.
    """
    counts = views.groupBy(F.to_date("time").alias("day_date")).agg(_count("n"))
    days = counts.agg(F.explode(F.sequence(F.min("day_date"), F.max("day_date"))).alias("day_date"))
    # One row for each day, whatever the traffic.
    in_order = Window.orderBy("day_date")
    series = days.join(counts, "day_date", "left").select("day_date", F.coalesce("n", F.lit(0)).alias("views"))
    earlier = F.array_sort(F.array_compact(F.array(*(F.lag("views", 7 * week).over(in_order) for week in range(1, weeks + 1)))))
    series = series.withColumn("earlier", earlier)
    size = F.size("earlier")
    middle = (F.get("earlier", F.floor((size - 1) / 2).cast("int")) + F.get("earlier", F.floor(size / 2).cast("int"))) / 2
    series = series.withColumn("expected", F.when(size > 0, middle).cast("double"))
    kind = (
        F.when(F.col("expected").isNull(), "unknown")
        .when(F.col("views") * 2 < F.col("expected"), "low")
        .when(F.col("views") > F.col("expected") * 2, "high")
        .otherwise("normal")
    )
    return series.select("day_date", "views", "expected", kind.alias("kind"))


def response_times(views: DataFrame) -> DataFrame:
    """Per page: median, 95th and 99th percentile of the response time, and bytes sent.

    ``views`` has ``page_name``, ``request_time`` (seconds, may be null) and
    ``body_bytes_sent``. A percentile is the smallest time that at least so many
    percent of the page's timed views do not exceed. Equal times are counted
    first, so what is put in order is the times that occur, not the views.
    """
    counts = views.groupBy("page_name", "request_time").agg(_count("n"), F.sum("body_bytes_sent").alias("bytes"))
    of_page = Window.partitionBy("page_name")
    timed = F.when(F.col("request_time").isNotNull(), F.col("n"))
    up_to = F.sum(timed).over(of_page.orderBy("request_time").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = counts.withColumn("up_to", up_to).withColumn("timed", F.sum(timed).over(of_page))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("timed") * p, F.col("request_time")))

    return ordered.groupBy("page_name").agg(
        F.sum("n").alias("views"),
        F.coalesce(F.max("timed"), F.lit(0)).alias("timed_views"),
        percentile(50).alias("median"),
        percentile(95).alias("p95"),
        percentile(99).alias("p99"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
    )


def page_spelling(name: str | None) -> str | None:
    """What all spellings of a page name have in common: decoded once, in lower case and in composed Unicode form.

    A name whose escapes don't give valid UTF-8 is not decoded.
    """
    if name is None:
        return None
    try:
        name = unquote_to_bytes(name).decode()
    except UnicodeDecodeError:
        pass
    return unicodedata.normalize("NFC", name.lower())


def merge_page_spellings(views: DataFrame) -> DataFrame:
    """Per page name its views, the page's most viewed spelling and the views of all its spellings."""

    @F.pandas_udf("string")
    def spelling(names: pd.Series) -> pd.Series:
        return names.map(page_spelling)

    names = views.groupBy("page_name").agg(F.count("*").alias("views")).withColumn("page", spelling("page_name"))
    of_page = Window.partitionBy("page")
    main = F.first("page_name").over(of_page.orderBy(F.desc("views"), "page_name"))
    return names.select("page_name", main.alias("main_name"), "views", F.sum("views").over(of_page).alias("page_views"))


# Jobs over the input folder ------------------------------------------------


def _over_page_views(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(inputs.page_views(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"{(fn.__doc__ or '').strip()}\n\nReads page views derived from the tables in ``folder``."
    return job


filter_options_job = _over_page_views(filter_options)
frequent_pages_job = _over_page_views(frequent_pages)
page_name_counts_job = _over_page_views(page_name_counts)
page_popularity_all_job = _over_page_views(page_popularity_all)
hourly_view_counts_job = _over_page_views(hourly_view_counts)
six_hour_view_counts_job = _over_page_views(six_hour_view_counts)
time_of_day_counts_job = _over_page_views(time_of_day_counts)
rolling_week_mean_hourly_job = _over_page_views(rolling_week_mean_hourly)
smoothed_hourly_counts_job = _over_page_views(smoothed_hourly_counts)
page_time_of_day_job = _over_page_views(page_time_of_day)
page_trend_job = _over_page_views(page_trend)
pages_per_connection_job = _over_page_views(pages_per_connection)
daily_page_summary_job = _over_page_views(daily_page_summary)
top_pages_by_country_job = _over_page_views(top_pages_by_country)
local_hour_by_continent_job = _over_page_views(local_hour_by_continent)
page_views_by_weekday_local_job = _over_page_views(page_views_by_weekday_local)
weekday_hour_views_job = _over_page_views(weekday_hour_views)
country_page_views_job = _over_page_views(country_page_views)
page_date_bounds_job = _over_page_views(page_date_bounds)
approx_distinct_addresses_by_day_job = _over_page_views(approx_distinct_addresses_by_day)
approx_frequent_pages_job = _over_page_views(approx_frequent_pages)


def traffic_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days with far fewer or far more page views than usual for their weekday."""
    return traffic_anomalies(page_view_fields(inputs.access_log(spark, folder)))


def page_response_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slow and heavy pages: percentiles of the response time, and bytes sent."""
    return response_times(page_view_fields(inputs.access_log(spark, folder), ["request_time", "body_bytes_sent"]))


def page_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view table derived from the tables in ``folder``."""
    return inputs.page_views(spark, folder)


def merge_page_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page names that are spellings of one page, each with the page's main name."""
    return merge_page_spellings(page_view_fields(inputs.access_log(spark, folder)))
