"""Segment comparison: the dashboard's reports over saved audience segments.

Every report counts the views of each segment by something: hour, page,
country and so on.  The counts are put together from sums that segments share
(see ``operators.segment_counts``), so their cost doesn't grow with views times
segments.  Only the row-level outputs (members, distinct visitors) match page
views to segments one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import format_slot_label, iso_weekday, time_of_day_slot, weekday_label
from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.geo import enrich_with_geo
from trafficlens.operators.pageviews import page_view_fields
from trafficlens.operators.parse import valid_request_lines
from trafficlens.operators.segment_counts import SegmentViews, segment_views
from trafficlens.operators.segments import match_segments, segment_specs, time_in_range, validate_filters
from trafficlens.operators.series import fill_slots, fill_time_gaps, gaussian_smooth
from trafficlens.operators.sessions import has_visitor
from trafficlens.plans import inputs
from trafficlens.plans.pages import IGNORED_PAGES, rolling_week_mean
from trafficlens.session import shared_work_dir


def matched_cells(views: DataFrame, specs: DataFrame) -> SegmentViews:
    """The views of each segment, for the reports to count (see ``operators.segment_counts``)."""
    return segment_views(views, specs)


def segment_members(views: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per page view and segment it belongs to: ``filter_id, request_id``."""
    return match_segments(views, specs, time_in_range("time")).select("filter_id", "request_id")


def segment_sizes(cells: SegmentViews) -> DataFrame:
    """Views per non-empty segment: ``filter_id, request_no, total``."""
    return cells.counts().withColumnRenamed("n", "total")


def segment_hit_counts(cells: SegmentViews, specs: DataFrame) -> DataFrame:
    """Views per segment of every valid request, empty segments included."""
    sizes = segment_sizes(cells).select("filter_id", F.col("total").alias("hits"))
    return specs.select("filter_id", "request_no", "segment").join(sizes, "filter_id", "left").select(
        "filter_id", "request_no", "segment", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def _shares(counts: DataFrame, count_name: str, share_name: str) -> DataFrame:
    """``n`` as a count, and as a share of the segment's sum."""
    total = Window.partitionBy("filter_id")
    shares = counts.drop("request_no").withColumn(share_name, F.col("n") / F.sum("n").over(total))
    return shares.withColumnRenamed("n", count_name)


def continent_share(cells: SegmentViews) -> DataFrame:
    """Per segment, the share of its views from each continent seen."""
    return _shares(cells.counts(continent=F.col("continent")), "counts", "fraction")


def page_popularity(cells: SegmentViews) -> DataFrame:
    """Per segment, the share of views per page, ignored pages removed first."""
    counts = cells.counts(page_name=F.col("page_name"))
    return _shares(counts.where(~F.col("page_name").isin(IGNORED_PAGES)), "counts", "frequency")


def weekday_share(cells: SegmentViews) -> DataFrame:
    """Per non-empty segment, seven rows of server-weekday counts and fractions."""
    counts = cells.counts(weekday=iso_weekday(F.col("time"))).withColumnRenamed("n", "counts")
    filled = fill_slots(counts, ["filter_id"], "weekday", 7, 1, start=1).withColumn("weekday", F.col("weekday").cast("int"))
    total = Window.partitionBy("filter_id")
    return filled.select(
        "filter_id",
        "weekday",
        weekday_label(F.col("weekday")).alias("label"),
        "counts",
        (F.col("counts") / F.sum("counts").over(total)).alias("fraction"),
    )


def time_of_day_profile(cells: SegmentViews, sigma: float = 5.0) -> DataFrame:
    """Per segment, the smoothed share of views per ten-minute slot of local time."""
    counts = cells.counts(slot=time_of_day_slot(F.col("local_time"), 10)).withColumnRenamed("n", "counts")
    filled = fill_slots(counts, ["filter_id"], "slot", 144, 10)
    smoothed = gaussian_smooth(filled, ["filter_id"], "slot", "counts", sigma, "wrap")
    total = Window.partitionBy("filter_id")
    return smoothed.select(
        "filter_id",
        F.col("slot").cast("int").alias("slot"),
        format_slot_label(F.col("slot")).alias("label"),
        "counts",
        (F.col("smoothed") / F.sum("counts").over(total)).alias("relative_frequency"),
    )


def traffic_trend(cells: SegmentViews, sigma: float = 20.0) -> DataFrame:
    """Per segment, smoothed one-week trailing mean of hourly views relative to its size."""
    hourly = cells.counts(by_time=True, hour=F.col("hour")).withColumnRenamed("n", "counts")
    filled = fill_time_gaps(hourly, ["filter_id"], "hour", 1)
    rolled = rolling_week_mean(filled, ["filter_id"], "hour", dense=True)
    smoothed = gaussian_smooth(rolled, ["filter_id"], "hour", "rolling_mean", sigma, "wrap")
    total = Window.partitionBy("filter_id")
    return smoothed.select(
        "filter_id",
        F.col("hour").alias("date"),
        (F.col("smoothed") / F.sum("counts").over(total)).alias("relative_counts"),
    )


def top_countries(cells: SegmentViews, k: int = 10) -> DataFrame:
    """Per request, the ``k`` countries with the best share in any segment, for every non-empty segment."""
    counts = cells.counts(country=F.col("country"))
    segments = counts.select("request_no", "filter_id").distinct()
    shares = _shares(counts, "views", "share").join(segments, "filter_id")
    best = shares.groupBy("request_no", "country").agg(F.max("share").alias("best"))
    rank = Window.partitionBy("request_no").orderBy(F.desc("best"), F.asc("country"))
    kept = best.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k).select("request_no", "country")
    grid = segments.join(kept, "request_no")
    return grid.join(shares.select("filter_id", "country", "share"), ["filter_id", "country"], "left").select(
        "request_no", "filter_id", "country", F.coalesce("share", F.lit(0.0)).alias("share")
    )


def segment_label_union(cells: SegmentViews) -> DataFrame:
    """Per request, the distinct page names and continents shown across its segments."""
    pages = page_popularity(cells).select("filter_id", F.col("page_name").alias("label")).withColumn(
        "dimension", F.lit("page_name")
    )
    conts = continent_share(cells).select("filter_id", F.col("continent").alias("label")).withColumn(
        "dimension", F.lit("continent")
    )
    owners = segment_sizes(cells).select("filter_id", "request_no")
    labels = pages.unionByName(conts).join(owners, "filter_id")
    requests = owners.select("request_no").distinct().withColumn(
        "dimension", F.explode(F.array(F.lit("page_name"), F.lit("continent")))
    )
    per = labels.groupBy("request_no", "dimension").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    out = requests.join(per, ["request_no", "dimension"], "left")
    return out.select(
        "request_no",
        "dimension",
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
    ).withColumn("n_labels", F.size("labels").cast("int"))


def segment_overlap_counts(cells: SegmentViews, specs: DataFrame) -> DataFrame:
    """Per request and pair of its segments: views in both, only in a, only in b.

    A pair is counted like a segment that has the conditions of both.
    """
    both = cells.pairs().counts().withColumnRenamed("n", "both")
    hits = segment_hit_counts(cells, specs)
    sa = hits.select(F.col("filter_id").alias("filter_a"), "request_no", F.col("hits").alias("ha"))
    sb = hits.select(F.col("filter_id").alias("filter_b"), "request_no", F.col("hits").alias("hb"))
    pairs = sa.join(sb, "request_no").where(F.col("filter_a") < F.col("filter_b"))
    out = pairs.join(both, ["filter_a", "filter_b"], "left").withColumn("both", F.coalesce("both", F.lit(0)))
    return out.select(
        "request_no",
        "filter_a",
        "filter_b",
        F.col("both").cast("bigint").alias("both"),
        (F.col("ha") - F.col("both")).cast("bigint").alias("only_a"),
        (F.col("hb") - F.col("both")).cast("bigint").alias("only_b"),
    )


def segment_daily_views(cells: SegmentViews) -> DataFrame:
    """Views per segment and UTC day with at least one view."""
    return cells.counts(by_time=True, day_date=F.to_date("time")).select("filter_id", "day_date", F.col("n").alias("views"))


def approx_segment_visitors(views: DataFrame, specs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses per segment (HyperLogLog++), empty segments 0."""
    members = match_segments(views, specs, time_in_range("time"))
    est = members.groupBy("filter_id").agg(F.approx_count_distinct("addr", rsd).alias("e"))
    return specs.select("filter_id").join(est, "filter_id", "left").select(
        "filter_id", F.coalesce("e", F.lit(0)).cast("double").alias("visitors_estimate")
    )


def weekly_retention(views: DataFrame, specs: DataFrame) -> DataFrame:
    """Visitors per segment and week (from Monday), and how many of them the segment sees again in the week after.

    A visitor's views of one page and day count once. Of their time only the
    day matters, and whether it is midnight, when an end date still counts.
    """
    day = F.date_trunc("day", "time").cast("timestamp_ntz")
    time = F.when(F.col("time") == day, day).otherwise(F.timestamp_add("HOUR", F.lit(1), day)).alias("time")
    visits = views.where(has_visitor(F.col("addr"))).select("addr", "country", "continent", "page_name", time).distinct()
    members = match_segments(visits, specs, time_in_range("time"))
    seen = members.select("filter_id", "addr", F.to_date(F.date_trunc("week", "time")).alias("week_start")).distinct()
    next_seen = F.lead("week_start").over(Window.partitionBy("filter_id", "addr").orderBy("week_start"))
    weeks = seen.withColumn("returns", next_seen == F.date_add("week_start", 7)).groupBy("filter_id", "week_start").agg(
        F.count("*").alias("visitors"), F.count_if("returns").alias("returned"))
    return weeks.select("filter_id", "week_start", "visitors", "returned", (F.col("returned") / F.col("visitors")).alias("retention"))


def compare_segments(views: DataFrame, specs: DataFrame) -> dict[str, DataFrame]:
    """All reports of the dashboard for the given segments.

    Empty segments appear only in ``hit_counts``.
    """
    cells = matched_cells(views, specs)
    return {
        "hit_counts": segment_hit_counts(cells, specs),
        "time_of_day_profile": time_of_day_profile(cells),
        "traffic_trend": traffic_trend(cells),
        "weekday_share": weekday_share(cells),
        "continent_share": continent_share(cells),
        "page_popularity": page_popularity(cells),
        "top_countries": top_countries(cells),
    }


def compare_segments_long(reports: dict[str, DataFrame]) -> DataFrame:
    """The reports of :func:`compare_segments` in one long table.

    Columns: ``report, filter_id, label, counts, value`` - the report name,
    the segment, the row's label (slot, hour, weekday, continent, page or
    country as text), its count where the report has one, and its share or
    smoothed value.
    """
    def part(name, df, label, counts, value):
        return df.select(
            F.lit(name).alias("report"),
            "filter_id",
            label.cast("string").alias("label"),
            counts.cast("bigint").alias("counts"),
            value.cast("double").alias("value"),
        )

    nul = F.lit(None)
    r = reports
    parts = [
        part("hit_counts", r["hit_counts"], F.col("segment"), F.col("hits"), nul),
        part("time_of_day_profile", r["time_of_day_profile"], F.col("label"), F.col("counts"), F.col("relative_frequency")),
        part("traffic_trend", r["traffic_trend"], F.date_format("date", "yyyy-MM-dd HH:mm:ss"), nul, F.col("relative_counts")),
        part("weekday_share", r["weekday_share"], F.col("label"), F.col("counts"), F.col("fraction")),
        part("continent_share", r["continent_share"], F.col("continent"), F.col("counts"), F.col("fraction")),
        part("page_popularity", r["page_popularity"], F.col("page_name"), F.col("counts"), F.col("frequency")),
        part("top_countries", r["top_countries"], F.col("country"), nul, F.col("share")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_option_effects(views: DataFrame, filters: DataFrame) -> DataFrame:
    """Views per segment as saved, with exact values, with the whole end day, and with both.

    The segments of the four rules are matched at once.
    """
    valid = segment_specs(filters)
    options = {"hits": (False, False), "hits_exact": (True, False), "hits_whole_day": (False, True), "hits_both": (True, True)}
    specs = [
        segment_specs(filters, *chosen).join(valid.select("filter_id"), "filter_id", "left_semi").withColumn("request_no", F.lit(i).cast("long"))
        for i, chosen in enumerate(options.values())
    ]
    counts = segment_views(views, reduce(DataFrame.unionByName, specs)).counts()
    sizes = counts.groupBy("filter_id").agg(
        *(F.sum(F.when(F.col("request_no") == i, F.col("n"))).alias(name) for i, name in enumerate(options)))
    hits = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in options]
    return valid.select("filter_id").join(sizes, "filter_id", "left").select("filter_id", *hits)


def hits_when_saved(views: DataFrame, filters: DataFrame) -> DataFrame:
    """Views per segment at the time it was saved, those that were late then, and all.

    ``views`` need ``arrived_at``. Late views are those of a time before the
    segment was saved that arrived after it.
    """
    specs = segment_specs(filters)
    saved = filters.select("filter_id", F.col("saved_at").cast("timestamp_ntz").alias("saved_at"))
    matched = match_segments(views, specs, time_in_range("time")).join(saved, "filter_id")
    arrived = F.col("arrived_at") <= F.col("saved_at")
    counts = {
        "hits_then": F.count_if(arrived),
        "late_hits": F.count_if(~arrived & (F.col("time") <= F.col("saved_at"))),
        "hits_now": F.count("*"),
    }
    found = matched.groupBy("filter_id").agg(*(count.alias(name) for name, count in counts.items()))
    hits = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts]
    return specs.select("filter_id").join(found, "filter_id", "left").select("filter_id", *hits)


# Jobs over the input folder ------------------------------------------------


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid segments, persisted: matching reads them once per dimension."""
    return segment_specs(inputs.segment_filters(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)


def _cells(spark: SparkSession, folder: str) -> tuple[SegmentViews, DataFrame]:
    specs = _specs(spark, folder)
    return matched_cells(inputs.page_views(spark, folder), specs), specs


def validate_segment_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_filters(inputs.segment_filters(spark, folder))


def segment_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_members(inputs.page_views(spark, folder), _specs(spark, folder))


def segment_hit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, specs = _cells(spark, folder)
    return segment_hit_counts(cells, specs)


def time_of_day_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_of_day_profile(_cells(spark, folder)[0])


def traffic_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_trend(_cells(spark, folder)[0])


def weekday_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_share(_cells(spark, folder)[0])


def continent_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_share(_cells(spark, folder)[0])


def page_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_popularity(_cells(spark, folder)[0])


def top_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries(_cells(spark, folder)[0])


def segment_label_union_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_label_union(_cells(spark, folder)[0])


def segment_overlap_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, specs = _cells(spark, folder)
    return segment_overlap_counts(cells, specs)


def segment_daily_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_daily_views(_cells(spark, folder)[0])


def approx_segment_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_segment_visitors(inputs.page_views(spark, folder), _specs(spark, folder))


def segment_weekly_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each saved segment's visitors that come back in the following week."""
    return weekly_retention(inputs.page_views(spark, folder), _specs(spark, folder))


def compare_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved request's hit counts and six reports, in long form."""
    views = inputs.page_views(spark, folder)
    return compare_segments_long(compare_segments(views, _specs(spark, folder)))


def filter_option_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each saved segment's size changes with exact values and a whole end day."""
    return filter_option_effects(inputs.page_views(spark, folder), inputs.segment_filters(spark, folder))


def segment_hits_when_saved_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved segment's size when it was saved and now; the first line to arrive counts for each request."""
    times = inputs.log_files(spark, folder).groupBy("file_name").agg(F.min("modified_at").cast("timestamp_ntz").alias("arrived_at"))
    lines = valid_request_lines(inputs.classified_lines(spark, folder)).join(times, "file_name", "left")
    lines = lines.withColumn("rec", F.col("rec").withField("arrived_at", F.col("arrived_at")))
    order = [F.asc_nulls_last("arrived_at"), "file_name", "line_no"]
    shared_work_dir(spark)
    views = page_view_fields(first_requests(lines, order, ["arrived_at"]), ["arrived_at"]).where("arrived_at IS NOT NULL").checkpoint()
    return hits_when_saved(enrich_with_geo(views, inputs.geo_networks(spark, folder)), inputs.segment_filters(spark, folder))
