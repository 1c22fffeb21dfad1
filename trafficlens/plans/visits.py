"""Reports on visits: sessions, the ways through the site, and pages read together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import referring_host
from trafficlens.operators.dedupe import first_requests
from trafficlens.operators.pageviews import page_view_fields
from trafficlens.operators.parse import classify_lines, valid_request_lines
from trafficlens.operators.sessions import count_transitions, has_visitor, relate_pages, session_views, summarize_sessions
from trafficlens.plans import inputs
from trafficlens.plans.pages import without_ignored_pages
from trafficlens.session import shared_work_dir

USER_AGENT = "http_user_agent"
CRAWLER_WORDS = ["bot", "crawler", "spider"]


def is_crawler(user_agent: Column) -> Column:
    """Whether a user agent names itself a crawler, in any case; a missing one doesn't."""
    return F.coalesce(F.lower(user_agent).rlike("|".join(CRAWLER_WORDS)), F.lit(False))


def crawler_views_by_page(views: DataFrame) -> DataFrame:
    """Per page of ``views`` (page_name, is_crawler): all views, those by crawlers, and the share of all readers' views."""
    pages = views.groupBy("page_name").agg(F.count("*").alias("views"), F.count_if("is_crawler").alias("crawler_views"))
    readers = F.col("views") - F.col("crawler_views")
    total = pages.select(F.sum(readers)).scalar()
    return pages.select("page_name", "views", "crawler_views", F.try_divide(readers, total).alias("reader_share"))


def traffic_sources(views: DataFrame, own_host: str) -> DataFrame:
    """Views and visitors per source and page of ``views`` (http_referer, page_name, addr).

    A source is the referring host; ``internal`` stands for the own one,
    ``direct`` for none and ``unknown`` for a referer without a host.
    """
    host = referring_host(F.col("http_referer"))
    source = F.when(host == own_host.lower(), F.lit("internal")).otherwise(host)
    visitor = F.when(has_visitor(F.col("addr")), F.col("addr"))
    return views.groupBy(source.alias("source"), "page_name").agg(
        F.count("*").alias("views"), F.countDistinct(visitor).alias("visitors"))


# Jobs over the input folder ------------------------------------------------


def _views_with_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Page views without geography, with ``is_crawler``; written once, as the reports read them several times."""
    lines = classify_lines(inputs.log_lines(spark, folder), more_fields=[USER_AGENT])
    access = first_requests(valid_request_lines(lines), more_fields=[USER_AGENT])
    shared_work_dir(spark)
    fields = page_view_fields(access, [USER_AGENT])
    return fields.withColumn("is_crawler", is_crawler(F.col(USER_AGENT))).drop(USER_AGENT, "connection").checkpoint()


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    shared_work_dir(spark)
    return session_views(page_view_fields(inputs.access_log(spark, folder)).drop("connection").checkpoint())


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's page views, grouped into visits."""
    return summarize_sessions(_sessions(spark, folder))


def page_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which page visitors view after each page, and how often."""
    return count_transitions(_sessions(spark, folder))


def related_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five pages that readers most often view in the same visits as a page; crawlers and ignored pages are left out."""
    views = without_ignored_pages(_views_with_agent(spark, folder).where(~F.col("is_crawler")))
    return relate_pages(session_views(views.drop("is_crawler")))


def crawler_views_by_page_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each page's popularity is crawler traffic."""
    return crawler_views_by_page(_views_with_agent(spark, folder))


def traffic_sources_job(spark: SparkSession, folder: str, own_host: str = "notes.example.com") -> DataFrame:
    """Where the readers of each page come from."""
    return traffic_sources(page_view_fields(inputs.access_log(spark, folder), ["http_referer"]), own_host)
