"""Request-URI and client-address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page name is the last non-empty path part, with an optional final slash.
PAGE_NAME_PATTERN = r"/([^/]+)/?$"


def is_page_path(uri: Column) -> Column:
    """A URI can be a page when it ends in '/', query string included."""
    return uri.endswith("/")


def extract_page_name(uri: Column) -> Column:
    """Group 1 of ``/([^/]+)/?$`` on the whole URI, else ``home``.

    No decoding or case folding: ``/Blog/X/`` and ``/blog/x/`` differ.
    """
    return F.coalesce(F.nullif(F.regexp_extract(uri, PAGE_NAME_PATTERN, 1), F.lit("")), F.lit("home"))


def first_forwarded_addr(forwarded_for: Column) -> Column:
    """First comma-separated part of X-Forwarded-For without surrounding spaces."""
    return F.trim(F.substring_index(forwarded_for, ",", 1))


def referring_host(referer: Column) -> Column:
    """The host that a referer names, in lower case and without user and port.

    ``direct`` without a referer, ``unknown`` for text that names no host.
    """
    authority = F.regexp_extract(referer, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", ""))
    missing = referer.isNull() | referer.isin("", "-")
    return F.when(missing, F.lit("direct")).otherwise(F.coalesce(F.nullif(host, F.lit("")), F.lit("unknown")))
