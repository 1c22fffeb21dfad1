"""What a request limit per client address would have refused.

A request is refused if the address has had ``most`` requests accepted in less
than ``window`` before it. Whether a request is accepted depends on those
before it, but only back to the address's last pause of a whole ``window``. So
an address's requests are parted at its pauses, and only parts with more than
``most`` requests are followed one by one.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.sessions import session_views

PART = ["addr", "session_start"]


def refused_requests(parts: DataFrame, most: int, window: dt.timedelta) -> DataFrame:
    """``addr`` and ``is_page`` of the refused ones among requests with their part.

    The rows of a part are read in order from a sorted partition. Only the last
    accepted times are held, so a part may be of any length.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, accepted = None, deque(maxlen=most)
        for batch in batches:
            refused = []
            for addr, start, time in zip(batch["addr"], batch["session_start"], batch["time"]):
                if (addr, start) != part:
                    part = addr, start
                    accepted.clear()
                refused.append(len(accepted) == most and time - accepted[0] < window)
                if not refused[-1]:
                    accepted.append(time)
            yield batch.loc[refused, ["addr", "is_page"]]

    ordered = parts.repartition(*PART).sortWithinPartitions(*PART, "time", "request_id")
    return ordered.select(*PART, "time", "is_page").mapInPandas(follow, "addr string, is_page boolean")


def rate_limit_effects(requests: DataFrame, most: int, window: dt.timedelta) -> DataFrame:
    """Per address of ``requests`` (addr, time, request_id, is_page): all requests, refused ones, and pages among these.

    Requests of one time are taken in the order of their ids. Requests without
    an address are left out. ``requests`` is read several times.
    """
    if most < 1:
        raise ValueError("a limit must let at least one request pass")
    named = requests.select("addr", "time", "request_id", "is_page", F.lit("").alias("page_name"))
    parts = session_views(named, window - dt.timedelta(microseconds=1)).drop("page_name", "previous_page")
    busy = parts.groupBy(*PART).agg(F.count("*").alias("n")).where(F.col("n") > most).drop("n")
    refused = refused_requests(parts.join(busy, PART, "left_semi"), most, window)
    counts = refused.groupBy("addr").agg(F.count("*").alias("refused"), F.count_if("is_page").alias("refused_pages"))
    every = parts.groupBy("addr").agg(F.count("*").alias("requests"))
    none = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return every.join(counts, "addr", "left").select("addr", "requests", none("refused"), none("refused_pages"))
