import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from trafficlens.plans.pages import hourly_view_counts, rolling_week_mean


def test_gap_fill_orders_and_fills(spark):
    views = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 3, 0),), (dt.datetime(2024, 1, 1, 0, 10),), (dt.datetime(2024, 1, 1, 0, 20),)], "time timestamp_ntz"
    ).withColumn("hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))
    got = [(r.hour.hour, r.counts) for r in hourly_view_counts(views).collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]


@pytest.mark.parametrize("dense", [False, True])
def test_week_mean_excludes_current_and_week_old_hour(spark, dense):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=i), i) for i in range(400)], "hour timestamp_ntz, counts bigint")
    got = {r.hour: r.rolling_mean for r in rolling_week_mean(df, [], "hour", dense=dense).collect()}
    at = lambda i: got[base + dt.timedelta(hours=i)]
    assert at(0) == 0 and at(1) == 0 and at(167) == 83 and at(300) == 216
