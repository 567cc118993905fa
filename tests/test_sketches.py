"""Approximate daily distinct counts stay within the allowed error of the exact counts."""

import os

from pyspark.sql import functions as F

from arpledger.functions.timeutil import utc_date
from arpledger.plans import analytics, frames


def test_daily_distinct_estimates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {(r.ifname, r.day): (r.macs, r.addresses) for r in analytics.approx_daily_macs(spark, data_dir).collect()}
    obs = frames.observations(spark, data_dir).withColumn("day", utc_date(F.col("ts")))
    exact = obs.groupBy("ifname", "day").agg(F.countDistinct("hwaddr").alias("m"),
                                             F.countDistinct("iptype", "ipaddr").alias("a")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        for est, true in zip(approx[(r.ifname, r.day)], (r.m, r.a)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
