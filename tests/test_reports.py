"""Sketch-based reports stay within their error bounds; exact reports are checked elsewhere."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from freshviews.functions.time import utc_date, utc_floor
from freshviews.jobs import reports


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = reports.approx_distinct_symbols_per_hour(spark, sf001)
    ticks = spark.read.parquet(f"{sf001}/ticker.parquet").where("symbol IS NOT NULL AND event_time IS NOT NULL")
    exact = ticks.groupBy(utc_floor("event_time", 3600).alias("hour_start")).agg(
        F.countDistinct("symbol").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, "hour_start", "full_outer").collect()
    assert joined
    for r in joined:
        assert r.n_rows == r.n
        assert abs(r.approx_symbols - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_bounds(spark, sf001):
    got = {r.event_date: r for r in reports.approx_change_quantiles(spark, sf001).collect()}
    ticks = spark.read.parquet(f"{sf001}/ticker.parquet").where(
        "event_time IS NOT NULL AND price_change_pct IS NOT NULL AND NOT isnan(price_change_pct)")
    values = {}
    for r in ticks.select(utc_date("event_time").alias("d"), F.abs("price_change_pct").alias("v")).collect():
        values.setdefault(r.d, []).append(r.v)
    assert set(values) == set(got)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[day]
        assert row.n_values == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
