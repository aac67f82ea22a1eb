"""Operational reports over the topic and the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.functions.time import MICROS_PER_SECOND, utc_date, utc_floor
from freshviews.sources.messages import decode_ticks

LATE_AFTER_SECONDS = 15 * 60
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def message_lag_report(messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour of broker time: messages, undecodable ones, late ones, worst lag, symbols."""
    d = decode_ticks(messages, keep=("broker_ts",))
    lag_us = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    d = d.select(utc_floor("broker_ts", 3600).alias("hour_start"), "symbol", "event_time", lag_us.alias("lag_us"))
    return d.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("event_time").isNull()).alias("n_undecodable"),
        F.count_if(F.col("lag_us") > F.lit(late_after_seconds * MICROS_PER_SECOND)).alias("n_late"),
        F.max(F.floor(F.col("lag_us") / F.lit(MICROS_PER_SECOND))).cast("long").alias("max_lag_seconds"),
        F.countDistinct("symbol").alias("n_symbols"))


def approx_distinct_symbols_per_hour(ticks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct symbols per UTC hour (HyperLogLog++), with the exact row count."""
    t = ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    return t.groupBy(utc_floor("event_time", 3600).alias("hour_start")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_change_quantiles(ticks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of |24h change| per UTC day."""
    t = ticks.where(F.col("event_time").isNotNull() & F.col("price_change_pct").isNotNull()
                    & ~F.isnan("price_change_pct"))
    q = F.percentile_approx(F.abs("price_change_pct"), [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return out.select("event_date", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
