"""Report jobs over the topic and the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshviews.plans import reports as rp
from freshviews.sources.tables import TICKER, TICKER_MESSAGES, read_table


def message_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour: messages, undecodable and late ones, the worst lag and distinct symbols."""
    return rp.message_lag_report(read_table(spark, base_dir, TICKER_MESSAGES))


def approx_distinct_symbols_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct symbols per hour with a sketch, cheap over the whole history."""
    return rp.approx_distinct_symbols_per_hour(read_table(spark, base_dir, TICKER))


def approx_change_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily quantiles of the absolute 24-hour change."""
    return rp.approx_change_quantiles(read_table(spark, base_dir, TICKER))


def _messages_sql() -> str:
    from freshviews.jobs.ingest import _MSG

    return _MSG


MESSAGE_LAG_REPORT_SQL = _messages_sql() + """
SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (WHERE event_time IS NULL) AS n_undecodable,
       count(*) FILTER (WHERE broker_ts - event_time > INTERVAL 15 MINUTE) AS n_late,
       max(floor((epoch_us(broker_ts) - epoch_us(event_time)) / 1000000))::BIGINT AS max_lag_seconds,
       count(DISTINCT symbol) AS n_symbols
FROM d GROUP BY ALL
"""
