"""Jobs over the tick table: the movers model, its measures and the table's health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.operators.keys import md5_bucket
from freshviews.plans import movers as model
from freshviews.sources.tables import TICKER, read_table


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TICKER)


def top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most volatile ticks with enough volume; a symbol may repeat."""
    return model.top_movers(_ticks(spark, base_dir))


def top_movers_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most volatile symbols judged by their newest tick."""
    return model.top_movers_current(_ticks(spark, base_dir))


def filter_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks passing the strict change and volume bounds."""
    return model.filter_movers(_ticks(spark, base_dir))


def ticker_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tick range, range percentage and volume in millions."""
    return model.ticker_ranges(_ticks(spark, base_dir))


def ticker_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the tick table: the ingest's health check."""
    return _ticks(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def latest_tick_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest tick of each symbol."""
    return model.latest_tick_per_symbol(_ticks(spark, base_dir))


def key_bucket(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Each symbol's stable MD5 bucket among ``n`` and its row count.

    Rows are counted per symbol first, so the hash runs once per symbol.
    """
    counts = (_ticks(spark, base_dir).where(F.col("symbol").isNotNull())
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.select("symbol", md5_bucket("symbol", n).alias("bucket"), "n_rows")


def check_key_unique_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """(symbol, event_time) keys held by more than one row, with their row and commit counts."""
    per_commit = (_ticks(spark, base_dir).groupBy("symbol", "event_time", "commit_id")
                  .agg(F.count(F.lit(1)).alias("c")))
    return (per_commit.groupBy("symbol", "event_time")
            .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_commits"))
            .where(F.col("n") > 1))


_MOVER = "abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000 AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h)"
_MEASURES = """round(high_24h - low_24h, 4) AS range_24h,
       round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1000000, 2) AS volume_usdt_m"""
_NEWEST = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS LAST,
      commit_id DESC NULLS LAST, quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST) AS rn
  FROM ticker WHERE symbol IS NOT NULL) WHERE rn = 1"""

TOP_MOVERS_SQL = f"""
SELECT symbol, last_price, price_change_pct, high_24h, low_24h, {_MEASURES}, num_trades_24h, event_time
FROM ticker WHERE {_MOVER}
ORDER BY abs(price_change_pct) DESC, symbol ASC NULLS LAST, event_time ASC NULLS LAST LIMIT 50
"""

TOP_MOVERS_CURRENT_SQL = f"""
SELECT symbol, last_price, price_change_pct, high_24h, low_24h, {_MEASURES}, num_trades_24h, event_time
FROM ({_NEWEST}) WHERE {_MOVER}
ORDER BY abs(price_change_pct) DESC, symbol ASC LIMIT 50
"""

FILTER_MOVERS_SQL = f"SELECT * FROM ticker WHERE {_MOVER}"

TICKER_RANGES_SQL = f"SELECT symbol, event_time, commit_id, {_MEASURES} FROM ticker"

TICKER_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM ticker"

LATEST_TICK_PER_SYMBOL_SQL = _NEWEST

KEY_BUCKET_SQL = """
SELECT symbol, CAST(('0x' || substr(md5(symbol), 1, 8))::UBIGINT % 16 AS INTEGER) AS bucket,
       count(*) AS n_rows
FROM ticker WHERE symbol IS NOT NULL GROUP BY symbol
"""

CHECK_KEY_UNIQUE_TICKER_SQL = """
SELECT symbol, event_time, count(*) AS n, count(DISTINCT commit_id) AS n_commits
FROM ticker GROUP BY symbol, event_time HAVING count(*) > 1
"""
