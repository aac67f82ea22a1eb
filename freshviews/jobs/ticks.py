"""Jobs joining ticks to their dimensions and reading the tick table by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.functions.ticker import is_mover
from freshviews.operators.joins import anti_join
from freshviews.plans import ticks as model
from freshviews.sources import versions
from freshviews.sources.tables import EXCHANGES, SYMBOLS_META, TICKER, read_table

COLD_VERSION = 1248


def _t(spark, base_dir, name=TICKER):
    return read_table(spark, base_dir, name)


def left_exchange_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick with its exchange name, null when unknown or missing."""
    return model.with_exchange(model.slim(_t(spark, base_dir)), _t(spark, base_dir, EXCHANGES))


def ticks_with_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks whose symbol has a metadata row."""
    return model.ticks_with_meta(model.slim(_t(spark, base_dir)), _t(spark, base_dir, SYMBOLS_META))


def ticks_without_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks whose symbol has no metadata row (the rows an inner join loses)."""
    return model.ticks_without_meta(model.slim(_t(spark, base_dir)), _t(spark, base_dir, SYMBOLS_META))


def denorm_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated ticks LEFT-joined to exchanges and INNER-joined to metadata."""
    return model.denorm_ticker(_t(spark, base_dir), _t(spark, base_dir, EXCHANGES),
                               _t(spark, base_dir, SYMBOLS_META))


def exchange_tick_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's ticks per exchange."""
    return model.exchange_tick_share(_t(spark, base_dir), _t(spark, base_dir, EXCHANGES))


def cold_ticks_not_in_hot(spark: SparkSession, base_dir: str, after: int = COLD_VERSION) -> DataFrame:
    """Cold tick rows whose (symbol, event_time) does not reappear in the hot delta (null-safe)."""
    ticks = _t(spark, base_dir)
    cold = model.slim(versions.as_of(ticks, after))
    hot_keys = versions.appended(ticks, after).select("symbol", "event_time").distinct()
    return anti_join(cold, hot_keys, ["symbol", "event_time"], null_safe=True)


def union_hot_cold(spark: SparkSession, base_dir: str, after: int = COLD_VERSION) -> DataFrame:
    """Mover rows of both sides, labelled cold or hot, duplicates kept.

    One scan labels each row by its commit instead of scanning twice and
    concatenating.
    """
    movers = _t(spark, base_dir).where(is_mover())
    side = F.when(F.col("commit_id") <= F.lit(after), "cold").otherwise("hot")
    return movers.select(side.alias("side"), "symbol", "event_time", "price_change_pct",
                         "quote_volume_24h", "commit_id")


def ticker_as_of(spark: SparkSession, base_dir: str, version: int = COLD_VERSION) -> DataFrame:
    """The tick table as it was after ``version``."""
    return versions.as_of(_t(spark, base_dir), version)


def ticker_appended_since(spark: SparkSession, base_dir: str, after: int = COLD_VERSION,
                          upto: int | None = None) -> DataFrame:
    """Exactly the ticks committed after ``after`` (and up to ``upto``)."""
    return versions.appended(_t(spark, base_dir), after, upto)


def ticker_since_time(spark: SparkSession, base_dir: str, after: int = COLD_VERSION) -> DataFrame:
    """Ticks later than the commit time of ``after``; misses late rows by design."""
    return versions.since_time(_t(spark, base_dir), after)


def commit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tick table's commits, newest first."""
    return versions.commit_history(_t(spark, base_dir))


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tick table's data files with row counts per adding commit."""
    return versions.file_inventory(_t(spark, base_dir))


_SLIM = "symbol, event_time, last_price, price_change_pct, quote_volume_24h, exchange_id, commit_id"

LEFT_EXCHANGE_JOIN_SQL = f"""
SELECT t.symbol, t.event_time, t.last_price, t.price_change_pct, t.quote_volume_24h, t.exchange_id,
       t.commit_id, e.exchange_name
FROM ticker t LEFT JOIN exchanges e ON t.exchange_id = e.id
"""

TICKS_WITH_META_SQL = f"SELECT {_SLIM} FROM ticker WHERE symbol IN (SELECT symbol FROM symbols_meta)"

TICKS_WITHOUT_META_SQL = f"""
SELECT {_SLIM} FROM ticker t
WHERE NOT EXISTS (SELECT 1 FROM symbols_meta m WHERE m.symbol = t.symbol)
"""

DENORM_TICKER_SQL = """
WITH facts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY commit_id DESC NULLS LAST,
        quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST, price_change DESC NULLS LAST,
        price_change_pct DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST,
        base_volume_24h DESC NULLS LAST, num_trades_24h DESC NULLS LAST, exchange_id DESC NULLS LAST,
        committed_at DESC NULLS LAST) AS rn
    FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1)
SELECT f.symbol, f.event_time, f.last_price, f.price_change_pct, f.quote_volume_24h, f.exchange_id,
       f.commit_id, e.exchange_name, m.base_asset, m.quote_asset
FROM facts f LEFT JOIN exchanges e ON f.exchange_id = e.id JOIN symbols_meta m ON f.symbol = m.symbol
"""

EXCHANGE_TICK_SHARE_SQL = """
WITH c AS (
  SELECT CAST(t.event_time AS DATE) AS event_date, e.exchange_name, count(*) AS n_ticks
  FROM ticker t LEFT JOIN exchanges e ON t.exchange_id = e.id
  WHERE t.event_time IS NOT NULL GROUP BY ALL)
SELECT event_date, exchange_name, n_ticks, n_ticks / sum(n_ticks) OVER (PARTITION BY event_date) AS share
FROM c
"""

COLD_TICKS_NOT_IN_HOT_SQL = f"""
SELECT {_SLIM} FROM ticker c WHERE c.commit_id <= 1248 AND NOT EXISTS (
  SELECT 1 FROM ticker h WHERE h.commit_id > 1248
    AND h.symbol IS NOT DISTINCT FROM c.symbol AND h.event_time IS NOT DISTINCT FROM c.event_time)
"""

UNION_HOT_COLD_SQL = """
SELECT CASE WHEN commit_id <= 1248 THEN 'cold' ELSE 'hot' END AS side, symbol, event_time,
       price_change_pct, quote_volume_24h, commit_id
FROM ticker
WHERE abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000
  AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h)
"""

TICKER_AS_OF_SQL = "SELECT * FROM ticker WHERE commit_id <= 1248"

TICKER_APPENDED_SINCE_SQL = "SELECT * FROM ticker WHERE commit_id > 1248"

TICKER_SINCE_TIME_SQL = """
SELECT * FROM ticker WHERE event_time > (SELECT max(committed_at) FROM ticker WHERE commit_id <= 1248)
"""

COMMIT_HISTORY_SQL = """
SELECT commit_id, lag(commit_id) OVER (ORDER BY commit_id) AS parent_id, committed_at,
       'append' AS operation, rows_added
FROM (SELECT commit_id, max(committed_at) AS committed_at, count(*) AS rows_added
      FROM ticker GROUP BY commit_id)
ORDER BY commit_id DESC
"""


def symbol_listing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol with metadata: ticks before its listing time and ticks while its status is BREAK.

    Ticks are counted per symbol first (combined map-side), so the join with
    the metadata runs over one row per symbol and time-ordered counts.
    """
    ticks = _t(spark, base_dir).where(F.col("symbol").isNotNull())
    meta = _t(spark, base_dir, SYMBOLS_META).select("symbol", "status", "listed_at")
    joined = ticks.select("symbol", "event_time").join(meta, "symbol", "inner")
    return joined.groupBy("symbol", "status", "listed_at").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_if(F.col("event_time") < F.col("listed_at")).alias("n_before_listing"),
        F.count_if(F.col("status") == "BREAK").alias("n_during_break"))


SYMBOL_LISTING_GAPS_SQL = """
SELECT t.symbol, m.status, m.listed_at, count(*) AS n_ticks,
       count(*) FILTER (WHERE t.event_time < m.listed_at) AS n_before_listing,
       count(*) FILTER (WHERE m.status = 'BREAK') AS n_during_break
FROM ticker t JOIN symbols_meta m ON t.symbol = m.symbol
GROUP BY t.symbol, m.status, m.listed_at
"""
