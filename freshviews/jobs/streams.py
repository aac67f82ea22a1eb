"""Stream jobs over the tick table: deduplication, upserted state, replay-safe writes,
event-time windows and watermarks.

The offline source is the tick table read as a file stream; on a cluster the
same transformations run on the broker stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.jobs.merges import COLD_TICK_VERSION
from freshviews.plans import movers as mv
from freshviews.plans import windows as win
from freshviews.session import new_run_dir
from freshviews.sources.sinks import balanced_for_write, overwrite_batch
from freshviews.sources.tables import TICKER, read_table, table_path
from freshviews.streaming import bucketed, stateful
from freshviews.streaming.ingest import parquet_stream
from freshviews.streaming.replay import replay_commits

STATE_BUCKETS = 16
COLD_STATE_VERSION = 1328

TICK_COLUMNS = ("symbol", "last_price", "price_change", "price_change_pct", "high_24h", "low_24h",
                "base_volume_24h", "quote_volume_24h", "num_trades_24h", "event_time", "exchange_id", "commit_id",
                "committed_at")


def tick_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick table read as a stream."""
    schema = read_table(spark, base_dir, TICKER).schema
    return parquet_stream(spark, table_path(base_dir, TICKER), schema, max_files_per_trigger)


def dedup_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ticks, keeping the first arrival of each (symbol, event_time)."""
    run = new_run_dir(spark, "dedup-ticks")
    q = stateful.start_dedup(tick_stream(spark, base_dir), f"{run}/ticks", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/ticks").select(
        "symbol", "event_time", *[c for c in TICK_COLUMNS if c not in ("symbol", "event_time")])


def upsert_symbol_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ticks into a latest-tick-per-symbol state table, upserted per micro-batch."""
    run = new_run_dir(spark, "symbol-state")
    stream = tick_stream(spark, base_dir).where(F.col("symbol").isNotNull())
    q = stateful.start_upsert(stream, f"{run}/state", f"{run}/checkpoint", ["symbol"], mv.NEWEST_ORDER)
    q.awaitTermination()
    return stateful.read_latest_state(spark, f"{run}/state").select(*TICK_COLUMNS)


def idempotent_batch_write(spark: SparkSession, base_dir: str, replay_after: int = COLD_TICK_VERSION) -> DataFrame:
    """Write every commit as its own batch partition, then replay the commits after ``replay_after``.

    The replay overwrites those batches' partitions, so the sink still equals
    the input table.
    """
    run = new_run_dir(spark, "batch-sink")
    ticks = read_table(spark, base_dir, TICKER)
    sink = f"{run}/ticks"

    def write(batch: DataFrame) -> None:
        (balanced_for_write(batch, "commit_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("commit_id").parquet(sink))

    write(ticks)
    write(ticks.where(F.col("commit_id") > F.lit(replay_after)))
    # An explicit schema keeps the partition column's type (inference would read it as int).
    return spark.read.schema(ticks.schema).parquet(sink).select(*TICK_COLUMNS)


def write_stream_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """``foreachBatch`` writer keyed by the micro-batch id (replays replace the batch)."""
    overwrite_batch(batch, path, batch_id)


def ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars per symbol, emitted by a checkpointed streaming aggregation."""
    run = new_run_dir(spark, "ohlcv")
    bars = win.ohlcv_bars(tick_stream(spark, base_dir))
    q = stateful.start_changelog(bars, f"{run}/bars", f"{run}/checkpoint")
    q.awaitTermination()
    return stateful.read_changelog(spark, f"{run}/bars", ["symbol", "window_start"])


def sliding_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol statistics over one-hour windows sliding every 15 minutes, from a checkpointed stream."""
    run = new_run_dir(spark, "sliding-windows")
    stats = win.sliding_window_stats(tick_stream(spark, base_dir))
    stateful.start_changelog(stats, f"{run}/stats", f"{run}/checkpoint").awaitTermination()
    return stateful.read_changelog(spark, f"{run}/stats", ["symbol", "window_start"])


def session_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol activity sessions closed by a 30-minute gap, from a checkpointed stream.

    A late tick can join two sessions, so each micro-batch writes all of them.
    """
    run = new_run_dir(spark, "sessions")
    sessions = win.session_window_stream(tick_stream(spark, base_dir))
    stateful.start_changelog(sessions, f"{run}/sessions", f"{run}/checkpoint", mode="complete").awaitTermination()
    return stateful.read_latest_state(spark, f"{run}/sessions")


def rolling_vwap_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tick, the symbol's VWAP and volatility over the hour ending at the tick."""
    return win.rolling_vwap_volatility(read_table(spark, base_dir, TICKER))


def late_data_watermark(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Ticks per symbol per 15 minutes, dropping rows an hour older than earlier commits' newest.

    The stream gets the commits in order, in as many portions as there are
    ``runs``, and stops and resumes from its checkpoint in between.
    """
    run, ticks = new_run_dir(spark, "late-data"), read_table(spark, base_dir, TICKER)
    first, last = ticks.agg(F.min("commit_id"), F.max("commit_id")).first()
    bounds = sorted({first + (last - first) * i // runs for i in range(1, runs + 1)}) if last is not None else []

    def start():
        stream = parquet_stream(spark, f"{run}/arrived", ticks.schema)
        return stateful.start_watermark_counts(stream, f"{run}/windows", f"{run}/checkpoint", win.WATERMARK_DELAY_SECONDS)

    replay_commits(ticks, f"{run}/arrived", bounds, start)
    return stateful.read_watermark_counts(spark, f"{run}/windows") if bounds else win.late_data_counts(ticks)


def bucketed_symbol_state(spark: SparkSession, base_dir: str, first_upto: int = COLD_STATE_VERSION) -> DataFrame:
    """Keep the latest tick per symbol in 16 buckets; each micro-batch rewrites only the buckets that it changes.

    The first micro-batch has all commits up to ``first_upto``, then each commit
    is one of its own. Returns, for each of them and each bucket, its symbols,
    how many of them changed, and whether the bucket was rewritten.
    """
    run, ticks = new_run_dir(spark, "bucketed-state"), read_table(spark, base_dir, TICKER)
    later = ticks.where(F.col("commit_id") > first_upto).select("commit_id").distinct().orderBy("commit_id")
    bounds = [first_upto, *(r[0] for r in later.collect())]

    def start():
        stream = parquet_stream(spark, f"{run}/arrived", ticks.schema).where(F.col("symbol").isNotNull())
        return bucketed.start_bucketed_upsert(stream, run, ["symbol"], mv.NEWEST_ORDER, STATE_BUCKETS)

    replay_commits(ticks, f"{run}/arrived", bounds, start)
    return bucketed.bucket_history(spark, run, STATE_BUCKETS).join(
        F.broadcast(spark.createDataFrame(list(enumerate(bounds)), "batch_id long, version long")), "batch_id").select(
        "version", "bucket", "n_symbols", "n_changed", "rewritten")


DEDUP_TICKS_SQL = """
SELECT symbol, event_time, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
       quote_volume_24h, num_trades_24h, exchange_id, commit_id, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY commit_id ASC,
      quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST, price_change DESC NULLS LAST,
      price_change_pct DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST,
      base_volume_24h DESC NULLS LAST, num_trades_24h DESC NULLS LAST, exchange_id DESC NULLS LAST) AS rn
  FROM ticker) WHERE rn = 1
"""

UPSERT_SYMBOL_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS LAST,
      commit_id DESC NULLS LAST, quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST) AS rn
  FROM ticker WHERE symbol IS NOT NULL) WHERE rn = 1
"""

IDEMPOTENT_BATCH_WRITE_SQL = "SELECT * FROM ticker"

OHLCV_BARS_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       arg_min(last_price, (epoch_us(event_time), commit_id, last_price)) AS open, max(last_price) AS high,
       min(last_price) AS low, arg_max(last_price, (epoch_us(event_time), commit_id, last_price)) AS close,
       sum(1 + coalesce(num_trades_24h % 10, 0))::BIGINT AS volume, count(*) AS n_ticks
FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND last_price IS NOT NULL AND NOT isnan(last_price)
GROUP BY ALL
"""

SLIDING_WINDOW_STATS_SQL = """
WITH t AS (SELECT * FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT t.*, time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL (15 * k) MINUTE AS window_start
      FROM t, range(4) r(k))
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_ticks,
       avg(CASE WHEN NOT isnan(last_price) THEN last_price END) AS avg_last_price,
       max(abs(price_change_pct)) AS max_abs_change_pct
FROM w GROUP BY ALL
"""

SESSION_WINDOW_STATS_SQL = """
WITH t AS (SELECT symbol, event_time, CASE WHEN NOT isnan(last_price) THEN last_price END AS p
           FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL),
ts AS (SELECT DISTINCT symbol, event_time FROM t),
g AS (SELECT symbol, event_time,
             CASE WHEN lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) >= INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session FROM ts),
s AS (SELECT symbol, event_time,
             sum(new_session) OVER (PARTITION BY symbol ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT symbol, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_ticks, min(p) AS min_last_price, max(p) AS max_last_price
FROM t JOIN s USING (symbol, event_time) GROUP BY symbol, sid
"""

ROLLING_VWAP_VOLATILITY_SQL = """
WITH t AS (SELECT symbol, event_time, commit_id, last_price, 1 + coalesce(num_trades_24h % 10, 0) AS v
           FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND last_price IS NOT NULL
             AND NOT isnan(last_price))
SELECT symbol, event_time, commit_id, last_price,
       sum(last_price * v) OVER w / sum(v) OVER w AS vwap, stddev_samp(last_price) OVER w AS volatility,
       count(*) OVER w AS n_in_horizon
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY event_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

LATE_DATA_WATERMARK_SQL = """
WITH t AS (SELECT * FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT commit_id, max(event_time) AS mx FROM t GROUP BY commit_id),
wm AS (SELECT commit_id, max(mx) OVER (ORDER BY commit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         - INTERVAL 1 HOUR AS watermark FROM c)
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(*) AS n_ticks
FROM t JOIN wm USING (commit_id) WHERE watermark IS NULL OR event_time >= watermark
GROUP BY ALL
"""
