"""Event-time windows over ticks: bars, sliding and session windows, rolling measures, watermarks.

The aggregations group by the symbol *and* a time bucket, so a hot symbol's
rows spread over many groups and tasks instead of landing in one. The same
functions take a batch DataFrame or a streaming one where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshviews.functions.ticker import trade_volume
from freshviews.functions.time import MICROS_PER_SECOND

BAR_WIDTH = "1 minute"
SLIDING_WIDTH, SLIDING_SLIDE = "1 hour", "15 minutes"
SESSION_GAP_SECONDS = 30 * 60
ROLLING_HORIZON_SECONDS = 60 * 60
WATERMARK_DELAY_SECONDS = 60 * 60
WATERMARK_WINDOW = "15 minutes"


def _priced(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol, an event time and a real last price."""
    return ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
                       & F.col("last_price").isNotNull() & ~F.isnan("last_price"))


def _timed(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())


def real_price(c: str = "last_price") -> Column:
    """The price, with NaN treated as missing."""
    return F.when(~F.isnan(c), F.col(c))


def ohlcv_bars(ticks: DataFrame, width: str = BAR_WIDTH, watermark_delay: str | None = None) -> DataFrame:
    """Open, high, low, close, stand-in volume and tick count per symbol per tumbling window.

    Open is the price of the earliest tick (ties: smaller commit, then smaller
    price), close of the latest (ties: greater commit, then greater price).

    On a stream without ``watermark_delay`` every window stays in state, so
    late rows are always counted; with it (for example ``"2 hours"``) Spark may
    drop windows older than the delay and state stays bounded.
    """
    t = _priced(ticks).withColumn("trade_volume", trade_volume())
    if watermark_delay:
        t = t.withWatermark("event_time", watermark_delay)
    order = F.struct("event_time", "commit_id", "last_price")
    bars = t.groupBy("symbol", F.window("event_time", width).alias("w")).agg(
        F.min_by("last_price", order).alias("open"), F.max("last_price").alias("high"),
        F.min("last_price").alias("low"), F.max_by("last_price", order).alias("close"),
        F.sum("trade_volume").cast("long").alias("volume"), F.count(F.lit(1)).alias("n_ticks"))
    return bars.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "open", "high", "low", "close", "volume", "n_ticks")


def sliding_window_stats(ticks: DataFrame, width: str = SLIDING_WIDTH, slide: str = SLIDING_SLIDE) -> DataFrame:
    """Tick count, mean real price and greatest |change| per symbol over sliding windows."""
    stats = _timed(ticks).groupBy("symbol", F.window("event_time", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.avg(real_price()).alias("avg_last_price"),
        F.max(F.abs("price_change_pct")).alias("max_abs_change_pct"))
    return stats.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "n_ticks", "avg_last_price", "max_abs_change_pct")


def session_window_stream(ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Session statistics with Spark's ``session_window`` (for streams).

    Spark keeps a tick that arrives exactly one gap after the previous one in
    the same session; here a gap of a full ``gap_seconds`` or more starts a new
    one. Timestamps have microsecond precision, so a window gap one microsecond
    shorter gives that rule, and the microsecond is added back to the end.
    """
    gap_us = gap_seconds * MICROS_PER_SECOND - 1
    session = F.session_window("event_time", f"{gap_us} microseconds").alias("s")
    stats = _timed(ticks).groupBy("symbol", session).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.min(real_price()).alias("min_last_price"),
        F.max(real_price()).alias("max_last_price"))
    end = F.timestamp_micros(F.unix_micros(F.col("s.end")) + F.lit(1))
    return stats.select("symbol", F.col("s.start").alias("session_start"), end.alias("session_end"),
                        "n_ticks", "min_last_price", "max_last_price")


def session_window_stats(ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per symbol, sessions of ticks closed by a gap of ``gap_seconds`` or more.

    Ticks are first summarised per (symbol, gap-wide time bucket); two ticks in
    one bucket are less than a gap apart, so a session can only break between
    consecutive non-empty buckets, when the next bucket's first tick is a gap or
    more after the previous bucket's last. The per-symbol window then runs over
    buckets, bounded by the time span, not by the number of ticks.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    t = _timed(ticks).withColumn("__us", F.unix_micros("event_time"))
    buckets = t.groupBy("symbol", F.floor(F.col("__us") / F.lit(gap)).alias("__b")).agg(
        F.min("__us").alias("__first"), F.max("__us").alias("__last"), F.count(F.lit(1)).alias("__n"),
        F.min(real_price()).alias("__min"), F.max(real_price()).alias("__max"))
    w = Window.partitionBy("symbol").orderBy("__b")
    starts = F.coalesce((F.col("__first") - F.lag("__last").over(w)) >= F.lit(gap), F.lit(True))
    numbered = buckets.withColumn("__new", starts.cast("int")).withColumn(
        "__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("symbol", "__sid").agg(
        F.min("__first").alias("__start"), F.max("__last").alias("__end"), F.sum("__n").alias("n_ticks"),
        F.min("__min").alias("min_last_price"), F.max("__max").alias("max_last_price"))
    return sessions.select("symbol", F.timestamp_micros("__start").alias("session_start"),
                           F.timestamp_micros(F.col("__end") + F.lit(gap)).alias("session_end"),
                           F.col("n_ticks").cast("long"), "min_last_price", "max_last_price")


def _running(frame) -> Column:
    """Row count, volume, traded value, mean price and its variance over a window that only grows."""
    price = F.col("last_price")
    return F.struct(F.count(F.lit(1)).over(frame).alias("n"), F.sum("__v").over(frame).alias("v"), F.sum(price * F.col("__v")).over(frame).alias("pv"),
                    F.avg(price).over(frame).alias("mean"), F.var_pop(price).over(frame).alias("var"))


def rolling_vwap_volatility(ticks: DataFrame, horizon_seconds: int = ROLLING_HORIZON_SECONDS) -> DataFrame:
    """Per tick: volume-weighted price, price volatility and row count over the symbol's last horizon.

    The horizon of a tick at ``t`` is ``[t - horizon, t]``, inclusive, the tick's
    repeats included. Time is cut into buckets as wide as the horizon, so a
    horizon is the end of one bucket and the beginning of the next. Both are
    running totals, one backwards and one forwards, and no tick is ever taken out
    of a total: the work grows with the ticks, not with their square, and nothing
    is lost to rounding. A hot symbol is split across its buckets.
    """
    h = horizon_seconds * MICROS_PER_SECOND
    t = _priced(ticks).select("symbol", "event_time", "commit_id", "last_price",
                              trade_volume().alias("__v"), F.unix_micros("event_time").alias("__us"))
    t = t.withColumn("__b", F.floor(F.col("__us") / F.lit(h)))
    bucket = Window.partitionBy("symbol", "__b")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    both = t.withColumn("__since", _running(bucket.orderBy("__us").rangeBetween(*so_far))).withColumn(
        "__until", _running(bucket.orderBy(F.col("__us").desc()).rangeBetween(*so_far)))
    own = both.withColumn("__own", F.lit(True)).withColumn("__until", F.lit(None).cast(both.schema["__until"].dataType))
    # A tick leaves the horizon one horizon later. Until then all ticks from it to its bucket's end are inside.
    leaving = (both.groupBy("symbol", "__b", "__us").agg(F.first("__until").alias("__until"))
               .select("symbol", (F.col("__b") + 1).alias("__b"), (F.col("__us") + h).alias("__us"), "__until", F.lit(False).alias("__own")))
    rows = own.unionByName(leaving, allowMissingColumns=True)
    next_to_leave = F.last("__until", ignorenulls=True).over(bucket.orderBy(F.col("__us").desc()).rangeBetween(*so_far))
    rows = rows.withColumn("__before", next_to_leave).where("__own")
    a, b = F.col("__before"), F.col("__since")
    n_before = F.coalesce(a["n"], F.lit(0))
    n = b["n"] + n_before
    apart = F.coalesce(b["mean"] - a["mean"], F.lit(0.0))
    squares = b["var"] * b["n"] + F.coalesce(a["var"] * a["n"], F.lit(0.0)) + apart * apart * b["n"] * n_before / n
    return rows.select(
        "symbol", "event_time", "commit_id", "last_price",
        ((b["pv"] + F.coalesce(a["pv"], F.lit(0.0))) / (b["v"] + F.coalesce(a["v"], F.lit(0)))).alias("vwap"),
        F.when(n > 1, F.sqrt(squares / F.nullif(n - 1, F.lit(0)))).alias("volatility"), n.alias("n_in_horizon"))


def watermark_per_commit(ticks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``(commit_id, watermark)``: newest event time of all earlier commits minus the delay.

    This is the watermark a stream with one micro-batch per commit applies to
    that commit; the first commit has none. The window runs over one row per
    commit.
    """
    per_commit = _timed(ticks).groupBy("commit_id").agg(F.max("event_time").alias("__mx"))
    before = Window.orderBy("commit_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_commit.select("commit_id", (F.max("__mx").over(before)
                                           - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def late_data_counts(ticks: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     width: str = WATERMARK_WINDOW) -> DataFrame:
    """Ticks per symbol per window, dropping rows older than their commit's watermark.

    A batch backfill of the watermarked stream aggregation: over a history
    table it gives what the stream (one micro-batch per commit) emits once all
    windows close.
    """
    t = _timed(ticks)
    wm = watermark_per_commit(ticks, delay_seconds)
    kept = t.join(wm, "commit_id", "left").where(
        F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
    return window_counts(kept, width)


def window_counts(ticks: DataFrame, width: str = WATERMARK_WINDOW) -> DataFrame:
    """Ticks per symbol per tumbling window (``symbol, window_start, n_ticks``)."""
    counts = ticks.groupBy("symbol", F.window("event_time", width).alias("w")).agg(F.count(F.lit(1)).alias("n_ticks"))
    return counts.select("symbol", F.col("w.start").alias("window_start"), "n_ticks")
