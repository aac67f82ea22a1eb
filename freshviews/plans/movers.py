"""The top-movers model, in both of its meanings.

``top_movers`` ranks ticks as the model is written: a symbol can take several
places. ``top_movers_current`` ranks each symbol's newest tick, so a symbol that
calmed down leaves the list. Ties in the ranking break by symbol, then event
time, all ascending with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.functions.ticker import is_mover, range_24h, range_pct, volume_usdt_m
from freshviews.operators.latest import latest_per_key
from freshviews.operators.ordering import top_k

TOP_K = 50

# Ordering of a symbol's ticks for "newest": event time, then commit, then
# quote volume, then last price, each greatest first with nulls lowest.
NEWEST_ORDER = ("event_time", "commit_id", "quote_volume_24h", "last_price")

MOVER_COLUMNS = ("symbol", "last_price", "price_change_pct", "high_24h", "low_24h",
                 "range_24h", "range_pct", "volume_usdt_m", "num_trades_24h", "event_time")


def filter_movers(ticks: DataFrame) -> DataFrame:
    """Ticks with |change| > 3% and quote volume > 10M (strict; null and NaN fail)."""
    return ticks.where(is_mover())


def ticker_ranges(ticks: DataFrame) -> DataFrame:
    """Per-tick range, range percentage and volume in millions."""
    return ticks.select("symbol", "event_time", "commit_id",
                        range_24h().alias("range_24h"), range_pct().alias("range_pct"),
                        volume_usdt_m().alias("volume_usdt_m"))


def mover_rows(ticks: DataFrame) -> DataFrame:
    """Project ticks to the model's ten output columns."""
    return ticks.select("symbol", "last_price", "price_change_pct", "high_24h", "low_24h",
                        range_24h().alias("range_24h"), range_pct().alias("range_pct"),
                        volume_usdt_m().alias("volume_usdt_m"), "num_trades_24h", "event_time")


def rank_order(with_time: bool = True) -> list:
    order = [F.abs(F.col("price_change_pct")).desc(), F.col("symbol").asc_nulls_last()]
    if with_time:
        order.append(F.col("event_time").asc_nulls_last())
    return order


def rank_movers(rows: DataFrame, k: int = TOP_K, with_time: bool = True) -> DataFrame:
    """The first ``k`` of already filtered, projected mover rows."""
    return top_k(rows, rank_order(with_time), k)


def top_movers(ticks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most volatile ticks with enough volume, as the model is written."""
    return rank_movers(mover_rows(filter_movers(ticks)), k)


def latest_tick_per_symbol(ticks: DataFrame) -> DataFrame:
    """The newest tick of each non-null symbol, columns unchanged."""
    return latest_per_key(ticks.where(F.col("symbol").isNotNull()), ["symbol"], NEWEST_ORDER)


def top_movers_current(ticks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most volatile symbols judged by each symbol's newest tick."""
    return movers_from_latest(latest_tick_per_symbol(ticks), k)


def movers_from_latest(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """Filter and rank a latest-per-symbol state (one row per symbol)."""
    return rank_movers(mover_rows(filter_movers(latest)), k, with_time=False)
