"""Tick facts joined to their dimensions: exchanges (LEFT) and symbol metadata (INNER)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date
from freshviews.operators.joins import enrich, semi_join
from freshviews.operators.latest import latest_per_key

TICK_KEY = ("symbol", "event_time")
# A repeated (symbol, event_time) keeps the row of the latest commit, then the
# greatest quote volume, then the greatest last price.
TICK_VERSION_ORDER = ("commit_id", "quote_volume_24h", "last_price")
SLIM_COLUMNS = ("symbol", "event_time", "last_price", "price_change_pct", "quote_volume_24h",
                "exchange_id", "commit_id")
DENORM_COLUMNS = SLIM_COLUMNS + ("exchange_name", "base_asset", "quote_asset")


def slim(ticks: DataFrame) -> DataFrame:
    return ticks.select(*SLIM_COLUMNS)


def with_exchange(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Every tick with its exchange name; unknown or missing exchanges give null."""
    return enrich(ticks, exchanges, "exchange_id", "id", ["exchange_name"], "left")


def ticks_with_meta(ticks: DataFrame, meta: DataFrame) -> DataFrame:
    """Ticks whose symbol has a metadata row (exact match; null never matches)."""
    return semi_join(ticks, meta, ["symbol"])


def ticks_without_meta(ticks: DataFrame, meta: DataFrame) -> DataFrame:
    """Ticks an inner metadata join would lose; null symbols are kept."""
    keys = meta.select("symbol").where(F.col("symbol").isNotNull())
    return ticks.join(keys, ticks["symbol"] == keys["symbol"], "left_anti")


def tick_facts(ticks: DataFrame) -> DataFrame:
    """One row per non-null (symbol, event_time): the latest version of the tick."""
    keyed = ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    return latest_per_key(keyed, list(TICK_KEY), TICK_VERSION_ORDER)


def denorm_from_facts(facts: DataFrame, exchanges: DataFrame, meta: DataFrame) -> DataFrame:
    """Join deduplicated tick facts LEFT to exchanges and INNER to symbol metadata."""
    joined = with_exchange(slim(facts), exchanges)
    joined = enrich(joined, meta, "symbol", "symbol", ["base_asset", "quote_asset"], "inner")
    return joined.select(*DENORM_COLUMNS)


def denorm_ticker(ticks: DataFrame, exchanges: DataFrame, meta: DataFrame) -> DataFrame:
    """The denormalized tick model over the whole table."""
    return denorm_from_facts(tick_facts(ticks), exchanges, meta)


def exchange_tick_share(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Share of each UTC day's ticks per exchange; unknown exchanges form one null group."""
    from pyspark.sql import Window

    dated = ticks.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("event_date"), "exchange_id")
    named = with_exchange(dated, exchanges)
    counts = named.groupBy("event_date", "exchange_name").agg(F.count(F.lit(1)).alias("n_ticks"))
    day_total = F.sum("n_ticks").over(Window.partitionBy("event_date"))
    return counts.select("event_date", "exchange_name", "n_ticks",
                         (F.col("n_ticks") / day_total).alias("share"))
