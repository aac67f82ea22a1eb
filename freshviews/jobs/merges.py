"""Merge jobs: store a model at an old version, then refresh it from the changes since.

Each job first stores the model's result at the old version (what an earlier
scheduled refresh would have left), reads that stored result back, and merges
only the source rows committed after it. The returned DataFrame is the merged
result; its SQL constant is the plain full recompute at the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date, utc_floor, utc_instant
from freshviews.jobs.sales import star_sql
from freshviews.plans import dims
from freshviews.plans import merge as mg
from freshviews.plans import movers as mv
from freshviews.plans import sales as sl
from freshviews.plans.refresh import change_fraction
from freshviews.session import new_run_dir
from freshviews.sources import versions
from freshviews.sources.messages import decode_ticks
from freshviews.sources.sinks import materialize
from freshviews.sources.tables import (PRODUCT_VERSIONS, SALES, STORE_VERSIONS, TICKER, TICKER_MESSAGES,
                                       read_table)

COLD_TICK_VERSION = 1248
OLD_SALES_VERSION = 400
# Messages brokered up to this instant (UTC) belong to the old side of the reconciliation.
MESSAGES_OLD_UNTIL = "2026-03-15 00:00:00"
FULL_RECOMPUTE_THRESHOLD_PCT = 5.0


def store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a result as a stored version under the work root and read it back."""
    return materialize(df, f"{new_run_dir(spark, label)}/result")


def _ticks(spark, base_dir):
    return read_table(spark, base_dir, TICKER)


# --- tick models ---------------------------------------------------------------------------

def merge_append_only(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION) -> DataFrame:
    """Per-tick measures refreshed by computing them for new rows only."""
    ticks = _ticks(spark, base_dir)
    cold = store(spark, mv.ticker_ranges(versions.as_of(ticks, after)), "ticker-ranges")
    return mg.merge_append_only(cold, versions.appended(ticks, after), mv.ticker_ranges)


def merge_latest_by_key(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION) -> DataFrame:
    """Latest tick per symbol refreshed from its stored version and the new ticks."""
    ticks = _ticks(spark, base_dir)
    cold = store(spark, mv.latest_tick_per_symbol(versions.as_of(ticks, after)), "latest-tick")
    hot = versions.appended(ticks, after).where(F.col("symbol").isNotNull())
    return mg.merge_latest_by_key(cold, hot, ["symbol"], mv.NEWEST_ORDER)


def merge_top_k(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION) -> DataFrame:
    """The 50 top movers refreshed from the stored top 50 and the new ticks."""
    ticks = _ticks(spark, base_dir)
    cold = store(spark, mv.top_movers(versions.as_of(ticks, after)), "top-movers")
    return mg.merge_top_k(cold, versions.appended(ticks, after),
                          lambda hot: mv.mover_rows(mv.filter_movers(hot)), mv.rank_order(), mv.TOP_K)


# --- sales star ----------------------------------------------------------------------------

def _sales(spark, base_dir):
    return (read_table(spark, base_dir, SALES), read_table(spark, base_dir, STORE_VERSIONS),
            read_table(spark, base_dir, PRODUCT_VERSIONS))


def _changes(store_log: DataFrame, product_log: DataFrame, old: int, new: int | None):
    return (dims.changed_keys(store_log, old, new, dims.STORE_ATTRS),
            dims.changed_keys(product_log, old, new, dims.PRODUCT_ATTRS))


def affected_rows(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                  new: int | None = None) -> DataFrame:
    """Old facts touched by a store or product change, once each, flagged by dimension."""
    sales, store_log, product_log = _sales(spark, base_dir)
    ks, kp = _changes(store_log, product_log, old, new)
    return mg.affected_facts(sales, old, ks, kp).select(
        "transaction_id", "store_id", "item_id", "store_changed", "product_changed")


def touched_fact_keys(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                      new: int | None = None) -> DataFrame:
    """Hot fact keys and dimension-affected fact keys as one key set."""
    sales, store_log, product_log = _sales(spark, base_dir)
    ks, kp = _changes(store_log, product_log, old, new)
    hot = versions.appended(sales, old, new).select("transaction_id").distinct().withColumn("is_hot", F.lit(True))
    aff = mg.affected_facts(sales, old, ks, kp).select("transaction_id").withColumn("is_affected", F.lit(True))
    both = hot.join(aff, "transaction_id", "full_outer")
    return both.select("transaction_id", F.coalesce("is_hot", F.lit(False)).alias("is_hot"),
                       F.coalesce("is_affected", F.lit(False)).alias("is_affected"))


def _star_merge(spark, base_dir, old, new, facts_move: bool, dims_move: bool, how: str) -> DataFrame:
    sales, store_log, product_log = _sales(spark, base_dir)
    stores_old, products_old = sl.stores_as_of(store_log, old), sl.products_as_of(product_log, old)
    cold = store(spark, sl.sales_star(sl.facts_as_of(sales, old), stores_old, products_old, how), "sales-star")
    affected = None
    stores, products = stores_old, products_old
    if dims_move:
        ks, kp = _changes(store_log, product_log, old, new)
        affected = mg.affected_facts(sales, old, ks, kp)
        stores, products = sl.stores_as_of(store_log, new), sl.products_as_of(product_log, new)
    touched = mg.touched_facts(sales, old, new if facts_move else old, affected)
    return mg.merge_star(cold, touched, stores, products, how)


def merge_new_facts(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION, new: int | None = None,
                    join_type: str = "inner") -> DataFrame:
    """New facts only: join them to the dimensions at ``old``; they replace cold rows by id."""
    return _star_merge(spark, base_dir, old, new, True, False, join_type)


def merge_dim_change_left(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                          new: int | None = None) -> DataFrame:
    """Dimension changes only, LEFT star: affected rows take new values, deleted keys leave nulls."""
    return _star_merge(spark, base_dir, old, new, False, True, "left")


def merge_dim_change_inner(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                           new: int | None = None) -> DataFrame:
    """Dimension changes only, INNER star: rows that stop matching leave, newly matching rows join."""
    return _star_merge(spark, base_dir, old, new, False, True, "inner")


def merge_facts_and_dims(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                         new: int | None = None, join_type: str = "inner") -> DataFrame:
    """New facts and changes in both dimensions at once."""
    return _star_merge(spark, base_dir, old, new, True, True, join_type)


def merge_chained(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                  new: int | None = None) -> DataFrame:
    """Carry the star's changes into its regional monthly summary, retractions included."""
    sales, store_log, product_log = _sales(spark, base_dir)
    star_old = sl.sales_star(sl.facts_as_of(sales, old), sl.stores_as_of(store_log, old),
                             sl.products_as_of(product_log, old))
    cold_star = store(spark, star_old, "sales-star")
    cold_state = store(spark, mg.summary_state(cold_star), "region-month-state")
    ks, kp = _changes(store_log, product_log, old, new)
    touched = mg.touched_facts(sales, old, new, mg.affected_facts(sales, old, ks, kp))
    state = mg.merge_chained_summary(cold_state, cold_star, touched, sl.stores_as_of(store_log, new),
                                     sl.products_as_of(product_log, new))
    return mg.summary_from_state(state)


# --- reconciliation of ticks against the topic ----------------------------------------------

def _pairable_ticks(ticks: DataFrame) -> DataFrame:
    return (ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
            .select("symbol", utc_floor("event_time", 60).alias("minute"), "event_time", "commit_id", "last_price"))


def _pairable_messages(msgs: DataFrame) -> DataFrame:
    decoded = decode_ticks(msgs, keep=("kafka_partition", "kafka_offset", "broker_ts"))
    return (decoded.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
            .select("symbol", utc_floor("event_time", 60).alias("minute"), "kafka_partition", "kafka_offset",
                    "broker_ts", F.col("last_price").alias("msg_last_price")))


PAIR_COLUMNS = ("symbol", "minute", "event_time", "commit_id", "last_price", "kafka_partition", "kafka_offset",
                "msg_last_price")


def pair_ticks_messages(ticks: DataFrame, msgs: DataFrame) -> DataFrame:
    """Ticks and messages of the same symbol in the same UTC minute (each repeat pairs separately)."""
    return ticks.join(msgs, ["symbol", "minute"], "inner").select(*PAIR_COLUMNS)


def merge_fact_fact(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION,
                    messages_until: str = MESSAGES_OLD_UNTIL,
                    threshold_pct: float = FULL_RECOMPUTE_THRESHOLD_PCT) -> DataFrame:
    """Reconcile ticks against topic messages, refreshing the stored pairs from both deltas.

    When both sides changed by more than ``threshold_pct`` percent of their old
    rows, the pairs are recomputed in full instead.
    """
    ticks = _pairable_ticks(_ticks(spark, base_dir))
    msgs = _pairable_messages(read_table(spark, base_dir, TICKER_MESSAGES))
    a_old_cond = F.col("commit_id") <= F.lit(after)
    b_old_cond = F.col("broker_ts") <= utc_instant(messages_until)
    a_old, a_hot = ticks.where(a_old_cond), ticks.where(~a_old_cond)
    b_old, b_hot = msgs.where(b_old_cond), msgs.where(~b_old_cond)
    a_pct = change_fraction(ticks, a_old_cond)
    b_pct = change_fraction(msgs, b_old_cond)
    if a_pct is not None and b_pct is not None and a_pct > threshold_pct and b_pct > threshold_pct:
        return pair_ticks_messages(ticks, msgs)
    cold = store(spark, pair_ticks_messages(a_old, b_old), "tick-message-pairs")
    return mg.merge_fact_fact(cold, a_old, a_hot, b_old, b_hot, pair_ticks_messages)


# --- per-symbol daily aggregates -------------------------------------------------------------

DAILY_KEYS = ("symbol", "event_date")


def daily_aggregate(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): rows, min/max last price, greatest |change|, last commit."""
    dated = ticks.select("symbol", utc_date("event_time").alias("event_date"), "last_price",
                         "price_change_pct", "commit_id")
    return dated.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("last_price").alias("min_last_price"),
        F.max("last_price").alias("max_last_price"),
        F.max(F.abs("price_change_pct")).alias("max_abs_change_pct"),
        F.max("commit_id").alias("last_commit_id"))


DAILY_COMBINE = {
    "n_rows": mg.add_counts, "min_last_price": mg.least_of, "max_last_price": mg.greatest_of,
    "max_abs_change_pct": mg.greatest_of, "last_commit_id": mg.greatest_of,
}


def merge_group_aggregate(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION,
                          method: str = "combine") -> DataFrame:
    """Daily per-symbol aggregates refreshed for the groups that received rows, late rows included.

    ``combine`` merges stored groups with partial aggregates of the new rows
    (the aggregates are decomposable); ``rescan`` recomputes touched groups
    from the source and works for any aggregate.
    """
    ticks = _ticks(spark, base_dir)
    cold = store(spark, daily_aggregate(versions.as_of(ticks, after)), "daily-aggregate")
    hot = versions.appended(ticks, after)
    if method == "combine":
        return mg.combine_group_aggregate(cold, daily_aggregate(hot), DAILY_KEYS, DAILY_COMBINE)
    dated = ticks.withColumn("event_date", utc_date("event_time"))
    hot_dated = hot.withColumn("event_date", utc_date("event_time"))
    return mg.merge_group_aggregate(cold, dated, hot_dated, DAILY_KEYS, daily_aggregate)


_TICKS_NEW = "(SELECT max(commit_id) FROM ticker)"

MERGE_APPEND_ONLY_SQL = """
SELECT symbol, event_time, commit_id, round(high_24h - low_24h, 4) AS range_24h,
       round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1000000, 2) AS volume_usdt_m
FROM ticker
"""

MERGE_LATEST_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS LAST,
      commit_id DESC NULLS LAST, quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST) AS rn
  FROM ticker WHERE symbol IS NOT NULL) WHERE rn = 1
"""

MERGE_TOP_K_SQL = """
SELECT symbol, last_price, price_change_pct, high_24h, low_24h, round(high_24h - low_24h, 4) AS range_24h,
       round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1000000, 2) AS volume_usdt_m, num_trades_24h, event_time
FROM ticker
WHERE abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000
  AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h)
ORDER BY abs(price_change_pct) DESC, symbol ASC NULLS LAST, event_time ASC NULLS LAST LIMIT 50
"""

_LATEST_SALES = "(SELECT max(commit_id) FROM sales_transactions)"


def _star(how: str, facts: str, dims_v: str) -> str:
    return star_sql(_LATEST_SALES, how, facts, dims_v)


MERGE_NEW_FACTS_SQL = _star("JOIN", "1000000000", "400")
MERGE_DIM_CHANGE_LEFT_SQL = _star("LEFT JOIN", "400", "1000000000")
MERGE_DIM_CHANGE_INNER_SQL = _star("JOIN", "400", "1000000000")
MERGE_FACTS_AND_DIMS_SQL = _star("JOIN", "1000000000", "1000000000")

MERGE_CHAINED_SQL = f"""
SELECT region, date_trunc('month', trans_date)::DATE AS trans_month, count(*) AS n_sales,
       sum(sale_price) AS revenue, sum(gross_margin) AS margin
FROM ({_star("JOIN", "1000000000", "1000000000")}) GROUP BY ALL
"""

MERGE_GROUP_AGGREGATE_SQL = """
SELECT symbol, CAST(event_time AS DATE) AS event_date, count(*) AS n_rows, min(last_price) AS min_last_price,
       max(last_price) AS max_last_price, max(abs(price_change_pct)) AS max_abs_change_pct,
       max(commit_id) AS last_commit_id
FROM ticker GROUP BY ALL
"""


def _msg_sql() -> str:
    from freshviews.jobs.ingest import _MSG

    return _MSG


MERGE_FACT_FACT_SQL = _msg_sql() + """
SELECT t.symbol, date_trunc('minute', t.event_time) AS minute, t.event_time, t.commit_id, t.last_price,
       d.kafka_partition, d.kafka_offset, d.last_price AS msg_last_price
FROM ticker t JOIN d ON t.symbol = d.symbol
  AND date_trunc('minute', t.event_time) = date_trunc('minute', d.event_time)
WHERE t.symbol IS NOT NULL AND t.event_time IS NOT NULL
"""


def _changed_ids_sql(table: str, attrs: str) -> str:
    from freshviews.jobs.sales import _changed_sql

    return f"SELECT id FROM ({_changed_sql('x', table, [a.strip() for a in attrs.split(',')])})"


_OLD_FACTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY commit_id DESC NULLS LAST,
      loaded_at DESC NULLS LAST, sale_price DESC NULLS LAST, item_id DESC NULLS LAST,
      trans_date DESC NULLS LAST, store_id DESC NULLS LAST) AS rn
  FROM sales_transactions WHERE commit_id <= 400) WHERE rn = 1
"""

_AFFECTED = f"""
SELECT transaction_id, store_id, item_id,
       coalesce(store_id IN ({_changed_ids_sql('store_versions', 'manager, city, state, zip, region')}), false) AS store_changed,
       coalesce(item_id IN ({_changed_ids_sql('product_versions', 'cost, vendor, category')}), false) AS product_changed
FROM ({_OLD_FACTS})
"""

AFFECTED_ROWS_SQL = f"SELECT * FROM ({_AFFECTED}) WHERE store_changed OR product_changed"

TOUCHED_FACT_KEYS_SQL = f"""
WITH hot AS (SELECT DISTINCT transaction_id FROM sales_transactions WHERE commit_id > 400),
aff AS (SELECT transaction_id FROM ({AFFECTED_ROWS_SQL}))
SELECT coalesce(h.transaction_id, a.transaction_id) AS transaction_id, h.transaction_id IS NOT NULL AS is_hot,
       a.transaction_id IS NOT NULL AS is_affected
FROM hot h FULL OUTER JOIN aff a ON h.transaction_id = a.transaction_id
"""


# --- stored daily summary, refreshed by partition ----------------------------------------------

def daily_close(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): rows, the closing price (newest tick's) and the last commit."""
    dated = ticks.withColumn("event_date", utc_date("event_time"))
    newest = F.struct(*[F.col(c) for c in mv.NEWEST_ORDER])
    return dated.groupBy("symbol", "event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max_by("last_price", newest).alias("last_price_close"),
        F.max("commit_id").alias("last_commit_id"))


def refresh_partitions(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION) -> DataFrame:
    """Store the daily summary at ``after`` by event date, then rewrite only the dates with new rows."""
    path = f"{new_run_dir(spark, 'daily-close')}/summary"
    ticks = _ticks(spark, base_dir)
    daily_close(versions.as_of(ticks, after)).write.partitionBy("event_date").parquet(path)
    dated = ticks.withColumn("event_date", utc_date("event_time"))
    hot = versions.appended(ticks, after).withColumn("event_date", utc_date("event_time"))
    mg.refresh_touched_partitions(dated, hot, "event_date", lambda df: daily_close(df.drop("event_date")), path)
    return spark.read.parquet(path).select("symbol", "event_date", "n_rows", "last_price_close", "last_commit_id")


# --- per-day ranking, refreshed by window partition --------------------------------------------

def day_ranking(ticks: DataFrame, skew_safe: bool = False) -> DataFrame:
    """Each tick's rank by |change| within its (symbol, UTC day), and the day's row count.

    ``skew_safe`` ranks without a window over the whole (symbol, day), for
    tables where one symbol's day is too large for one task.
    """
    from pyspark.sql import Window

    from freshviews.operators.ordering import rank_within_groups

    keyed = (ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
             .select("symbol", utc_date("event_time").alias("event_date"), "event_time", "commit_id",
                     "price_change_pct"))
    if skew_safe:
        return rank_within_groups(keyed, ["symbol", "event_date"], F.abs("price_change_pct"), "day_rank",
                                  "day_rows")
    part = Window.partitionBy("symbol", "event_date")
    return keyed.select(
        "symbol", "event_date", "event_time", "commit_id", "price_change_pct",
        F.rank().over(part.orderBy(F.abs("price_change_pct").desc_nulls_last())).cast("int").alias("day_rank"),
        F.count(F.lit(1)).over(part).alias("day_rows"))


def refresh_window(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION,
                   skew_safe: bool = True) -> DataFrame:
    """The per-day ranking refreshed by recomputing only (symbol, day) pairs with new rows.

    With ``skew_safe`` the touched days are ranked without a window over a whole
    (symbol, day), so a hot symbol's day does not land in one task.
    """
    ticks = _ticks(spark, base_dir)
    cold = store(spark, day_ranking(versions.as_of(ticks, after), skew_safe), "day-ranking")
    keyed = ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    dated = keyed.withColumn("event_date", utc_date("event_time"))
    hot = versions.appended(dated, after)
    return mg.refresh_window_partitions(cold, dated, hot, ["symbol", "event_date"],
                                        lambda df: day_ranking(df.drop("event_date"), skew_safe))


REFRESH_PARTITIONS_SQL = """
SELECT symbol, CAST(event_time AS DATE) AS event_date, count(*) AS n_rows,
       arg_max_null(last_price, (coalesce(epoch_us(event_time), -9223372036854775807), coalesce(commit_id, -9223372036854775807),
                            CASE WHEN quote_volume_24h IS NULL THEN 0 ELSE 1 END, coalesce(quote_volume_24h, 0),
                            CASE WHEN last_price IS NULL THEN 0 ELSE 1 END, coalesce(last_price, 0))) AS last_price_close,
       max(commit_id) AS last_commit_id
FROM ticker GROUP BY ALL
"""

REFRESH_WINDOW_SQL = """
SELECT symbol, CAST(event_time AS DATE) AS event_date, event_time, commit_id, price_change_pct,
       CAST(rank() OVER (PARTITION BY symbol, CAST(event_time AS DATE) ORDER BY abs(price_change_pct) DESC NULLS LAST) AS INTEGER) AS day_rank,
       count(*) OVER (PARTITION BY symbol, CAST(event_time AS DATE)) AS day_rows
FROM ticker WHERE symbol IS NOT NULL AND event_time IS NOT NULL
"""
