"""Refresh jobs: scheduled refreshes that store versions and audit rows, fresh reads that
write nothing, and the decisions around them (skip, guard, freshness, change rates).
"""

from __future__ import annotations

import warnings

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.jobs.merges import COLD_TICK_VERSION, OLD_SALES_VERSION
from freshviews.jobs.sales import star_sql
from freshviews.operators.joins import anti_join, semi_join
from freshviews.plans import dims
from freshviews.plans import merge as mg
from freshviews.plans import movers as mv
from freshviews.plans import refresh as rf
from freshviews.plans import sales as sl
from freshviews.plans import ticks as tk
from freshviews.session import new_run_dir
from freshviews.sources import versions
from freshviews.sources.tables import (EXCHANGES, PRODUCT_VERSIONS, REFRESH_AUDIT, SALES, STORE_VERSIONS,
                                       SYMBOLS_META, TICKER, read_table)

# Models this library refreshes, their versioned sources and the joins their merges need.
MODELS = (
    rf.ModelSpec("top_movers", ("ticker",), 0),
    rf.ModelSpec("top_movers_current", ("ticker",), 0),
    rf.ModelSpec("sales_denorm", ("sales_transactions", "store_versions", "product_versions"), 2),
    rf.ModelSpec("denorm_ticker", ("ticker",), 2),
)


def _current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.versions_frame(spark, {name: read_table(spark, base_dir, name)
                                     for name in (TICKER, SALES, STORE_VERSIONS, PRODUCT_VERSIONS)})


# --- decisions over the recorded audit --------------------------------------------------------

def refresh_if_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model in the audit: refresh when a source version moved since its last run, else skip."""
    return rf.refresh_decisions(read_table(spark, base_dir, REFRESH_AUDIT), _current_versions(spark, base_dir))


def freshness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model in the audit: fresh, stale or invalid."""
    return rf.freshness(read_table(spark, base_dir, REFRESH_AUDIT), _current_versions(spark, base_dir))


def source_change_counts(spark: SparkSession, base_dir: str, ticker_last: int | None,
                         sales_last: int | None) -> DataFrame:
    """Rows (or dimension ids) at the last refresh and changed since, per source.

    A source whose last version is ``None`` is left out (and not read).
    """
    parts = []
    if ticker_last is not None:
        parts.append(rf.fact_change(read_table(spark, base_dir, TICKER), TICKER, ticker_last))
    if sales_last is not None:
        parts += [rf.fact_change(read_table(spark, base_dir, SALES), SALES, sales_last),
                  rf.dim_change(read_table(spark, base_dir, STORE_VERSIONS), STORE_VERSIONS, dims.STORE_ATTRS,
                                sales_last),
                  rf.dim_change(read_table(spark, base_dir, PRODUCT_VERSIONS), PRODUCT_VERSIONS,
                                dims.PRODUCT_ATTRS, sales_last)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_rate(spark: SparkSession, base_dir: str, ticker_last: int = COLD_TICK_VERSION,
                sales_last: int = OLD_SALES_VERSION, threshold: float = rf.MAX_CHANGE_PCT) -> DataFrame:
    """Percent of each source changed since the last refresh, and whether that forces a full run."""
    return rf.with_rate(source_change_counts(spark, base_dir, ticker_last, sales_last), threshold).select(
        "source_name", "base_rows", "changed_rows", "change_pct", "force_full")


def refresh_guarded(spark: SparkSession, base_dir: str, ticker_last: int = 1320,
                    sales_last: int = OLD_SALES_VERSION) -> DataFrame:
    """Per model: INCREMENTAL or FORCE_FULL by change rate and join count."""
    rates = rf.with_rate(source_change_counts(spark, base_dir, ticker_last, sales_last))
    return rf.guard(rates, MODELS)


# --- the sales star --------------------------------------------------------------------------

def _sales(spark, base_dir):
    return (read_table(spark, base_dir, SALES), read_table(spark, base_dir, STORE_VERSIONS),
            read_table(spark, base_dir, PRODUCT_VERSIONS))


def _sales_sources(spark, base_dir, version_of):
    sales, stores, products = _sales(spark, base_dir)
    return {SALES: (sales, version_of(SALES, sales)), STORE_VERSIONS: (stores, version_of(STORE_VERSIONS, stores)),
            PRODUCT_VERSIONS: (products, version_of(PRODUCT_VERSIONS, products))}


def star_touched(sales, store_log, product_log, old: int, new: int | None) -> DataFrame:
    """Touched fact rows between two versions: hot facts and facts of changed dimension keys."""
    ks = dims.changed_keys(store_log, old, new, dims.STORE_ATTRS)
    kp = dims.changed_keys(product_log, old, new, dims.PRODUCT_ATTRS)
    return mg.touched_facts(sales, old, new, mg.affected_facts(sales, old, ks, kp))


def star_step(cold: DataFrame, sales, store_log, product_log, old: int, new: int | None, keep: bool = True):
    """The merged star at ``new`` from the stored star at ``old``, a function counting the diff,
    and the touched facts (persisted for the step when ``keep``; unpersist them after the run)."""
    # The touched facts (the delta) feed both the merge and the audit counts; keep them for the step.
    touched = star_touched(sales, store_log, product_log, old, new)
    if keep:
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
    stores, products = sl.stores_as_of(store_log, new), sl.products_as_of(product_log, new)
    merged = mg.merge_star(cold, touched, stores, products, "inner")
    if keep:
        # Stored as it lies, the result is a few large files and hundreds of tiny ones, and the next step's readers get uneven shares.
        merged = merged.hint("rebalance")

    def counts(_result: DataFrame) -> tuple[int, int, int]:
        cold_t = semi_join(cold, touched.select(sl.FACT_KEY), [sl.FACT_KEY])
        fresh_t = sl.sales_star(touched, stores, products, "inner").select(*cold.columns)
        r = rf.diff_counts(cold_t, fresh_t, [sl.FACT_KEY]).first()
        return r["rows_added"], r["rows_updated"], r["rows_excluded"]

    return merged, counts, touched


def _bootstrap_star(refresher: rf.Refresher, spark, base_dir, old: int) -> DataFrame:
    """The stored star at ``old``, as the refresh at that version left it."""
    sales, store_log, product_log = _sales(spark, base_dir)
    refresher.run("sales_denorm", _sales_sources(spark, base_dir, lambda _n, _d: old),
                  lambda: sl.sales_denorm(sales, store_log, product_log, old), "FORCE_FULL", "full")
    return refresher.stored("sales_denorm")


def refresh_sales_denorm(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION) -> DataFrame:
    """Refresh the stored star from ``old`` to the current version, guarded by change rate, and audit it."""
    refresher = rf.Refresher(spark, new_run_dir(spark, "sales-denorm"))
    cold = _bootstrap_star(refresher, spark, base_dir, old)
    sales, store_log, product_log = _sales(spark, base_dir)
    current = {name: versions.current_version(df) for name, df in
               ((SALES, sales), (STORE_VERSIONS, store_log), (PRODUCT_VERSIONS, product_log))}
    new = max(current.values())
    rates = rf.with_rate(source_change_counts(spark, base_dir, None, old))
    decision = rf.guard(rates, [m for m in MODELS if m.name == "sales_denorm"]).first()
    merged, counts, touched = star_step(cold, sales, store_log, product_log, old, new)
    if decision["strategy"] == "FORCE_FULL":
        compute, strategy, mode = (lambda: sl.sales_denorm(sales, store_log, product_log, new)), "FORCE_FULL", "full"
    else:
        compute, strategy, mode = (lambda: merged), "DIMENSION_CHANGE", "incremental"
    run = refresher.run("sales_denorm", _sales_sources(spark, base_dir, lambda n, _d: current[n]), compute,
                        strategy, mode, counts, decision["max_change_pct"],
                        recompute=lambda: sl.sales_denorm(sales, store_log, product_log, new))
    touched.unpersist()
    return run.result


def _last_stored(spark: SparkSession, store: str, model: str) -> tuple[DataFrame, int]:
    """The model's last result in the folder of a refresher, and the oldest source version it has."""
    refresher = rf.Refresher(spark, store)
    result = refresher.stored(model)
    if result is None:
        raise ValueError(f"{store} has no stored version of {model}")
    return result, min(refresher.last_versions(model).values())


def fresh_read_sales_denorm(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION,
                            store: str | None = None) -> DataFrame:
    """Read the current star from its last version in ``store`` plus the changes since; writes nothing.

    Without ``store`` the version at ``old`` is a part of the query.
    """
    sales, store_log, product_log = _sales(spark, base_dir)
    if store:
        cold, old = _last_stored(spark, store, "sales_denorm")
    else:
        cold = sl.sales_denorm(sales, store_log, product_log, old)
    merged, _, _ = star_step(cold, sales, store_log, product_log, old, None, keep=False)
    return merged


def refresh_audit(spark: SparkSession, base_dir: str, old: int = OLD_SALES_VERSION) -> DataFrame:
    """The run record of a star refresh from ``old`` to now: rows added, updated and excluded."""
    refresher = rf.Refresher(spark, new_run_dir(spark, "sales-denorm"))
    cold = _bootstrap_star(refresher, spark, base_dir, old)
    sales, store_log, product_log = _sales(spark, base_dir)
    current = {SALES: versions.current_version(sales), STORE_VERSIONS: versions.current_version(store_log),
               PRODUCT_VERSIONS: versions.current_version(product_log)}
    new = max(current.values())  # a dimension may have loads after the last sales
    merged, counts, touched = star_step(cold, sales, store_log, product_log, old, new)
    refresher.run("sales_denorm", _sales_sources(spark, base_dir, lambda n, _d: current[n]), lambda: merged,
                  "DIMENSION_CHANGE", "incremental", counts)
    touched.unpersist()
    audit = refresher.audit()
    runs = audit.where(F.col("source_name") == SALES).select("run_id", "source_commit_id", "rows_added",
                                                              "rows_updated", "rows_excluded")
    first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()
    cold_rows = refresher.spark.read.parquet(refresher.stored_path("sales_denorm", first)).count()
    return (runs.where(F.col("run_id") == last).select(
        F.lit("sales_denorm").alias("model_name"), "source_commit_id", F.lit(cold_rows).cast("long").alias("cold_rows"),
        (F.lit(cold_rows) + F.col("rows_added") - F.col("rows_excluded")).cast("long").alias("fresh_rows"),
        "rows_added", "rows_updated", "rows_excluded"))


def refresh_sequence(spark: SparkSession, base_dir: str, versions_seq: tuple[int, ...] = (400, 410, 420, 430, 440)
                     ) -> DataFrame:
    """Refresh the star step by step, each step merging into the previous step's stored result.

    Each step stores a new version and appends its audit rows; the result lists
    the steps after the first with their size and what they changed.
    """
    refresher = rf.Refresher(spark, new_run_dir(spark, "sales-sequence"))
    sales, store_log, product_log = _sales(spark, base_dir)
    cold = _bootstrap_star(refresher, spark, base_dir, versions_seq[0])
    rows = [(versions_seq[0], cold.count())]
    for prev, v in zip(versions_seq, versions_seq[1:]):
        merged, counts, touched = star_step(cold, sales, store_log, product_log, prev, v)
        run = refresher.run("sales_denorm", _sales_sources(spark, base_dir, lambda _n, _d, v=v: v),
                            lambda merged=merged: merged, "DIMENSION_CHANGE", "incremental", counts)
        touched.unpersist()
        cold = run.result
    audit = refresher.audit().where(F.col("source_name") == SALES).where(F.col("run_id") > 1)
    sizes = spark.createDataFrame(rows, "version long, rows long")
    steps = audit.select(F.col("source_commit_id").alias("version"), "run_id", "rows_added", "rows_updated",
                         "rows_excluded")
    from pyspark.sql import Window

    running = F.sum(F.col("rows_added") - F.col("rows_excluded")).over(
        Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0))
    base_rows = sizes.first()["rows"]
    return steps.select("version", (F.lit(base_rows) + running).cast("long").alias("rows"), "rows_added",
                        "rows_updated", "rows_excluded")


# --- tick models -------------------------------------------------------------------------------

def refresh_top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled refresh: pin the tick version, compute the top movers, store the version, audit it."""
    refresher = rf.Refresher(spark, new_run_dir(spark, "top-movers"))
    ticks = read_table(spark, base_dir, TICKER)
    pinned = versions.current_version(ticks)
    run = refresher.run("top_movers", {TICKER: (ticks, pinned)},
                        lambda: mv.top_movers(versions.as_of(ticks, pinned)), "FORCE_FULL", "full")
    return run.result


def _latest_state(refresher: rf.Refresher, ticks: DataFrame, after: int) -> DataFrame:
    refresher.run("top_movers_current_state", {TICKER: (ticks, after)},
                  lambda: mv.latest_tick_per_symbol(versions.as_of(ticks, after)), "FORCE_FULL", "full")
    return refresher.stored("top_movers_current_state")


def refresh_top_movers_current(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION) -> DataFrame:
    """Merge new ticks into the stored latest-per-symbol state, store it, rank at read time."""
    refresher = rf.Refresher(spark, new_run_dir(spark, "top-movers-current"))
    ticks = read_table(spark, base_dir, TICKER)
    cold = _latest_state(refresher, ticks, after)
    pinned = versions.current_version(ticks)
    hot = versions.appended(ticks, after, pinned).where(F.col("symbol").isNotNull())
    merged = mg.merge_latest_by_key(cold, hot, ["symbol"], mv.NEWEST_ORDER)

    def counts(result: DataFrame) -> tuple[int, int, int]:
        r = rf.diff_counts(semi_join(cold, hot.select("symbol"), ["symbol"]),
                           semi_join(result, hot.select("symbol"), ["symbol"]), ["symbol"]).first()
        return r["rows_added"], r["rows_updated"], r["rows_excluded"]

    run = refresher.run("top_movers_current_state", {TICKER: (ticks, pinned)}, lambda: merged,
                        "APPEND_ONLY", "incremental", counts,
                        recompute=lambda: mv.latest_tick_per_symbol(versions.as_of(ticks, pinned)))
    return mv.movers_from_latest(run.result)


def fresh_read_top_movers_current(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION,
                                  store: str | None = None) -> DataFrame:
    """Rank the latest tick per symbol in ``store`` merged with newer ticks; writes nothing.

    Without ``store`` the state at version ``after`` is a part of the query.
    """
    ticks = read_table(spark, base_dir, TICKER)
    if store:
        cold, after = _last_stored(spark, store, "top_movers_current_state")
    else:
        cold = mv.latest_tick_per_symbol(versions.as_of(ticks, after))
    hot = versions.appended(ticks, after).where(F.col("symbol").isNotNull())
    return mv.movers_from_latest(mg.merge_latest_by_key(cold, hot, ["symbol"], mv.NEWEST_ORDER))


def refresh_denorm_ticker(spark: SparkSession, base_dir: str, after: int = COLD_TICK_VERSION,
                          max_joins: int = rf.MAX_JOINS) -> DataFrame:
    """Refresh the denormalized ticks from the stored version and the new ticks; audit each run.

    The lookup tables carry no versions, so their content checksum is
    recorded as their version; when it changed since the stored run, or the
    model needs more joins than ``max_joins``, the refresh recomputes in full.
    """
    refresher = rf.Refresher(spark, new_run_dir(spark, "denorm-ticker"))
    ticks = read_table(spark, base_dir, TICKER)
    exchanges, meta = read_table(spark, base_dir, EXCHANGES), read_table(spark, base_dir, SYMBOLS_META)
    dim_versions = {EXCHANGES: rf.content_checksum(exchanges), SYMBOLS_META: rf.content_checksum(meta)}

    def sources(version: int):
        return {TICKER: (ticks, version), EXCHANGES: (exchanges, dim_versions[EXCHANGES]),
                SYMBOLS_META: (meta, dim_versions[SYMBOLS_META])}

    refresher.run("denorm_ticker", sources(after),
                  lambda: tk.denorm_ticker(versions.as_of(ticks, after), exchanges, meta), "FORCE_FULL", "full")
    cold = refresher.stored("denorm_ticker")
    previous = refresher.last_versions("denorm_ticker")
    pinned = versions.current_version(ticks)
    n_joins = 2
    dims_moved = any(previous.get(name) != version for name, version in dim_versions.items())
    if n_joins > max_joins:
        warnings.warn(f"denorm_ticker has {n_joins} joins (limit {max_joins}); refreshing it in full", stacklevel=2)
    hot_facts = tk.tick_facts(versions.appended(ticks, after, pinned))
    keys = list(tk.TICK_KEY)
    fresh_part = tk.denorm_from_facts(hot_facts, exchanges, meta)
    merged = mg.union_all(anti_join(cold, hot_facts.select(*keys), keys, null_safe=False), fresh_part)

    def counts(_result: DataFrame) -> tuple[int, int, int]:
        r = rf.diff_counts(semi_join(cold, hot_facts.select(*keys), keys), fresh_part, keys).first()
        return r["rows_added"], r["rows_updated"], r["rows_excluded"]

    def recompute() -> DataFrame:
        return tk.denorm_ticker(versions.as_of(ticks, pinned), exchanges, meta)

    if n_joins > max_joins or dims_moved:
        compute, strategy, mode = recompute, "FORCE_FULL", "full"
    else:
        compute, strategy, mode = (lambda: merged), "DIMENSION_JOIN", "incremental"
    return refresher.run("denorm_ticker", sources(pinned), compute, strategy, mode, counts, recompute=recompute).result


_LATEST_SALES = "(SELECT max(commit_id) FROM sales_transactions)"

REFRESH_SALES_DENORM_SQL = star_sql(_LATEST_SALES, "JOIN", "1000000000", "1000000000")
FRESH_READ_SALES_DENORM_SQL = REFRESH_SALES_DENORM_SQL

_MOVERS_CURRENT = """
SELECT symbol, last_price, price_change_pct, high_24h, low_24h, round(high_24h - low_24h, 4) AS range_24h,
       round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1000000, 2) AS volume_usdt_m, num_trades_24h, event_time
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS LAST,
      commit_id DESC NULLS LAST, quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST) AS rn
  FROM ticker WHERE symbol IS NOT NULL) WHERE rn = 1)
WHERE abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000
  AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h)
ORDER BY abs(price_change_pct) DESC, symbol ASC LIMIT 50
"""

REFRESH_TOP_MOVERS_CURRENT_SQL = _MOVERS_CURRENT
FRESH_READ_TOP_MOVERS_CURRENT_SQL = _MOVERS_CURRENT

REFRESH_TOP_MOVERS_SQL = """
SELECT symbol, last_price, price_change_pct, high_24h, low_24h, round(high_24h - low_24h, 4) AS range_24h,
       round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1000000, 2) AS volume_usdt_m, num_trades_24h, event_time
FROM ticker
WHERE abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000
  AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h)
ORDER BY abs(price_change_pct) DESC, symbol ASC NULLS LAST, event_time ASC NULLS LAST LIMIT 50
"""

_AUDIT_LAST = """
WITH a AS (SELECT DISTINCT * FROM refresh_audit),
last AS (SELECT model_name, run_id, materialized_at FROM (
  SELECT model_name, run_id, materialized_at,
         row_number() OVER (PARTITION BY model_name ORDER BY materialized_at DESC, run_id DESC) AS rn
  FROM (SELECT DISTINCT model_name, run_id, materialized_at FROM a)) WHERE rn = 1),
cur AS (
  SELECT 'ticker' AS source_name, max(commit_id) AS v FROM ticker
  UNION ALL SELECT 'sales_transactions', max(commit_id) FROM sales_transactions
  UNION ALL SELECT 'store_versions', max(commit_id) FROM store_versions
  UNION ALL SELECT 'product_versions', max(commit_id) FROM product_versions),
rows AS (SELECT a.*, cur.v FROM a JOIN last USING (model_name, run_id) LEFT JOIN cur USING (source_name))
"""

REFRESH_IF_CHANGED_SQL = _AUDIT_LAST + """
SELECT model_name, run_id AS last_run_id, CAST(count(*) FILTER (WHERE v > source_commit_id) AS INTEGER) AS moved_sources,
       CASE WHEN count(*) FILTER (WHERE v > source_commit_id) > 0 THEN 'refresh' ELSE 'skip' END AS action
FROM rows GROUP BY model_name, run_id
"""

FRESHNESS_REPORT_SQL = _AUDIT_LAST + """,
fp AS (SELECT source_name, source_schema_hash AS h FROM (
  SELECT source_name, source_schema_hash,
         row_number() OVER (PARTITION BY source_name ORDER BY materialized_at DESC, run_id DESC) AS rn FROM a)
  WHERE rn = 1)
SELECT model_name, run_id AS last_run_id, materialized_at AS last_materialized_at,
       CASE WHEN count(*) FILTER (WHERE rows.source_schema_hash IS DISTINCT FROM fp.h) > 0 THEN 'invalid'
            WHEN count(*) FILTER (WHERE v > source_commit_id) > 0 THEN 'stale' ELSE 'fresh' END AS status
FROM rows LEFT JOIN fp USING (source_name) GROUP BY model_name, run_id, materialized_at
"""


def _dim_state(table: str, version: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_id DESC, change_id DESC) AS rn
  FROM {table} WHERE commit_id <= {version}) WHERE rn = 1 AND op = 'upsert')"""


def _dim_changed(table: str, attrs: list[str], last: int) -> str:
    differs = " OR ".join(f"o.{a} IS DISTINCT FROM n.{a}" for a in attrs)
    return f"""(SELECT count(*) FROM {_dim_state(table, str(last))} o
  FULL OUTER JOIN {_dim_state(table, '1000000000')} n ON o.id = n.id
  WHERE o.id IS NULL OR n.id IS NULL OR {differs})"""


def _rates_sql(ticker_last: int, sales_last: int) -> str:
    store_attrs = ["manager", "city", "state", "zip", "region"]
    product_attrs = ["cost", "vendor", "category"]
    return f"""
WITH c AS (
  SELECT 'ticker' AS source_name, count(*) FILTER (WHERE commit_id <= {ticker_last}) AS base_rows,
         count(*) FILTER (WHERE commit_id > {ticker_last}) AS changed_rows FROM ticker
  UNION ALL
  SELECT 'sales_transactions', count(*) FILTER (WHERE commit_id <= {sales_last}),
         count(*) FILTER (WHERE commit_id > {sales_last}) FROM sales_transactions
  UNION ALL
  SELECT 'store_versions', (SELECT count(*) FROM {_dim_state('store_versions', str(sales_last))}),
         {_dim_changed('store_versions', store_attrs, sales_last)}
  UNION ALL
  SELECT 'product_versions', (SELECT count(*) FROM {_dim_state('product_versions', str(sales_last))}),
         {_dim_changed('product_versions', product_attrs, sales_last)}),
r AS (SELECT source_name, base_rows, changed_rows,
             CASE WHEN base_rows > 0 THEN 100.0 * changed_rows / base_rows END AS change_pct FROM c)
"""


CHANGE_RATE_SQL = _rates_sql(1248, 400) + """
SELECT source_name, base_rows, changed_rows, change_pct::DOUBLE AS change_pct,
       base_rows = 0 OR coalesce(change_pct > 5, false) AS force_full FROM r
"""

REFRESH_GUARDED_SQL = _rates_sql(1320, 400) + """,
m AS (SELECT * FROM (VALUES ('top_movers', 'ticker', 0), ('top_movers_current', 'ticker', 0),
        ('sales_denorm', 'sales_transactions', 2), ('sales_denorm', 'store_versions', 2),
        ('sales_denorm', 'product_versions', 2), ('denorm_ticker', 'ticker', 2)) AS t(model_name, source_name, n_joins))
SELECT model_name, max(change_pct)::DOUBLE AS max_change_pct, CAST(n_joins AS INTEGER) AS n_joins,
       CASE WHEN count(*) FILTER (WHERE change_pct IS NULL) > 0 OR max(change_pct) > 5 OR n_joins > 3
            THEN 'FORCE_FULL' ELSE 'INCREMENTAL' END AS strategy
FROM m JOIN r USING (source_name) GROUP BY model_name, n_joins
"""


def _diff_sql(old: str, new: str) -> str:
    cold = star_sql(old, "JOIN", old, old)
    fresh = star_sql(new, "JOIN", new, new)
    cols = ["trans_date", "sale_price", "store_id", "city", "state", "region", "category", "vendor", "cost",
            "gross_margin"]
    differs = " OR ".join(f"c.{x} IS DISTINCT FROM f.{x}" for x in cols)
    return f"""
SELECT (SELECT count(*) FROM ({cold})) AS cold_rows, (SELECT count(*) FROM ({fresh})) AS fresh_rows,
       count(*) FILTER (WHERE c.transaction_id IS NULL) AS rows_added,
       count(*) FILTER (WHERE c.transaction_id IS NOT NULL AND f.transaction_id IS NOT NULL AND ({differs})) AS rows_updated,
       count(*) FILTER (WHERE f.transaction_id IS NULL) AS rows_excluded
FROM ({cold}) c FULL OUTER JOIN ({fresh}) f ON c.transaction_id = f.transaction_id
"""


REFRESH_AUDIT_SQL = f"""
SELECT 'sales_denorm' AS model_name, (SELECT max(commit_id) FROM sales_transactions) AS source_commit_id, *
FROM ({_diff_sql('400', '(SELECT max(commit_id) FROM sales_transactions)')})
"""

REFRESH_SEQUENCE_SQL = " UNION ALL ".join(
    f"SELECT {v}::BIGINT AS version, fresh_rows AS rows, rows_added, rows_updated, rows_excluded "
    f"FROM ({_diff_sql(str(v - 10), str(v))})" for v in (410, 420, 430, 440))

REFRESH_DENORM_TICKER_SQL = """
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


def refresh_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, how its refreshes went: runs, incremental share, mean duration and rows changed.

    The audit has one row per run and source, repeating the run's figures, so
    runs are deduplicated first (recorded copies count once).
    """
    audit = read_table(spark, base_dir, REFRESH_AUDIT).dropDuplicates()
    runs = audit.select("model_name", "run_id", "refresh_mode", "duration_ms", "rows_added", "rows_updated",
                        "rows_excluded", "materialized_at").dropDuplicates(["model_name", "run_id"])
    incremental = F.count_if(F.col("refresh_mode") == "incremental")
    return runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_runs"), incremental.alias("n_incremental"),
        (incremental / F.count(F.lit(1))).alias("incremental_share"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.sum("rows_added").alias("rows_added"), F.sum("rows_updated").alias("rows_updated"),
        F.sum("rows_excluded").alias("rows_excluded"), F.max("materialized_at").alias("last_materialized_at"))


REFRESH_RUN_SUMMARY_SQL = """
WITH runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, run_id ORDER BY source_name) AS rn
    FROM (SELECT DISTINCT * FROM refresh_audit)) WHERE rn = 1)
SELECT model_name, count(*) AS n_runs, count(*) FILTER (WHERE refresh_mode = 'incremental') AS n_incremental,
       count(*) FILTER (WHERE refresh_mode = 'incremental') / count(*) AS incremental_share,
       avg(duration_ms) AS avg_duration_ms, sum(rows_added) AS rows_added, sum(rows_updated) AS rows_updated,
       sum(rows_excluded) AS rows_excluded, max(materialized_at) AS last_materialized_at
FROM runs GROUP BY model_name
"""
