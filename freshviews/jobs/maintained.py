"""The models that scheduled refreshes keep current, and jobs that refresh them in place."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date
from freshviews.jobs.refresh import star_touched
from freshviews.operators.joins import semi_join
from freshviews.operators.keys import md5_bucket
from freshviews.plans import dims
from freshviews.plans import merge as mg
from freshviews.plans import movers as mv
from freshviews.plans import refresh as rf
from freshviews.plans import sales as sl
from freshviews.plans import ticks as tk
from freshviews.plans.maintain import Maintainer, Model, Sources
from freshviews.session import new_run_dir
from freshviews.sources.tables import EXCHANGES, PRODUCT_VERSIONS, SALES, STORE_VERSIONS, SYMBOLS_META, TICKER, read_table

STAR_SOURCES = (SALES, STORE_VERSIONS, PRODUCT_VERSIONS)
LOOKUPS = (EXCHANGES, SYMBOLS_META)
DIMENSIONS = {STORE_VERSIONS: dims.STORE_ATTRS, PRODUCT_VERSIONS: dims.PRODUCT_ATTRS}
STATE_BUCKETS = 16


def _top_movers(stored: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    new_rows = lambda ticks: mv.mover_rows(mv.filter_movers(ticks))
    return stored, mg.merge_top_k(stored, sources.added(TICKER), new_rows, mv.rank_order(), mv.TOP_K)


def _latest_ticks(stored: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    new = mv.latest_tick_per_symbol(sources.added(TICKER))
    touched = semi_join(stored, new.select("symbol"), ["symbol"])
    return touched, mg.merge_latest_by_key(touched, new, ["symbol"], mv.NEWEST_ORDER)


def _denorm_ticker(stored: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    facts = tk.tick_facts(sources.added(TICKER))
    return semi_join(stored, facts.select(*tk.TICK_KEY), list(tk.TICK_KEY)), tk.denorm_from_facts(facts, *(sources.now(n) for n in LOOKUPS))


def _star_at(sources: Sources) -> DataFrame:
    return sl.sales_denorm(*(sources.now(n) for n in STAR_SOURCES))


def _sales_denorm(stored: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    tables = [sources.now(n) for n in STAR_SOURCES]
    touched = star_touched(*tables, max(sources.old[n] for n in STAR_SOURCES), None)
    return (semi_join(stored, touched.select(sl.FACT_KEY), [sl.FACT_KEY]),
            sl.sales_star(touched, sl.stores_as_of(tables[1], None), sl.products_as_of(tables[2], None)))


LATEST_TICKS = Model("latest_ticks", (TICKER,), lambda s: mv.latest_tick_per_symbol(s.now(TICKER)), _latest_ticks, ("symbol",),
                     lambda: md5_bucket("symbol", STATE_BUCKETS))
TOP_MOVERS = Model("top_movers", (TICKER,), lambda s: mv.top_movers(s.now(TICKER)), _top_movers)
TOP_MOVERS_CURRENT = Model("top_movers_current", (TICKER,), lambda s: mv.movers_from_latest(s.tables[LATEST_TICKS.name]),
                           lambda stored, s: (stored, mv.movers_from_latest(s.tables[LATEST_TICKS.name])), state=LATEST_TICKS)
DENORM_TICKER = Model("denorm_ticker", (TICKER,), lambda s: tk.denorm_ticker(s.now(TICKER), *(s.now(n) for n in LOOKUPS)), _denorm_ticker,
                      tk.TICK_KEY, lambda: utc_date("event_time"), LOOKUPS)
SALES_DENORM = Model("sales_denorm", STAR_SOURCES, _star_at, _sales_denorm, (sl.FACT_KEY,), lambda: F.trunc("trans_date", "month"))
MODELS = (TOP_MOVERS, TOP_MOVERS_CURRENT, DENORM_TICKER, SALES_DENORM)


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables that the models read."""
    return {name: read_table(spark, folder, name) for name in (TICKER, *STAR_SOURCES, *LOOKUPS)}


def source_versions(tables: Mapping[str, DataFrame], limits: Mapping[str, int] | None = None) -> dict[str, int]:
    """Each source's greatest commit, up to its limit where it has one; a lookup table's version is its checksum."""
    found = {name: rf.content_checksum(tables[name]) for name in LOOKUPS}
    for name in (TICKER, *STAR_SOURCES):
        rows = tables[name].where(F.col("commit_id") <= limits[name]) if limits else tables[name]
        found[name] = rows.agg(F.max("commit_id")).first()[0] or 0
    return found


def run_schedule(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], limits: Mapping[str, int] | None = None) -> DataFrame:
    """Refresh every model in the store at ``root`` and tell what was done.

    Run it again, from any process, whenever sources may have grown. Returns
    ``model_name, action, result_rows, rows_in, rows_out``: ``action`` is
    ``full``, ``incremental`` or ``skip``; the last two count the rows that the
    result gained and lost. ``limits`` holds sources at a version.
    """
    maintainer, current = Maintainer(spark, root, DIMENSIONS), source_versions(tables, limits)
    with ThreadPoolExecutor(len(MODELS)) as pool:  # the models don't depend on each other
        done = list(pool.map(lambda model: (model.name, maintainer.refresh(model, tables, current)), MODELS))
    return spark.createDataFrame([(name, o.action, o.after.n_rows, o.rows_in, o.rows_out) for name, o in done],
                                 "model_name string, action string, result_rows long, rows_in long, rows_out long")


def refresh_touched_partitions(spark: SparkSession, base_dir: str, ticker_last: int = 1328, sales_last: int = 436) -> DataFrame:
    """Bring the denormalized ticks (by day) and the sales star (by month) up to date, rewriting only partitions that change.

    The results are stored at the last versions first, as earlier refreshes would
    have left them. One row for each partition that holds rows before or after.
    """
    maintainer = Maintainer(spark, new_run_dir(spark, "touched-partitions"), DIMENSIONS)
    tables = source_tables(spark, base_dir)
    stored_at = source_versions(tables, {TICKER: ticker_last} | dict.fromkeys(STAR_SOURCES, sales_last))
    now, rows = source_versions(tables), []
    for model in (DENORM_TICKER, SALES_DENORM):
        maintainer.refresh(model, tables, stored_at)
        done = maintainer.refresh(model, tables, now, incremental=True)
        maintainer.store.clean(model.name)
        for value in done.before.parts.keys() | done.after.parts.keys():
            n_rows, _ = done.after.parts.get(value, (0, 0))
            rows.append((model.name, value, n_rows, *done.parts.get(value, (0, 0)), value in done.parts))
    columns = "model_name string, partition_date string, n_rows long, rows_in long, rows_out long, rewritten boolean"
    return spark.createDataFrame(rows, columns).withColumn("partition_date", F.to_date("partition_date"))
