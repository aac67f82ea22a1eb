"""Stored results continue from run to run and always equal a full recompute."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.jobs import maintained
from freshviews.jobs.maintained import DIMENSIONS, MODELS, SALES_DENORM, STAR_SOURCES, refresh_touched_partitions, run_schedule, source_tables
from freshviews.plans.maintain import Maintainer, Sources
from freshviews.session import new_run_dir
from freshviews.sources.stored_tables import StoredTables
from freshviews.sources.tables import SALES, TICKER


def limits(ticks: int, sales: int) -> dict[str, int]:
    return {TICKER: ticks} | dict.fromkeys(STAR_SOURCES, sales)


def files(spark, root, name):
    return {r[0] for r in StoredTables(spark, root).read(name).select("_metadata.file_path").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_cycle_equals_a_full_recompute(spark, request, folder):
    root, tables = new_run_dir(spark, "schedule"), source_tables(spark, request.getfixturevalue(folder))
    actions = []
    for at in (limits(1300, 400), limits(1320, 402), limits(1320, 402), limits(1344, 440)):
        actions.append({r.model_name: r.action for r in run_schedule(spark, root, tables, at).collect()})
        store = StoredTables(spark, root)
        sources = Sources({**tables, "latest_ticks": store.read("latest_ticks")}, at)
        for model in MODELS:
            stored, full = store.read(model.name), model.full(sources)
            assert stored.exceptAll(full.select(*stored.columns)).isEmpty() and full.select(*stored.columns).exceptAll(stored).isEmpty()
    assert set(actions[0].values()) == {"full"} and set(actions[2].values()) == {"skip"}
    assert "incremental" in actions[1].values()


def test_a_skipped_model_writes_nothing_and_a_new_column_forces_a_full_run(spark, sf0001):
    root, tables = new_run_dir(spark, "schedule"), source_tables(spark, sf0001)
    run_schedule(spark, root, tables)
    before = {m.name: files(spark, root, m.name) for m in MODELS}
    assert {r.action for r in run_schedule(spark, root, tables).collect()} == {"skip"}
    assert before == {m.name: files(spark, root, m.name) for m in MODELS}
    audit = Maintainer(spark, root, DIMENSIONS).audit
    runs = audit().count()
    wider = tables | {TICKER: tables[TICKER].withColumn("note", F.lit(None).cast("string"))}
    done = {r.model_name: (r.action, r.rows_in, r.rows_out) for r in run_schedule(spark, root, wider).collect()}
    assert done["denorm_ticker"] == ("full", 0, 0) and done["sales_denorm"] == ("skip", 0, 0)
    assert audit().count() == runs + 1 + 1 + 1 + 3  # both rankings, the state of one of them, and the ticks with two lookup tables


def test_a_sale_that_changes_month_leaves_its_old_partition(spark, sf0001):
    """One made-up correction moves the only sale of a month to another month."""
    tables = source_tables(spark, sf0001)
    sales = tables[SALES]
    last = sales.agg(F.max("commit_id")).first()[0]
    star = SALES_DENORM.full(Sources(tables, dict.fromkeys(STAR_SOURCES, last)))
    sale = sales.join(star.select("transaction_id"), "transaction_id", "left_semi").orderBy(F.col("commit_id").desc()).limit(1)
    alone = sale.withColumn("transaction_id", F.lit("alone")).withColumn("trans_date", F.lit("2020-05-05").cast("date"))
    moved = alone.withColumn("trans_date", F.lit("2020-07-05").cast("date")).withColumn("commit_id", F.lit(last + 1))
    at = lambda version: dict.fromkeys(STAR_SOURCES, version)
    tables[SALES] = reduce(DataFrame.unionByName, [sales, alone.select(*sales.columns), moved.select(*sales.columns)])
    maintainer = Maintainer(spark, new_run_dir(spark, "moved"), DIMENSIONS)
    maintainer.refresh(SALES_DENORM, tables, at(last))
    kept = files(spark, maintainer.store.root, "sales_denorm")
    done = maintainer.refresh(SALES_DENORM, tables, at(last + 1), incremental=True)
    assert done.parts == {"2020-05-01": (0, 1), "2020-07-01": (1, 0)}
    assert "2020-05-01" in done.before.parts and "2020-05-01" not in done.after.parts
    now = files(spark, maintainer.store.root, "sales_denorm")
    assert len(kept - now) == len(now - kept) == 1


def test_a_refresh_that_died_before_it_was_logged_is_run_again(spark, sf0001, monkeypatch):
    root, tables = new_run_dir(spark, "died"), source_tables(spark, sf0001)
    run_schedule(spark, root, tables, limits(1320, 430))

    def dies(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(StoredTables, "_log", dies)
        with pytest.raises(RuntimeError):
            run_schedule(spark, root, tables)
    run_schedule(spark, root, tables)
    stored = StoredTables(spark, root).read("top_movers")
    full = maintained.TOP_MOVERS.full(Sources(tables, maintained.source_versions(tables)))
    assert sorted(stored.collect(), key=str) == sorted(full.collect(), key=str)


def test_partitions_add_up(spark, sf001):
    rows = refresh_touched_partitions(spark, sf001).collect()
    tables = source_tables(spark, sf001)
    now = maintained.source_versions(tables)
    for model in (maintained.DENORM_TICKER, SALES_DENORM):
        counts = model.full(Sources(tables, now)).groupBy(model.by.cast("date").alias("d")).count().collect()
        assert {r.partition_date: r.n_rows for r in rows if r.model_name == model.name and r.n_rows} == {r["d"]: r["count"] for r in counts}
    assert all(r.rewritten == (r.rows_in + r.rows_out > 0) for r in rows)
    assert {r.rewritten for r in rows} == {True, False}
