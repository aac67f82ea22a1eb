"""Repair and compaction of the stored tick table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date
from freshviews.jobs.tick_table import QUARANTINE, compact_tick_table, replay_topic, replay_topic_ticks
from freshviews.session import new_run_dir
from freshviews.sources import messages
from freshviews.sources.stored_tables import StoredTables
from freshviews.sources.tables import TICKER


def files(table):
    return {r[0] for r in table.select("_metadata.file_path").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_missing_ticks_are_added_once(spark, request, folder):
    base = request.getfixturevalue(folder)
    ticks, topic = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("ticker", "ticker_messages"))
    there = {(r.symbol, r.event_time) for r in ticks.select("symbol", "event_time").collect()}
    expected = {}
    valid = messages.validate(topic, keep=("broker_ts", "topic", "kafka_partition", "kafka_offset")).where("reason IS NULL AND event_time IS NOT NULL")
    for r in sorted(valid.collect(), key=lambda r: r[:4]):
        if (r.symbol, r.event_time) not in there:
            expected.setdefault((r.symbol, r.event_time), r.last_price)
    found = replay_topic_ticks(spark, base).collect()
    assert {(r.symbol, r.event_time): r.last_price for r in found} == expected and len(found) == len(expected)

    store = StoredTables(spark, new_run_dir(spark, "replay"))
    store.append(TICKER, ticks, utc_date("event_time"))
    old = files(store.read(TICKER))
    commit = replay_topic(store, topic)
    assert (commit is None) == (not expected)
    assert old <= files(store.read(TICKER))
    versions = [store.state(name).version for name in (TICKER, QUARANTINE)]
    assert replay_topic(store, topic) is None
    assert versions == [store.state(name).version for name in (TICKER, QUARANTINE)]
    assert store.read(QUARANTINE).count() == messages.validate(topic).where("reason IS NOT NULL").count()


def test_compaction_keeps_every_row(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticker.parquet")
    for per_file in (1_000_000, 50):
        rows = compact_tick_table(spark, odd, per_file).collect()
        counts = {r.d: (r.n, r.c) for r in ticks.groupBy(utc_date("event_time").alias("d")).agg(
            F.count("*").alias("n"), F.count_distinct("commit_id").alias("c")).collect()}
        assert {r.event_date: (r.n_rows, r.n_commits) for r in rows} == counts
        assert all(r.n_commits <= r.files_before and r.files_after <= min(r.files_before, 1 + 2 * r.n_rows / per_file) for r in rows)


def test_compacting_again_changes_no_file_and_a_stopped_run_no_row(spark, sf0001, monkeypatch):
    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")
    store, day = StoredTables(spark, new_run_dir(spark, "compaction")), utc_date("event_time")
    store.append(TICKER, ticks, day, apart="commit_id")

    def dies(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(StoredTables, "_log", dies)
        with pytest.raises(RuntimeError):
            store.compact(TICKER, day)
    assert store.read(TICKER).count() == ticks.count()
    store.compact(TICKER, day)
    table = store.read(TICKER)
    assert table.exceptAll(ticks).isEmpty() and ticks.exceptAll(table).isEmpty()
    before = files(table)
    assert len(before) == ticks.select(day).distinct().count()
    store.compact(TICKER, day)
    assert files(store.read(TICKER)) == before


def test_rows_that_went_missing_stop_a_rewrite(spark):
    store = StoredTables(spark, new_run_dir(spark, "rewrite"))
    before = store.append("t", spark.range(10), F.col("id") % 2)
    with pytest.raises(RuntimeError):
        store.replace("t", spark.range(9), F.col("id") % 2, parts=["0", "1"], same_rows=True)
    with pytest.raises(ValueError):
        store.replace("t", spark.range(10), F.col("id") % 2, parts=["0"])
    assert store.state("t") == before
