"""The refresh runner: versions, audit rows, skipping unchanged sources, writing nothing on reads."""

from __future__ import annotations

import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from freshviews.jobs import refresh as jobs
from freshviews.jobs.movers import top_movers_current
from freshviews.jobs.sales import sales_denorm
from freshviews.plans import movers as mv
from freshviews.plans import refresh as rf
from freshviews.session import work_root
from freshviews.sources import versions
from freshviews.streaming.stateful import _read_or_none


def _files(root):
    out = set()
    for d, _, names in os.walk(root):
        out.update(os.path.join(d, n) for n in names)
    return out


def test_refresh_skips_when_no_source_moved(spark, sf0001):
    root = tempfile.mkdtemp(prefix="fv-refresh-")
    r = rf.Refresher(spark, root)
    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")
    first = r.run("top_movers", {"ticker": (ticks, 1300)}, lambda: mv.top_movers(versions.as_of(ticks, 1300)),
                  "FORCE_FULL", "full")
    assert first.wrote and first.run_id == 1
    before = _files(root)
    again = r.run("top_movers", {"ticker": (ticks, 1300)}, lambda: mv.top_movers(ticks), "FORCE_FULL", "full")
    assert not again.wrote and _files(root) == before
    moved = r.run("top_movers", {"ticker": (ticks, 1344)}, lambda: mv.top_movers(ticks), "FORCE_FULL", "full")
    assert moved.wrote and moved.run_id == 2
    audit = r.audit().orderBy("run_id").collect()
    assert [(a.run_id, a.source_commit_id, a.result_commit_id) for a in audit] == [(1, 1300, 1), (2, 1344, 2)]
    decisions = rf.refresh_decisions(r.audit(), rf.versions_frame(spark, {"ticker": ticks})).collect()
    assert [(d.model_name, d.last_run_id, d.action) for d in decisions] == [("top_movers", 2, "skip")]


@pytest.mark.parametrize("model", ["sales_denorm", "top_movers_current"])
def test_fresh_read_writes_nothing(spark, sf0001, model):
    """With and without a stored version, a fresh read equals a full recompute and leaves every file as it is."""
    store = tempfile.mkdtemp(prefix="fv-fresh-")
    refresher = rf.Refresher(spark, store)
    if model == "sales_denorm":
        jobs._bootstrap_star(refresher, spark, sf0001, 420)
        read, expected = jobs.fresh_read_sales_denorm, sales_denorm(spark, sf0001)
    else:
        jobs._latest_state(refresher, spark.read.parquet(f"{sf0001}/ticker.parquet"), 1330)
        read, expected = jobs.fresh_read_top_movers_current, top_movers_current(spark, sf0001)
    before = _files(work_root(spark)), _files(store)
    cold, stored = read(spark, sf0001), read(spark, sf0001, store=store)
    assert sorted(map(str, cold.collect())) == sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
    assert (_files(work_root(spark)), _files(store)) == before
    with pytest.raises(ValueError):
        read(spark, sf0001, store=tempfile.mkdtemp(prefix="fv-empty-"))


def test_guard_warns_above_join_limit(spark):
    rates = spark.createDataFrame([("a", 1.0), ("b", None)], "source_name string, change_pct double")
    models = [rf.ModelSpec("small", ("a",), 1), rf.ModelSpec("wide", ("a",), 4), rf.ModelSpec("empty", ("b",), 0)]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = {r.model_name: r.strategy for r in rf.guard(rates, models).collect()}
    assert out == {"small": "INCREMENTAL", "wide": "FORCE_FULL", "empty": "FORCE_FULL"}
    assert any("wide" in str(w.message) for w in caught)


def test_refresh_sequence_steps_equal_full_recomputes(spark, sf0001):
    steps = jobs.refresh_sequence(spark, sf0001).orderBy("version").collect()
    assert [s.version for s in steps] == [410, 420, 430, 440]
    from freshviews.jobs.sales import sales_denorm

    for s in steps:
        assert s.rows == sales_denorm(spark, sf0001, s.version).count()


@pytest.mark.parametrize("name", ["refresh_top_movers", "refresh_top_movers_current", "refresh_denorm_ticker"])
def test_refresh_jobs_record_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df.count() > 0


def test_freshness_labels(spark):
    rows = [(1, "m", "ticker", 10, "h1", 1, "2026-01-01 00:00:00"),
            (2, "n", "ticker", 12, "h1", 2, "2026-01-02 00:00:00"),
            (3, "p", "ticker", 12, "h2", 3, "2026-01-03 00:00:00")]
    audit = spark.createDataFrame(rows, "run_id long, model_name string, source_name string, source_commit_id long, "
                                        "source_schema_hash string, result_commit_id long, materialized_at string")
    audit = audit.withColumn("materialized_at", F.to_timestamp("materialized_at"))
    current = spark.createDataFrame([("ticker", 12)], "source_name string, current_version long")
    out = {r.model_name: r.status for r in rf.freshness(audit, current).collect()}
    assert out == {"m": "invalid", "n": "invalid", "p": "fresh"}


def test_failed_attempt_does_not_block_the_retry(spark, sf0001):
    root = tempfile.mkdtemp(prefix="fv-retry-")
    r = rf.Refresher(spark, root)
    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")

    def failing():
        # A result that fails while being written, as a lost job would.
        return ticks.select((F.col("commit_id") / F.lit(0)).cast("long").alias("x")).where(
            F.assert_true(F.lit(False)).isNull())

    with pytest.raises(Exception):
        r.run("top_movers", {"ticker": (ticks, 1300)}, failing, "FORCE_FULL", "full")
    assert r.last_run("top_movers") is None
    ok = r.run("top_movers", {"ticker": (ticks, 1300)}, lambda: mv.top_movers(ticks), "FORCE_FULL", "full")
    assert ok.wrote and ok.run_id == 1 and ok.result.count() == 50


def test_schema_change_recomputes_in_full(spark):
    r = rf.Refresher(spark, tempfile.mkdtemp(prefix="fv-schema-"))
    before = spark.createDataFrame([(1, 5)], "id int, commit_id long")
    after = spark.createDataFrame([(1, 5), (2, 5)], "id long, commit_id long")
    r.run("m", {"s": (before, 5)}, lambda: before, "FORCE_FULL", "full")
    merge = lambda: pytest.fail("merged rows of two schemas")
    run = r.run("m", {"s": (after, 5)}, merge, "APPEND_ONLY", "incremental", recompute=lambda: after)
    assert run.wrote and run.strategy == "FORCE_FULL" and run.result.schema["id"].dataType.simpleString() == "bigint"
    last = r.last_run("m")
    assert (last.refresh_mode, last.rows_added) == ("full", 2)
    assert not r.run("m", {"s": (after, 5)}, merge, "APPEND_ONLY", "incremental", recompute=merge).wrote


def test_only_missing_files_count_as_nothing_stored(spark, tmp_path):
    r = rf.Refresher(spark, str(tmp_path / "new"))
    assert r.audit().count() == 0
    assert _read_or_none(spark, str(tmp_path / "new")) is None
    assert _read_or_none(spark, str(tmp_path)) is None
    with pytest.raises(Exception):
        _read_or_none(spark, "nosuchstore://bucket/state")


def test_a_stored_step_is_not_many_tiny_files(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="fv-sequence-")
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: root)
    jobs.refresh_sequence(spark, sf0001, (400, 410))
    stored = [f for f in _files(root) if "/run_id=2/" in f and f.endswith(".parquet")]
    assert len(stored) == 1
