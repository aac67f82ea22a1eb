"""Stream jobs over several micro-batches: restarts, replays, dedup, upserts and watermarks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F
from freshviews.jobs import streams as jobs_streams
from freshviews.plans import movers as mv
from freshviews.plans import windows as win
from freshviews.sources.messages import TICK_COLUMNS, decode_ticks, encode_messages
from freshviews.sources.stored_tables import StoredTables
from freshviews.streaming import ingest, stateful
from freshviews.streaming.bucketed import bucket_history, upsert_buckets
from freshviews.streaming.replay import stop_after, write_capped

TICK = ("symbol string, last_price double, price_change double, price_change_pct double, high_24h double, "
        "low_24h double, base_volume_24h double, quote_volume_24h double, num_trades_24h long, event_time timestamp, "
        "exchange_id long, commit_id long, committed_at timestamp")
T0 = dt.datetime(2026, 3, 2)


def tick(sym, minute, commit, qv=1e7, price=1.0, pct=1.0):
    t = T0 + dt.timedelta(minutes=minute) if minute is not None else None
    return (sym, price, 0.0, pct, 2.0, 1.0, 1.0, qv, 3, t, 1, commit, T0)


def write_commits(spark, rows, folder):
    """One Parquet file per commit, in commit order, like a stream of micro-batches."""
    df = spark.createDataFrame(rows, TICK)
    commits = sorted({r[11] for r in rows})
    for c in commits:
        df.where(F.col("commit_id") == c).coalesce(1).write.parquet(f"{folder}/c{c:04d}")
    return df


def run_dir():
    return tempfile.mkdtemp(prefix="fv-stream-")


def _files_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder + "/*")


def test_dedup_keeps_first_arrival_across_batches(spark):
    d = run_dir()
    rows = [tick("A", 1, 1, qv=1.0), tick("A", 1, 1, qv=2.0), tick("B", 2, 1), tick(None, None, 1),
            tick("A", 1, 2, qv=9.0), tick("B", 3, 2), tick(None, None, 2), tick("A", 1, 3)]
    df = write_commits(spark, rows, f"{d}/in")
    q = stateful.start_dedup(_files_stream(spark, f"{d}/in", df.schema), f"{d}/out", f"{d}/ck")
    q.awaitTermination()
    out = spark.read.parquet(f"{d}/out")
    got = sorted(((r.symbol, r.event_time, r.commit_id, r.quote_volume_24h) for r in out.collect()), key=repr)
    assert got == sorted([("A", T0 + dt.timedelta(minutes=1), 1, 2.0), ("B", T0 + dt.timedelta(minutes=2), 1, 1e7),
                          (None, None, 1, 1e7), ("B", T0 + dt.timedelta(minutes=3), 2, 1e7)], key=repr)
    # The third batch held only a repeat, so it added no rows.
    assert out.select("batch_id").distinct().count() == 2
    # Replaying a batch by hand replaces its rows instead of adding them.
    stateful.dedup_batch(df.where("commit_id = 2"), 1, f"{d}/out")
    assert spark.read.parquet(f"{d}/out").count() == 4


def test_upsert_state_never_takes_a_late_row(spark):
    d = run_dir()
    rows = [tick("A", 30, 1, price=1.0), tick("B", 5, 1), tick("A", 10, 2, price=2.0), tick("C", 1, 2),
            tick("A", 40, 3, price=3.0)]
    df = write_commits(spark, rows, f"{d}/in")
    q = stateful.start_upsert(_files_stream(spark, f"{d}/in", df.schema), f"{d}/state", f"{d}/ck", ["symbol"],
                              mv.NEWEST_ORDER)
    q.awaitTermination()
    state = {r.symbol: r.last_price for r in stateful.read_latest_state(spark, f"{d}/state").collect()}
    assert state == {"A": 3.0, "B": 1.0, "C": 1.0}


def test_ingest_restarts_from_checkpoint_without_duplicates(spark, sf0001):
    d = run_dir()
    msgs = spark.read.parquet(f"{sf0001}/ticker_messages.parquet")
    first, second = msgs.where("kafka_offset % 2 = 0"), msgs.where("kafka_offset % 2 = 1")
    first.write.mode("append").parquet(f"{d}/in")
    q = ingest.start_ingest(ingest.file_stream(spark, f"{d}/in"), f"{d}/table", f"{d}/ck", available_now=True)
    q.awaitTermination()
    n1 = spark.read.parquet(f"{d}/table").count()
    assert n1 == first.count()
    # Restart with no new input: nothing is written twice.
    q = ingest.start_ingest(ingest.file_stream(spark, f"{d}/in"), f"{d}/table", f"{d}/ck", available_now=True)
    q.awaitTermination()
    assert spark.read.parquet(f"{d}/table").count() == n1
    # New input after the restart is appended once.
    second.write.mode("append").parquet(f"{d}/in")
    q = ingest.start_ingest(ingest.file_stream(spark, f"{d}/in"), f"{d}/table", f"{d}/ck", available_now=True)
    q.awaitTermination()
    assert spark.read.parquet(f"{d}/table").count() == msgs.count()


def test_throttled_ingest_tags_batches(spark, sf0001):
    d = run_dir()
    msgs = spark.read.parquet(f"{sf0001}/ticker_messages.parquet")
    for i in range(3):
        msgs.where(f"kafka_offset % 3 = {i}").coalesce(1).write.mode("append").parquet(f"{d}/in")
    q = ingest.start_throttled_ingest(ingest.file_stream(spark, f"{d}/in", max_files_per_trigger=1),
                                      f"{d}/table", f"{d}/ck", processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    out = spark.read.parquet(f"{d}/table")
    assert out.count() == msgs.count()
    assert sorted(r[0] for r in out.select("batch_id").distinct().collect()) == [0, 1, 2]


def test_watermarked_stream_equals_backfill(spark):
    d = run_dir()
    rows = [tick("A", 0, 1), tick("A", 200, 1), tick("A", 100, 2), tick("A", 130, 2), tick("B", 139, 2),
            tick("A", 300, 3), tick("A", 150, 3), tick("B", 290, 3), tick("A", 240, 4)]
    df = write_commits(spark, rows, f"{d}/in")
    q = stateful.start_watermark_counts(_files_stream(spark, f"{d}/in", df.schema), f"{d}/out", f"{d}/ck", 3600)
    q.awaitTermination()
    streamed = stateful.read_watermark_counts(spark, f"{d}/out")
    backfill = win.late_data_counts(df)
    def key(r):
        return (r.symbol, r.window_start, r.n_ticks)

    assert sorted(map(key, streamed.collect())) == sorted(map(key, backfill.collect()))
    # Commit 2's rows (minutes 100, 130, 139) lie behind its watermark (200 - 60); the rest are kept,
    # including minute 240 of commit 4, exactly on its watermark (300 - 60).
    assert backfill.agg(F.sum("n_ticks")).first()[0] == 6


def test_publish_then_stream_ingest_round_trip(spark, sf0001):
    d = run_dir()
    from freshviews.sources import feed

    ticks = feed.accepted_ticks(spark.read.parquet(f"{sf0001}/feed_frames.parquet"))
    msgs = encode_messages(ticks).select(F.lit("market.ticks").alias("topic"), F.lit(0).alias("kafka_partition"),
                                         F.monotonically_increasing_id().alias("kafka_offset"), "msg_key", "msg_value",
                                         F.current_timestamp().alias("broker_ts"))
    msgs.write.mode("append").parquet(f"{d}/in")
    q = ingest.start_ingest(ingest.file_stream(spark, f"{d}/in"), f"{d}/table", f"{d}/ck", available_now=True)
    q.awaitTermination()
    back = spark.read.parquet(f"{d}/table").select(*TICK_COLUMNS)
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0
    assert os.path.isdir(f"{d}/table")


def test_windowed_aggregations_stream_equals_batch(spark):
    d = run_dir()
    rows = [tick("A", m, 1 + m // 40, price=1.0 + m / 100.0, pct=(m % 7) - 3.0) for m in range(0, 200, 3)]
    rows += [tick("B", 5, 4, price=float("nan")), tick("A", 7, 5, price=9.0), tick(None, 9, 5), tick("A", 11, 5)]
    df = write_commits(spark, rows, f"{d}/in")
    for name, fn, keys in (("bars", win.ohlcv_bars, ["symbol", "window_start"]),
                           ("sliding", win.sliding_window_stats, ["symbol", "window_start"])):
        q = stateful.start_changelog(fn(_files_stream(spark, f"{d}/in", df.schema)), f"{d}/{name}",
                                     f"{d}/ck-{name}")
        q.awaitTermination()
        streamed = stateful.read_changelog(spark, f"{d}/{name}", keys)
        batch = fn(df)
        # Sums accumulate in another order across micro-batches; compare doubles to 9 places.
        cols = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in batch.dtypes]
        streamed, batch = streamed.select(*cols), batch.select(*cols)
        assert streamed.exceptAll(batch).count() == 0
        assert batch.exceptAll(streamed).count() == 0


def test_a_throttled_ingest_goes_on_where_it_stopped(spark, sf0001):
    d = run_dir()
    msgs = spark.read.parquet(f"{sf0001}/ticker_messages.parquet")
    n = write_capped(msgs, f"{d}/in", 80)

    def start():
        return ingest.start_throttled_ingest(ingest.file_stream(spark, f"{d}/in", 1), f"{d}/table", f"{d}/ck", "200 milliseconds")

    stop_after(start(), 2)
    assert spark.read.parquet(f"{d}/table").count() < msgs.count()
    stop_after(start(), n)
    assert spark.read.parquet(f"{d}/table").count() == msgs.count()


def test_late_rows_are_judged_by_commit_however_commits_arrive(spark, odd, sf0001):
    for folder in (odd, sf0001):
        expected = win.late_data_counts(spark.read.parquet(f"{folder}/ticker.parquet"))
        for runs in (1, 3):
            found = jobs_streams.late_data_watermark(spark, folder, runs)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, sf0001):
    d = run_dir()
    rows = [tick(s, 10, 1) for s in "ABCDEFGH"]
    store = StoredTables(spark, f"{d}/table")
    upsert = lambda batch_id, *new: upsert_buckets(spark.createDataFrame(list(new), TICK), batch_id, store, ["symbol"], mv.NEWEST_ORDER, 16)
    files = lambda: {r[0] for r in store.read("state").select("_metadata.file_path").distinct().collect()}
    upsert(0, *rows)
    before = files()
    upsert(1, tick("A", 20, 2, price=7.0), tick("B", 5, 2, price=9.0))  # B's tick is late
    after = files()
    assert len(before - after) == len(after - before) == 1
    upsert(1, tick("A", 20, 2, price=7.0), tick("B", 5, 2, price=9.0))
    assert files() == after
    changed = bucket_history(spark, d, 16).where("batch_id = 1 AND rewritten").collect()
    assert [r.n_changed for r in changed] == [1]
    assert {r.symbol: r.last_price for r in store.read("state").collect()} == {r.symbol: r.last_price for r in spark.createDataFrame(rows, TICK).collect()} | {"A": 7.0}


def test_all_buckets_together_are_the_latest_ticks(spark, sf0001):
    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")
    rows = jobs_streams.bucketed_symbol_state(spark, sf0001, first_upto=1340).collect()
    assert len(rows) == 16 * (1 + ticks.where("commit_id > 1340").select("commit_id").distinct().count())
    last = max(r.version for r in rows)
    assert sum(r.n_symbols for r in rows if r.version == last) == mv.latest_tick_per_symbol(ticks).count()
    assert all(r.rewritten for r in rows if r.n_changed) and not all(r.rewritten for r in rows)
