"""Upkeep of the stored tick table: repair it from the retained topic, merge its small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date
from freshviews.operators.joins import anti_join
from freshviews.session import new_run_dir
from freshviews.sources import messages
from freshviews.sources.stored_tables import StoredTables
from freshviews.sources.tables import TICKER, TICKER_MESSAGES, read_table

TICK_KEY = ["symbol", "event_time"]
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
QUARANTINE = "quarantine"
ROWS_PER_FILE = 1_000_000


def missing_ticks(topic: DataFrame, ticks: DataFrame) -> DataFrame:
    """Valid messages' ticks that ``ticks`` lacks, one for each symbol and event time: the first that the broker had."""
    order = ["broker_ts", *MESSAGE_KEY]
    valid = messages.validate(topic, keep=tuple(order)).where(F.col("reason").isNull() & F.col("event_time").isNotNull())
    lacking = anti_join(valid, ticks.select(*TICK_KEY), TICK_KEY, null_safe=False)
    first = F.min(F.struct(*order, F.struct(*messages.TICK_COLUMNS).alias("tick"))).alias("first")
    return lacking.groupBy(*TICK_KEY).agg(first).select("first.tick.*")


def replay_topic(store: StoredTables, topic: DataFrame) -> int | None:
    """Add the ticks that the stored table lacks as one commit, and return its id; ``None`` if nothing was missing.

    Invalid messages go to the quarantine, each once. A repeated replay writes
    nothing.
    """
    stored = store.read(TICKER)
    commit = (stored.agg(F.max("commit_id")).first()[0] or 0) + 1
    known = {"commit_id": F.lit(commit).cast("long"), "committed_at": F.current_timestamp()}
    added = missing_ticks(topic, stored).withColumns(known)
    rest = {f.name: F.lit(None).cast(f.dataType) for f in stored.schema if f.name not in added.columns}
    before = store.state(TICKER)
    after = store.append(TICKER, added.withColumns(rest).select(*stored.columns), utc_date("event_time"))

    invalid = messages.validate(topic, keep=tuple(MESSAGE_KEY)).where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason")
    if store.state(QUARANTINE).version:
        invalid = anti_join(invalid, store.read(QUARANTINE).select(*MESSAGE_KEY), MESSAGE_KEY)
    store.append(QUARANTINE, invalid)
    return commit if after.version > before.version else None


def replay_topic_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the tick table after an outage: replay the whole retained topic and return the ticks that were missing."""
    store = StoredTables(spark, new_run_dir(spark, "topic-replay"))
    store.append(TICKER, read_table(spark, base_dir, TICKER), utc_date("event_time"))
    commit = replay_topic(store, read_table(spark, base_dir, TICKER_MESSAGES))
    return store.read(TICKER).where(F.col("commit_id") == F.lit(commit)).select(*messages.TICK_COLUMNS, "commit_id")


def compact_tick_table(spark: SparkSession, base_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the small files that micro-batches leave in the tick table, and list the files of each day before and after.

    The table is stored first as a stream leaves it, every commit in files of its own.
    """
    store, ticks = StoredTables(spark, new_run_dir(spark, "compaction")), read_table(spark, base_dir, TICKER)
    before = store.append(TICKER, ticks, utc_date("event_time"), apart="commit_id")
    after = store.compact(TICKER, utc_date("event_time"), rows_per_file)
    files = [(value, n, after.parts[value][1]) for value, (_, n) in before.parts.items()]
    files = spark.createDataFrame(files, "day string, files_before long, files_after long")
    days = store.read(TICKER).groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("commit_id").alias("n_commits"))
    return days.join(files, days["event_date"].cast("string").eqNullSafe(files["day"])).drop("day")
