"""Stateful stream jobs built on ``foreachBatch`` and replay-safe batch writes.

Every sink here writes a micro-batch into its own ``batch_id`` partition with
dynamic partition overwrite, and reads only partitions of earlier batches, so
a batch replayed after a failure recomputes and replaces exactly what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshviews.functions.time import utc_date
from freshviews.operators.joins import anti_join
from freshviews.operators.latest import latest_per_key
from freshviews.sources.sinks import overwrite_batch
from freshviews.sources.tables import nothing_stored


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` when nothing was written there yet.

    Only a missing or empty path counts as "nothing yet"; any other error
    (an unreachable store, say) propagates rather than resetting the state.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


# --- changelog sink for update-mode aggregations -------------------------------------------

def start_changelog(aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, mode: str = "update") -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's changed rows to its own partition.

    ``mode="complete"`` writes all rows each time, for aggregations that can't tell which ones changed.
    """
    writer = (aggregated.writeStream.outputMode(mode)
              .foreachBatch(lambda df, batch_id: overwrite_batch(df, path, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of a changelog: per key, the row of the latest batch."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = latest_per_key(rows, list(keys), ["batch_id"])
    return latest.select(*cols)


# --- latest row per key, upserted per batch -----------------------------------------------

def upsert_latest(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                  order: Sequence[Column | str]) -> None:
    """Upsert a micro-batch into a latest-per-key state table.

    The new state (the previous batch's state merged with this batch) is
    written as this batch's partition; a late row never replaces a newer one.
    """
    spark = batch.sparkSession
    prior = _read_or_none(spark, path)
    rows = batch
    if prior is not None:
        previous = prior.where(F.col("batch_id") < F.lit(batch_id))
        last = previous.agg(F.max("batch_id")).first()[0]
        if last is not None:
            rows = rows.unionByName(previous.where(F.col("batch_id") == F.lit(last)).drop("batch_id"))
    overwrite_batch(latest_per_key(rows, list(keys), order), path, batch_id)


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table as of its last batch."""
    rows = spark.read.parquet(path)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def start_upsert(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str],
                 order: Sequence[Column | str], available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda df, b: upsert_latest(df, b, path, keys, order))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- first arrival per key -------------------------------------------------------------------

DEDUP_KEYS = ("symbol", "event_time")


def first_arrival(rows: DataFrame) -> DataFrame:
    """Per (symbol, event_time), null equal to null: the row of the smallest commit, then the
    greatest quote volume, then the greatest last price."""
    return latest_per_key(rows, list(DEDUP_KEYS), [-F.col("commit_id"), "quote_volume_24h", "last_price"])


def dedup_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the keys first seen in this micro-batch to a deduplicated tick table.

    The table is partitioned by UTC event date and batch; only the event dates
    present in the batch are read to find keys already stored, so the check
    touches the days a batch covers, not the whole history.
    """
    spark = batch.sparkSession
    best = first_arrival(batch).withColumn("event_date", utc_date("event_time"))
    stored = _read_or_none(spark, path)
    if stored is not None:
        dates = [r[0] for r in best.select("event_date").distinct().collect()]
        known = [d for d in dates if d is not None]
        in_dates = F.col("event_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            in_dates = in_dates | F.col("event_date").isNull()
        seen = stored.where((F.col("batch_id") < F.lit(batch_id)) & in_dates).select(*DEDUP_KEYS)
        best = anti_join(best, seen, list(DEDUP_KEYS), null_safe=True)
    overwrite_batch(best, path, batch_id, partition_cols=("event_date",))


def start_dedup(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda df, b: dedup_batch(df, b, path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- watermarked window counts ---------------------------------------------------------------

def watermark_counts_batch(batch: DataFrame, batch_id: int, path: str, delay_seconds: int,
                           width: str = "15 minutes") -> None:
    """Count one micro-batch's ticks per symbol and window, dropping rows behind their commit's watermark.

    The watermark of a commit is the newest event time of all commits before it
    minus the delay, exactly, however the commits are spread over micro-batches;
    they must arrive in order. Each batch records the newest event time of its
    commits under ``path/marks``. Counts are additive, so each batch writes its
    partial counts to its own partition and a read sums them: no window stays in
    memory, and none older than the watermark is written again.
    """
    from freshviews.plans.windows import window_counts

    spark = batch.sparkSession
    rows = batch.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    own = rows.groupBy("commit_id").agg(F.max("event_time").alias("newest"))
    marks = _read_or_none(spark, f"{path}/marks")
    earlier = marks.where(F.col("batch_id") < F.lit(batch_id)).select("commit_id", "newest") if marks is not None else own.limit(0)
    # One row per commit of the batch and one for each earlier commit.
    before = Window.orderBy("commit_id").rangeBetween(Window.unboundedPreceding, -1)
    watermark = own.unionByName(earlier).select("commit_id", F.max("newest").over(before).alias("newest")).distinct().select(
        F.col("commit_id").alias("__commit"), (F.col("newest") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("__watermark"))
    kept = rows.join(watermark, F.col("commit_id") == F.col("__commit")).where(
        F.col("__watermark").isNull() | (F.col("event_time") >= F.col("__watermark"))).select(*rows.columns)
    overwrite_batch(own, f"{path}/marks", batch_id)
    overwrite_batch(window_counts(kept, width), f"{path}/counts", batch_id)


def start_watermark_counts(stream: DataFrame, path: str, checkpoint: str, delay_seconds: int,
                           width: str = "15 minutes", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, b: watermark_counts_batch(df, b, path, delay_seconds, width))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_watermark_counts(spark: SparkSession, path: str) -> DataFrame:
    """Final counts: the partial counts of every batch, summed per symbol and window."""
    counts = spark.read.parquet(f"{path}/counts")
    return counts.groupBy("symbol", "window_start").agg(F.sum("n_ticks").alias("n_ticks"))
