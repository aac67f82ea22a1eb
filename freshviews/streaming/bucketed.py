"""The latest row per key in a table split by key, so that a micro-batch rewrites only the buckets it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshviews.operators.joins import semi_join
from freshviews.operators.keys import md5_bucket
from freshviews.operators.latest import latest_per_key
from freshviews.plans.maintain import COPIES, net_change
from freshviews.sources.stored_tables import LOG, PART, StoredTables

STATE = "state"


def upsert_buckets(batch: DataFrame, batch_id: int, store: StoredTables, keys: Sequence[str], order: Sequence[Column | str], buckets: int) -> None:
    """Upsert one micro-batch, and note in the same step what it did to each bucket.

    A late row never replaces a newer one, and a batch that is run again changes
    nothing. Replaced copies of a bucket go once the new one is in place.
    """
    bucket = md5_bucket(keys[0], buckets)
    before = store.state(STATE)
    if before.note.get("batch_id", -1) >= batch_id:
        return
    new = latest_per_key(batch, list(keys), order)
    if not before.version:
        store.replace(STATE, new, bucket, {"batch_id": batch_id, "changed": None})
        return
    # Only buckets that the batch has keys of are read.
    hit = [str(r[0]) for r in new.select(bucket).distinct().collect()]
    known = semi_join(store.read(STATE, hit, before), new.select(*keys), list(keys))
    changed = net_change(known, latest_per_key(known.unionByName(new), list(keys), order), bucket).where(F.col(COPIES) > 0)
    counts = {r[PART]: r["count"] for r in changed.groupBy(PART).count().collect()}
    there = store.read(STATE, counts, before)
    rows = latest_per_key(there.unionByName(new.where(bucket.cast("string").isin(list(counts)))), list(keys), order)
    store.replace(STATE, rows, bucket, {"batch_id": batch_id, "changed": counts}, counts, before)
    store.clean(STATE)


def start_bucketed_upsert(stream: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column | str], buckets: int) -> StreamingQuery:
    """Run the upsert over all input there is, from the checkpoint under ``path`` on."""
    store = StoredTables(stream.sparkSession, f"{path}/table")
    return (stream.writeStream.foreachBatch(lambda df, batch_id: upsert_buckets(df, batch_id, store, keys, order, buckets))
            .option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start())


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of every key."""
    return StoredTables(spark, f"{path}/table").read(STATE)


def bucket_history(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """``batch_id, bucket, n_symbols, n_changed, rewritten`` for every micro-batch and bucket, from the table's log."""
    log = spark.read.schema(LOG).parquet(f"{path}/table/log/{STATE}").withColumn(
        "done", F.from_json("note", "batch_id long, changed map<string,long>"))
    sizes = log.groupBy("done.batch_id", "part").agg(F.sum("n_rows").alias("n_symbols"))
    each = (log.groupBy("done.batch_id").agg(F.first("done.changed").alias("changed"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")).withColumn("part", F.col("bucket").cast("string")))
    n = F.coalesce("n_symbols", F.lit(0)).cast("long")
    # The first batch fills the table: all of its rows are new.
    changed = F.when(F.col("changed").isNull(), n).otherwise(F.coalesce(F.try_element_at("changed", "part"), F.lit(0)))
    return each.join(sizes, ["batch_id", "part"], "left").select(
        "batch_id", "bucket", n.alias("n_symbols"), changed.alias("n_changed"), (changed > 0).alias("rewritten"))
