"""Table layouts: the tick table is created once and appended to; partitions follow UTC days and months."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from freshviews.sources.sinks import append_ticks, create_tick_table, write_month_partitioned


def test_existing_tick_table_is_kept_and_appended(spark, sf0001):
    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")
    location = tempfile.mkdtemp(prefix="fv-table-") + "/ticker"
    table = "market_sink_test.ticker"
    create_tick_table(spark, table, location)
    append_ticks(ticks, table)
    create_tick_table(spark, table, location)
    append_ticks(ticks, table)
    stored = spark.table(table)
    assert stored.count() == 2 * ticks.count()
    comments = {f.name: f.metadata.get("comment") for f in stored.schema.fields}
    assert comments["event_time"] and comments["commit_id"]
    wrong_day = stored.where(F.col("event_date") != F.to_date(F.col("event_time"))).count()
    assert wrong_day == 0
    assert stored.where(F.col("event_time").isNull() & F.col("event_date").isNotNull()).count() == 0


def test_month_partitions(spark, sf0001):
    sales = spark.read.parquet(f"{sf0001}/sales_transactions.parquet")
    path = tempfile.mkdtemp(prefix="fv-month-") + "/sales"
    write_month_partitioned(sales, path)
    stored = spark.read.parquet(path)
    assert stored.count() == sales.count()
    assert stored.where(F.col("trans_month") != F.trunc("trans_date", "month")).count() == 0


def test_a_busy_date_has_several_writers(spark):
    sales = spark.range(20_000).select("id", F.lit("2025-03-09").cast("date").alias("trans_date"))
    path = tempfile.mkdtemp(prefix="fv-month-") + "/sales"
    write_month_partitioned(sales, path)
    rows = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 20_000 and len(rows) > 1 and max(rows) < 10_000


def test_file_inventory_accounts_for_every_row(spark, sf0001):
    from freshviews.jobs.ticks import file_inventory
    from freshviews.sources.versions import file_inventory as inventory

    ticks = spark.read.parquet(f"{sf0001}/ticker.parquet")
    inv = file_inventory(spark, sf0001)
    assert inv.agg(F.sum("record_count")).first()[0] == ticks.count()
    per_commit = {r.added_commit_id: r.n for r in inv.groupBy("added_commit_id").agg(
        F.sum("record_count").alias("n")).collect()}
    assert per_commit == {r.commit_id: r["count"] for r in ticks.groupBy("commit_id").count().collect()}
    # A table written one commit per batch lists one file set per commit.
    path = tempfile.mkdtemp(prefix="fv-inv-") + "/t"
    first = ticks.agg(F.min("commit_id")).first()[0]
    ticks.where(F.col("commit_id") <= first + 50).write.partitionBy("commit_id").parquet(path)
    files = inventory(spark.read.parquet(path)).collect()
    assert all(f"commit_id={r.added_commit_id}" in r.file_path for r in files)
