"""Writing tables: day- and month-partitioned tables, stored versions, replay-safe batches.

Large writes are range-partitioned on the partition column first, so each task
writes one or two partition folders instead of every task writing a small file
into every folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.functions.time import utc_date

TICK_TABLE_COLUMNS = (
    ("symbol", "string", "Symbol of the traded pair"),
    ("last_price", "double", "Last traded price"),
    ("price_change", "double", "Absolute price change over 24 hours"),
    ("price_change_pct", "double", "Price change over 24 hours, in percent"),
    ("high_24h", "double", "Highest price over 24 hours"),
    ("low_24h", "double", "Lowest price over 24 hours"),
    ("base_volume_24h", "double", "Traded volume over 24 hours in the base asset"),
    ("quote_volume_24h", "double", "Traded volume over 24 hours in the quote asset"),
    ("num_trades_24h", "bigint", "Number of trades over 24 hours"),
    ("event_time", "timestamp", "Exchange event time (UTC, millisecond precision)"),
    ("exchange_id", "bigint", "Exchange the tick came from"),
    ("commit_id", "bigint", "Write (micro-batch) that added the row"),
    ("committed_at", "timestamp", "End of the micro-batch that added the row"),
)


def with_event_date(df: DataFrame, time_col: str = "event_time", date_col: str = "event_date") -> DataFrame:
    return df.withColumn(date_col, utc_date(time_col))


def balanced_for_write(df: DataFrame, partition_col: str, *tie_cols: str | Column, n: int | None = None) -> DataFrame:
    """Range-partition on the table's partition column before a large write.

    Each writing task then covers a contiguous range of partition values and
    opens few files. The task count is explicit (default: the session's shuffle
    partitions) so that adaptive execution does not merge a small input back
    into a single writer.
    """
    if n is None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(partition_col), *tie_cols)


def create_tick_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the namespace and the commented, day-partitioned Parquet tick table if absent."""
    if "." in table:
        ns = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    cols = ",\n  ".join(f"{name} {typ} COMMENT '{comment}'" for name, typ, comment in TICK_TABLE_COLUMNS)
    spark.sql(f"""
CREATE TABLE IF NOT EXISTS {table} (
  {cols},
  event_date date COMMENT 'UTC calendar date of event_time'
) USING parquet
PARTITIONED BY (event_date)
LOCATION '{location}'
COMMENT 'Append-only ticker snapshots, one row per symbol per event'
""")


def append_ticks(ticks: DataFrame, table: str) -> None:
    """Append tick rows to the day-partitioned table (columns matched by name)."""
    spark = ticks.sparkSession
    target = [f.name for f in spark.table(table).schema.fields]
    dated = with_event_date(ticks)
    dated = balanced_for_write(dated, "event_date", "symbol", "event_time")
    dated.select(*target).write.insertInto(table)


def write_month_partitioned(df: DataFrame, path: str, date_col: str = "trans_date",
                            month_col: str = "trans_month", mode: str = "append") -> None:
    """Store rows partitioned by the first day of the month of ``date_col``.

    Rows of one date are spread by a hash of the row, so a busy date has several writers.
    """
    out = df.withColumn(month_col, F.trunc(date_col, "month"))
    out = balanced_for_write(out, month_col, date_col, F.xxhash64(*df.columns))
    out.write.mode(mode).partitionBy(month_col).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a new version folder (never over an existing one) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, batch_col: str = "batch_id",
                    partition_cols: Sequence[str] = ()) -> None:
    """Write one batch into its own folder, replacing all that an earlier attempt wrote there.

    A replay with fewer partitions, or with no rows, leaves nothing of the
    earlier attempt. Other batches are not touched.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(f"{path}/{batch_col}={int(batch_id)}"))
