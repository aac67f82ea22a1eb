"""Versioned reads of append-only tables.

Versions are data: an append-only table numbers its writes with an increasing
``commit_id``. Time travel is a filter on that column, which reaches the
Parquet scan (and prunes partitions when the table is partitioned by it), so
reading the hot delta of a large table touches only the new commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMMIT = "commit_id"


def as_of(df: DataFrame, version: int | None, commit_col: str = COMMIT) -> DataFrame:
    """Rows written up to and including ``version`` (all rows when ``None``)."""
    if version is None:
        return df
    return df.where(F.col(commit_col) <= F.lit(version))


def appended(df: DataFrame, after: int, upto: int | None = None, commit_col: str = COMMIT) -> DataFrame:
    """Exactly the rows committed after ``after`` and up to ``upto``: the hot delta."""
    out = df.where(F.col(commit_col) > F.lit(after))
    if upto is not None:
        out = out.where(F.col(commit_col) <= F.lit(upto))
    return out


def since_time(df: DataFrame, after: int, time_col: str = "event_time",
               commit_col: str = COMMIT, committed_col: str = "committed_at") -> DataFrame:
    """Approximate hot delta by event time: rows whose event time is later than
    the last commit time up to ``after``.

    Rows committed later whose event time is at or before that instant (late
    rows) are missed; ``appended`` is the exact read.
    """
    cutoff = df.where(F.col(commit_col) <= F.lit(after)).select(F.max(committed_col)).scalar()
    return df.where(F.col(time_col) > cutoff)


def current_version(df: DataFrame, commit_col: str = COMMIT) -> int | None:
    """The greatest commit id present (one scalar brought to the driver)."""
    return df.select(F.max(commit_col)).first()[0]


def commit_history(df: DataFrame, commit_col: str = COMMIT, committed_col: str = "committed_at") -> DataFrame:
    """One row per commit, newest first: parent, commit time, operation and rows added.

    The aggregate combines map-side; ``lag`` then runs over one row per commit.
    """
    per_commit = df.groupBy(commit_col).agg(
        F.max(committed_col).alias("committed_at"),
        F.count(F.lit(1)).alias("rows_added"),
    )
    parent = F.lag(commit_col).over(Window.orderBy(commit_col))
    return per_commit.select(
        F.col(commit_col).alias("commit_id"),
        parent.alias("parent_id"),
        "committed_at",
        F.lit("append").alias("operation"),
        "rows_added",
    ).orderBy(F.col("commit_id").desc())


def file_inventory(df: DataFrame, commit_col: str = COMMIT) -> DataFrame:
    """Data files of a table with their row count per commit that wrote rows into them."""
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"),
                  F.col("_metadata.file_size").alias("file_size"), commit_col)
        .groupBy("file_path", "file_size", commit_col)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select("file_path", "file_size", F.col(commit_col).alias("added_commit_id"), "record_count",
                F.lit("data").alias("content"))
    )
