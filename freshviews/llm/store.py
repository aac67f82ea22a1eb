"""Intermediate tables in the session's shared work folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation of everything before it, and Spark knows the table's size when
it picks a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.session import new_run_dir

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return it as a table over those files."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has another value of a setting for what runs inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_without_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`stored`, and Spark deletes what the work shuffled as soon as the table is written."""
    with setting(df.sparkSession, CLEAN_SHUFFLES, "true"):
        return stored(df, label)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text)`` is in ``kept(doc_id, text_hash)``, all columns unchanged, repeats included.

    ``text_hash`` is ``xxhash64(text)``. Null ids match null ids.
    """
    keys = stored(kept.select(F.col("doc_id").alias("__kept_id"), F.col("text_hash").alias("__kept_hash")).distinct(), "kept")
    same = docs["doc_id"].eqNullSafe(keys["__kept_id"]) & (F.xxhash64(docs["text"]) == keys["__kept_hash"])
    return docs.join(keys, same, "left_semi")
