"""Key checks and key bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (null equal to null) held by more than one row, with ``n`` rows and
    ``n_distinct`` distinct whole rows among them.

    Rows are first counted per whole row, which combines map-side, then per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("__copies").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n") > 1)
    )


def md5_bucket(key: Column | str, n: int) -> Column:
    """Stable bucket of a string key: the first 8 hex digits of its MD5 digest,
    read as an unsigned 32-bit integer, modulo ``n``.

    MD5 is used rather than Spark's internal hash so that any engine can
    reproduce the assignment.
    """
    key = F.col(key) if isinstance(key, str) else key
    prefix = F.substring(F.md5(F.encode(key, "UTF-8")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("long"), F.lit(n)).cast("int")
