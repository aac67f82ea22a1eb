"""Keep one row per key: the greatest (or least) by an ordering.

The choice is a ``max`` over a struct of the ordering columns followed by the
whole row. Spark compares structs field by field with nulls lowest and NaN
highest, so "greatest x, then greatest y, nulls lowest" is one aggregate, and
the row itself breaks any remaining tie, which makes the pick deterministic.

Being an aggregate, it is combined map-side before the shuffle: a key holding a
third of all rows sends one partial row per task, not its rows, so hot keys do
not pile into one task the way a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per distinct key (null keys group together): the greatest by ``order``.

    ``order`` lists columns or expressions compared in turn, greatest first,
    nulls lowest. Output columns are ``df``'s, unchanged.
    """
    cols = df.columns
    packed = F.struct(
        *[c.alias(f"o{i}") for i, c in enumerate(_cols(order))],
        F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("best"))
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the least by ``order`` (each column ascending).

    Only use with orderings whose columns are never null (null would sort
    first); negate columns inside ``latest_per_key`` for mixed directions.
    """
    return latest_per_key(df, keys, [-c for c in _cols(order)])
