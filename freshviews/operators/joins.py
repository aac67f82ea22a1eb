"""Equi-joins used by the models and merges.

Strategy selection is left to Catalyst and adaptive execution: a side is
broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join shuffles on its
keys and skewed keys are split by the adaptive skew-join rule. Nothing here
forces a broadcast of a side whose size grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def _condition(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
               right_keys: Sequence[str], null_safe: bool) -> Column:
    conds = []
    for lk, rk in zip(left_keys, right_keys, strict=True):
        lc, rc = left[lk], right[rk]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, conds)


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str],
              key_cols: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (an ``IN`` subquery), each at most once."""
    key_cols = list(key_cols or on)
    return df.join(keys, _condition(df, keys, on, key_cols, null_safe), "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str],
              key_cols: Sequence[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys``.

    Null-safe by default: a null in ``keys`` removes only rows with a null in
    the same place, unlike SQL ``NOT IN`` where one null removes every row.
    Multi-column keys plan as a hash or sort-merge join, never a nested loop.
    """
    key_cols = list(key_cols or on)
    return df.join(keys, _condition(df, keys, on, key_cols, null_safe), "left_anti")


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a dimension's ``columns`` onto a fact by ``fact_key = dim_key``.

    ``how`` is ``inner`` (unmatched facts vanish) or ``left`` (they keep null
    dimension columns). Null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    d = dim.select(dim[dim_key].alias("__dim_key"), *[dim[c] for c in columns])
    joined = fact.join(d, fact[fact_key] == d["__dim_key"], how)
    return joined.drop("__dim_key")
