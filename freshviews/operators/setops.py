"""Set operations on hot and cold sides."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_keys(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union key sets: one row per distinct key."""
    return union_all(*[f.select(*keys) for f in frames]).distinct()
