"""Dimensions kept as change logs.

A change log has one row per change: ``id``, ``commit_id`` (the load),
``change_id``, ``op`` (``upsert`` or ``delete``) and the dimension's attributes
(null on deletes). The dimension as of version v is, per id, the change with
the greatest ``commit_id`` then ``change_id`` among ``commit_id <= v``; the id
exists when that change is an upsert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshviews.operators.latest import latest_per_key

STORE_ATTRS = ("manager", "city", "state", "zip", "region")
PRODUCT_ATTRS = ("cost", "vendor", "category")


def latest_change(log: DataFrame) -> DataFrame:
    """Per id, the change with the greatest commit_id, then change_id."""
    return latest_per_key(log, ["id"], ["commit_id", "change_id"])


def dim_as_of(log: DataFrame, version: int | None, attrs: Sequence[str]) -> DataFrame:
    """The dimension at ``version``: ``id``, attributes, ``commit_id``, ``change_id``."""
    rows = log if version is None else log.where(F.col("commit_id") <= F.lit(version))
    last = latest_change(rows.select("id", "commit_id", "change_id", "op", *attrs))
    return last.where(F.col("op") == "upsert").select("id", *attrs, "commit_id", "change_id")


def changed_keys(log: DataFrame, old: int, new: int | None, attrs: Sequence[str]) -> DataFrame:
    """Ids whose state differs between ``old`` and ``new``: ``(id, change)`` with
    change ``insert``, ``update`` or ``delete``.

    One aggregate per id gives both states (the latest change up to ``old`` and
    up to ``new``) in a single shuffle; only ids with a change after ``old``
    can differ. Attributes compare null-safely, so an id deleted and
    re-inserted with the same values is unchanged.
    """
    rows = log if new is None else log.where(F.col("commit_id") <= F.lit(new))
    state = F.struct("commit_id", "change_id", (F.col("op") == "upsert").alias("present"),
                     *[F.col(c) for c in attrs])
    per_id = rows.groupBy("id").agg(
        F.max(F.when(F.col("commit_id") <= F.lit(old), state)).alias("o"),
        F.max(state).alias("n"))
    moved = per_id.where(F.col("n.commit_id") > F.lit(old))
    was = F.coalesce(F.col("o.present"), F.lit(False))
    now = F.col("n.present")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (F.when(~was & now, "insert")
              .when(was & ~now, "delete")
              .when(was & now & ~same, "update"))
    return moved.select("id", change.alias("change")).where(F.col("change").isNotNull())


def history_intervals(log: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """One validity interval per upsert: ``[valid_from, valid_to)`` in load versions.

    ``valid_to`` is the load of the id's next change (upsert or delete), null
    for the current version. Redelivered changes count once.
    """
    changes = log.dropDuplicates(["change_id"])
    nxt = F.lead("commit_id").over(Window.partitionBy("id").orderBy("commit_id", "change_id"))
    return (
        changes.select("id", "change_id", "commit_id", "op", *attrs, nxt.alias("valid_to"))
        .where(F.col("op") == "upsert")
        .select("id", "change_id", F.col("commit_id").alias("valid_from"), "valid_to", *attrs)
    )
