"""Sorting operators: top-k and a gap-free global ordinal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Plans as ``TakeOrderedAndProject``: every task keeps only its own k best
    rows, so nothing close to the input size is sorted or shuffled.
    """
    return df.orderBy(*order).limit(k)


def global_ordinal(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``, counting up by one, without a single-task window.

    The rows are range-partitioned and sorted within partitions, stored with a
    checkpoint so both passes see the same partitions, and numbered within
    each partition. Per-partition counts (one row per partition, so their size
    is bounded by the partition count) give each partition's offset. The
    result keeps the sorted partition order.
    """
    spark = df.sparkSession
    from freshviews.session import work_root

    work_root(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = ranged.join(F.broadcast(offsets), "__part", "left")
    pos = F.coalesce(F.col("__off"), F.lit(0)) + local + F.lit(1)
    cols = [c for c in df.columns]
    return out.select(pos.alias(name), *cols)


def rank_within_groups(df: DataFrame, groups: list[str], value: Column, rank_name: str = "rank",
                       count_name: str = "group_rows") -> DataFrame:
    """``rank()`` by ``value`` descending (nulls last) within ``groups``, plus each group's row count,
    without a window over a whole group.

    A window puts each group in one task, so a group holding a third of the
    rows becomes one task. Here rows get a global position from a range
    partitioned sort instead (which splits a big group across tasks); a row's
    rank is the first position of its value minus the first position of its
    group, plus one. Both first positions and the counts are aggregates
    (combined map-side) joined back on the group and value keys.
    """
    v = "__rank_value"
    keyed = df.withColumn(v, value)
    order = [F.col(g).asc_nulls_last() for g in groups] + [F.col(v).desc_nulls_last()]
    positioned = global_ordinal(keyed, order, "__pos")
    per_group = positioned.groupBy(*groups).agg(F.min("__pos").alias("__gfirst"),
                                                F.count(F.lit(1)).alias(count_name))
    per_value = positioned.groupBy(*groups, v).agg(F.min("__pos").alias("__vfirst"))

    def cond(left: DataFrame, right: DataFrame, cols: list[str]):
        c = None
        for k in cols:
            e = left[k].eqNullSafe(right[k])
            c = e if c is None else c & e
        return c

    pv = per_value.alias("pv")
    pg = per_group.alias("pg")
    ranks = pv.join(pg, cond(pv, pg, groups)).select(
        *[pv[g] for g in groups], pv[v], (pv["__vfirst"] - pg["__gfirst"] + 1).cast("int").alias(rank_name),
        pg[count_name])
    pos = positioned.alias("p")
    r = ranks.alias("r")
    out = pos.join(r, cond(pos, r, groups + [v]))
    return out.select(*[pos[c] for c in df.columns], r[rank_name], r[count_name])
