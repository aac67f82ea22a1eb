"""Ordering operators against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from freshviews.operators.latest import latest_per_key
from freshviews.operators.ordering import global_ordinal


def test_global_ordinal_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5]), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "d int, id string").repartition(7)
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    got = [(r.position, r.d, r.id) for r in global_ordinal(df, order).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(d, i) for _, d, i in got] == expected


def test_latest_per_key_nulls_lowest_and_null_keys_group(spark):
    rows = [("a", 1, None), ("a", 1, 5.0), ("a", 0, 9.0), (None, 2, 1.0), (None, 3, None)]
    df = spark.createDataFrame(rows, "k string, v int, w double")
    got = {r.k: (r.v, r.w) for r in latest_per_key(df, ["k"], ["v", "w"]).collect()}
    assert got == {"a": (1, 5.0), None: (3, None)}


def test_rank_within_groups_matches_window(spark):
    from pyspark.sql import Window

    from freshviews.operators.ordering import rank_within_groups

    rnd = random.Random(11)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5, -3.5]),
             i) for i in range(2500)]
    df = spark.createDataFrame(rows, "g string, v double, id int").repartition(5)
    got = {r.id: (r.rank, r.group_rows) for r in rank_within_groups(df, ["g"], F.abs("v")).collect()}
    w = Window.partitionBy("g")
    expected = df.select("id", F.rank().over(w.orderBy(F.abs("v").desc_nulls_last())).alias("rank"),
                         F.count(F.lit(1)).over(w).alias("n"))
    assert got == {r.id: (r.rank, r.n) for r in expected.collect()}


def test_sales_sorted_by_date_returns_rows_in_position_order(spark, sf0001):
    from freshviews.jobs.sales import sales_sorted_by_date

    rows = sales_sorted_by_date(spark, sf0001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.trans_date, r.transaction_id) for r in rows]
    assert keys == sorted(keys)
