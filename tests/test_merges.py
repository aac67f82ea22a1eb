"""Merges equal full recomputes: a hand-worked matrix and generated histories."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshviews.jobs import merges as jobs
from freshviews.plans import dims
from freshviews.plans import merge as mg
from freshviews.plans import refresh as rf
from freshviews.plans import sales as sl
from freshviews.sources import versions

SALES = ("transaction_id string, sale_price decimal(12,2), item_id long, trans_date date, store_id long, "
         "commit_id long, loaded_at timestamp")
STORES = ("change_id long, id long, commit_id long, op string, manager string, city string, state string, "
          "zip string, region string, changed_at timestamp")
PRODUCTS = ("change_id long, id long, commit_id long, op string, cost decimal(12,2), vendor string, "
            "category string, changed_at timestamp")
T0 = dt.datetime(2025, 1, 1)


def store(change_id, sid, commit, op="upsert", city=None, region="R"):
    return (change_id, sid, commit, op, None, city, None, None, region if op == "upsert" else None, T0)


def product(change_id, pid, commit, op="upsert", cost="1.00"):
    return (change_id, pid, commit, op, Decimal(cost) if op == "upsert" and cost is not None else None, "V", "C", T0)


def fact(tid, store_id, commit, price="10.00", item=1, day=1):
    return (tid, Decimal(price) if price is not None else None, item, dt.date(2025, 1, day), store_id, commit,
            T0 + dt.timedelta(days=commit))


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 9)
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_dimension_change_matrix(spark):
    sales = spark.createDataFrame([fact("f1", 1, 1), fact("f2", 2, 1), fact("f3", 3, 1), fact("f4", 4, 1),
                                   fact("f5", 1, 2), fact("f6", 9, 2)], SALES)
    stores = spark.createDataFrame([store(1, 1, 1, city="a"), store(2, 2, 1, city="b"), store(3, 3, 1, city="c"),
                                    store(4, 2, 2, city="B"), store(5, 3, 2, op="delete"),
                                    store(6, 4, 2, city="d")], STORES)
    products = spark.createDataFrame([product(1, 1, 1)], PRODUCTS)
    ks = dims.changed_keys(stores, 1, 2, dims.STORE_ATTRS)
    kp = dims.changed_keys(products, 1, 2, dims.PRODUCT_ATTRS)
    assert {(r.id, r.change) for r in ks.collect()} == {(2, "update"), (3, "delete"), (4, "insert")}
    touched = mg.touched_facts(sales, 1, 2, mg.affected_facts(sales, 1, ks, kp))
    assert sorted(r.transaction_id for r in touched.collect()) == ["f2", "f3", "f4", "f5", "f6"]
    s2, p2 = sl.stores_as_of(stores, 2), sl.products_as_of(products, 2)
    for how, expected_city, counts in (
            ("left", {"f1": "a", "f2": "B", "f3": None, "f4": "d", "f5": "a", "f6": None}, (2, 3, 0)),
            ("inner", {"f1": "a", "f2": "B", "f4": "d", "f5": "a"}, (2, 1, 1))):
        cold = sl.sales_denorm(sales, stores, products, 1, how)
        fresh = mg.merge_star(cold, touched, s2, p2, how)
        assert {r.transaction_id: r.city for r in fresh.collect()} == expected_city
        assert _rows(fresh) == _rows(sl.sales_denorm(sales, stores, products, 2, how))
        cold_t = cold.join(touched.select("transaction_id"), "transaction_id", "left_semi")
        fresh_t = sl.sales_star(touched, s2, p2, how).select(*cold.columns)
        r = rf.diff_counts(cold_t, fresh_t, ["transaction_id"]).first()
        assert (r.rows_added, r.rows_updated, r.rows_excluded) == counts


@st.composite
def histories(draw):
    n_commits = draw(st.integers(3, 6))
    facts, stores_log, products_log = [], [], []
    for c in range(1, n_commits + 1):
        for _ in range(draw(st.integers(0, 6))):
            tid = f"t{draw(st.integers(0, 12))}"
            facts.append(fact(tid, draw(st.sampled_from([None, 1, 2, 3, 4])), c,
                              draw(st.sampled_from([None, "5.00", "-2.50", "7.25"])),
                              draw(st.sampled_from([None, 1, 2, 3])), draw(st.integers(1, 28))))
            if draw(st.booleans()):
                facts.append(facts[-1])
        for sid in range(1, 5):
            if draw(st.integers(0, 3)) == 0:
                op = draw(st.sampled_from(["upsert", "upsert", "delete"]))
                stores_log.append(store(len(stores_log) + 1, sid, c, op, draw(st.sampled_from(["x", "y", None])),
                                        draw(st.sampled_from(["N", "S", None]))))
        for pid in range(1, 4):
            if draw(st.integers(0, 3)) == 0:
                op = draw(st.sampled_from(["upsert", "upsert", "delete"]))
                products_log.append(product(len(products_log) + 1, pid, c, op,
                                            draw(st.sampled_from(["1.00", "2.00", None]))))
    old = draw(st.integers(1, n_commits - 1))
    return facts, stores_log, products_log, old, n_commits


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_star_merges_equal_full_recompute(spark, history):
    facts, stores_log, products_log, old, new = history
    sales = spark.createDataFrame(facts, SALES)
    stores = spark.createDataFrame(stores_log, STORES)
    products = spark.createDataFrame(products_log, PRODUCTS)
    ks = dims.changed_keys(stores, old, new, dims.STORE_ATTRS)
    kp = dims.changed_keys(products, old, new, dims.PRODUCT_ATTRS)
    touched = mg.touched_facts(sales, old, new, mg.affected_facts(sales, old, ks, kp))
    for how in ("inner", "left"):
        cold = spark.createDataFrame(sl.sales_denorm(sales, stores, products, old, how).collect(),
                                     sl.sales_denorm(sales, stores, products, old, how).schema)
        fresh = mg.merge_star(cold, touched, sl.stores_as_of(stores, new), sl.products_as_of(products, new), how)
        assert _rows(fresh) == _rows(sl.sales_denorm(sales, stores, products, new, how))
    cold_star = sl.sales_denorm(sales, stores, products, old)
    state = mg.merge_chained_summary(mg.summary_state(cold_star), cold_star, touched,
                                     sl.stores_as_of(stores, new), sl.products_as_of(products, new))
    assert _rows(mg.summary_from_state(state)) == _rows(
        sl.sales_by_region_month(sl.sales_denorm(sales, stores, products, new)))


TICK = ("symbol string, last_price double, price_change double, price_change_pct double, high_24h double, "
        "low_24h double, base_volume_24h double, quote_volume_24h double, num_trades_24h long, event_time timestamp, "
        "exchange_id long, commit_id long, committed_at timestamp")


def random_ticks(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        commit = rnd.randint(1, 10)
        late = rnd.random() < 0.2
        minute = commit * 600 - (rnd.randint(60, 3000) if late else rnd.randint(0, 500))
        t = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute) if rnd.random() > 0.03 else None
        sym = rnd.choice(["HOT", "HOT", "HOT", "A", "B", "C", None])
        pct = rnd.choice([None, float("nan"), 3.0, -3.0]) if rnd.random() < 0.1 else rnd.uniform(-9, 9)
        price = None if rnd.random() < 0.05 else rnd.uniform(1, 5)
        rows.append((sym, price, 0.0, pct, 6.0, rnd.choice([0.0, 1.0]), 1.0, rnd.choice([1e7, 2e7, 3e7]),
                     rnd.randint(0, 99), t, rnd.choice([1, 2, None, 9]), commit, t))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
            rows.append(rows[-1][:11] + (commit + 1, t))
    return rows


def test_tick_merges_equal_full_recompute(spark):
    for seed in (1, 2):
        ticks = spark.createDataFrame(random_ticks(seed), TICK)
        old, hot = versions.as_of(ticks, 6), versions.appended(ticks, 6)
        full = jobs.daily_aggregate(ticks)
        combined = mg.combine_group_aggregate(jobs.daily_aggregate(old), jobs.daily_aggregate(hot),
                                              jobs.DAILY_KEYS, jobs.DAILY_COMBINE)
        assert _rows(combined) == _rows(full)
        dated = ticks.withColumn("event_date", F.to_date("event_time"))
        rescanned = mg.merge_group_aggregate(jobs.daily_aggregate(old), dated, hot.withColumn(
            "event_date", F.to_date("event_time")), jobs.DAILY_KEYS, jobs.daily_aggregate)
        assert _rows(rescanned) == _rows(full)
        keyed = dated.where("symbol IS NOT NULL AND event_time IS NOT NULL")
        window = mg.refresh_window_partitions(jobs.day_ranking(old), keyed, versions.appended(keyed, 6),
                                              ["symbol", "event_date"], lambda df: jobs.day_ranking(df.drop("event_date")))
        assert _rows(window) == _rows(jobs.day_ranking(ticks))
        a = jobs._pairable_ticks(ticks)
        b = a.select("symbol", "minute", F.col("commit_id").cast("int").alias("kafka_partition"),
                     F.col("commit_id").alias("kafka_offset"), F.col("event_time").alias("broker_ts"),
                     F.col("last_price").alias("msg_last_price"))
        a_old, a_hot = a.where("commit_id <= 6"), a.where("commit_id > 6")
        b_old, b_hot = b.where("kafka_offset <= 4"), b.where("kafka_offset > 4")
        pairs = mg.merge_fact_fact(jobs.pair_ticks_messages(a_old, b_old), a_old, a_hot, b_old, b_hot,
                                   jobs.pair_ticks_messages)
        assert _rows(pairs) == _rows(jobs.pair_ticks_messages(a, b))


def test_event_time_read_misses_late_rows_that_the_commit_read_keeps(spark):
    ticks = spark.createDataFrame(random_ticks(5), TICK)
    exact = versions.appended(ticks, 6)
    approx = versions.since_time(ticks, 6)
    late = exact.where(F.col("event_time") <= F.lit(dt.datetime(2026, 3, 2) + dt.timedelta(minutes=3600)))
    assert late.count() > 0
    assert approx.join(late, list(late.columns), "left_semi").count() == 0


def test_null_hot_key_removes_only_null_keyed_cold_rows(spark):
    cold = spark.createDataFrame([("a", 1), (None, 2), ("b", None), (None, None)], "s string, t int")
    hot = spark.createDataFrame([(None, None)], "s string, t int")
    from freshviews.operators.joins import anti_join

    kept = sorted((tuple(r) for r in anti_join(cold, hot, ["s", "t"]).collect()), key=repr)
    assert kept == sorted([("a", 1), (None, 2), ("b", None)], key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_refreshes_in_a_row_stay_exact(spark, history):
    facts, stores_log, products_log, _, new = history
    sales = spark.createDataFrame(facts, SALES)
    stores = spark.createDataFrame(stores_log, STORES)
    products = spark.createDataFrame(products_log, PRODUCTS)
    stored = sl.sales_denorm(sales, stores, products, 1)
    for old, step in zip(range(1, new), range(2, new + 1)):
        stored = spark.createDataFrame(stored.collect(), stored.schema)
        ks = dims.changed_keys(stores, old, step, dims.STORE_ATTRS)
        kp = dims.changed_keys(products, old, step, dims.PRODUCT_ATTRS)
        touched = mg.touched_facts(sales, old, step, mg.affected_facts(sales, old, ks, kp))
        stored = mg.merge_star(stored, touched, sl.stores_as_of(stores, step), sl.products_as_of(products, step))
        assert _rows(stored) == _rows(sl.sales_denorm(sales, stores, products, step))
