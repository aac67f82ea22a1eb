"""The movers model: strict bounds, NaN, zero lows, and rankings old and new."""

from __future__ import annotations

import datetime as dt

from freshviews.plans import merge as mg
from freshviews.plans import movers as mv

TICK = ("symbol string, last_price double, price_change double, price_change_pct double, high_24h double, "
        "low_24h double, base_volume_24h double, quote_volume_24h double, num_trades_24h long, event_time timestamp, "
        "exchange_id long, commit_id long, committed_at timestamp")
T0 = dt.datetime(2026, 3, 2)


def tick(symbol, pct, volume=2e7, minute=0, commit=1, low=1.0, high=2.0, price=1.5):
    t = T0 + dt.timedelta(minutes=minute)
    return (symbol, price, 0.0, pct, high, low, 1.0, volume, 7, t, 1, commit, t)


def test_bounds_are_strict_and_nan_fails(spark):
    rows = [tick("A", 3.0), tick("B", -3.0), tick("C", 3.01), tick("D", 5.0, volume=1e7),
            tick("E", float("nan")), tick("F", 5.0, volume=float("nan")), tick("G", None), tick("H", -4.0)]
    got = sorted(r.symbol for r in mv.filter_movers(spark.createDataFrame(rows, TICK)).collect())
    assert got == ["C", "H"]


def test_zero_low_gives_null_range_pct(spark):
    rows = [tick("A", 5.0, low=0.0, high=2.0), tick("B", 5.0, low=None)]
    out = {r.symbol: r for r in mv.ticker_ranges(spark.createDataFrame(rows, TICK)).collect()}
    assert out["A"].range_pct is None and out["A"].range_24h == 2.0
    assert out["B"].range_pct is None and out["B"].range_24h is None


def _rank(df, fn, k):
    return [(r.symbol, r.price_change_pct) for r in fn(df, k).collect()]


def test_rankings_with_k_2(spark):
    cold = [tick("A", 9.0, minute=0), tick("B", -8.0, minute=1), tick("C", 5.0, minute=2)]
    cases = {
        1.0: ([("A", 9.0), ("B", -8.0)], [("B", -8.0), ("C", 5.0)]),
        4.0: ([("A", 9.0), ("B", -8.0)], [("B", -8.0), ("C", 5.0)]),
        10.0: ([("A", 10.0), ("A", 9.0)], [("A", 10.0), ("B", -8.0)]),
    }
    for new_pct, (by_tick, by_symbol) in cases.items():
        rows = cold + [tick("A", new_pct, minute=10, commit=2)]
        df = spark.createDataFrame(rows, TICK)
        assert _rank(df, mv.top_movers, 2) == by_tick
        assert _rank(df, mv.top_movers_current, 2) == by_symbol
        # The same answers from stored results plus the hot tick.
        old, hot = df.where("commit_id <= 1"), df.where("commit_id > 1")
        merged = mg.merge_top_k(mv.top_movers(old, 2), hot, lambda h: mv.mover_rows(mv.filter_movers(h)),
                                mv.rank_order(), 2)
        assert [(r.symbol, r.price_change_pct) for r in merged.collect()] == by_tick
        ranked = mg.merge_top_k_by_key(mv.latest_tick_per_symbol(old), hot, ["symbol"], mv.NEWEST_ORDER,
                                       lambda state: mv.movers_from_latest(state, 2))
        assert [(r.symbol, r.price_change_pct) for r in ranked.collect()] == by_symbol


def test_late_hot_tick_never_replaces_newer_cold(spark):
    rows = [tick("A", 9.0, minute=30, commit=1), tick("A", 4.0, minute=5, commit=2)]
    df = spark.createDataFrame(rows, TICK)
    state = mg.merge_latest_by_key(mv.latest_tick_per_symbol(df.where("commit_id = 1")), df.where("commit_id = 2"),
                                   ["symbol"], mv.NEWEST_ORDER)
    assert [r.price_change_pct for r in state.collect()] == [9.0]
