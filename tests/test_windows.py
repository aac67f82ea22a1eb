"""Window jobs against independent computations on generated ticks."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from freshviews.plans import windows as win

TICK = ("symbol string, last_price double, price_change double, price_change_pct double, high_24h double, "
        "low_24h double, base_volume_24h double, quote_volume_24h double, num_trades_24h long, event_time timestamp, "
        "exchange_id long, commit_id long, committed_at timestamp")


def ticks(spark, seed: int, n: int = 600):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2)
    rows, clock = [], {s: 0.0 for s in ("HOT", "A", "B")}
    for _ in range(n):
        sym = rnd.choice(["HOT", "HOT", "HOT", "A", "B"])
        # Gaps around the 30-minute session gap, including exactly 30 minutes.
        clock[sym] += rnd.choice([0.0, 1.0, 12.5, 29.99, 30.0, 30.01, 95.0])
        t = t0 + dt.timedelta(minutes=clock[sym])
        price = rnd.choice([1.0, 2.0, float("nan"), None, 3.5])
        rows.append((sym, price, 0.0, 1.0, 2.0, 1.0, 1.0, 1e7, 5, t, 1, 1, t0))
    rows.append((None, 1.0, 0.0, 1.0, 2.0, 1.0, 1.0, 1e7, 5, t0, 1, 1, t0))
    rows.append(("A", 1.0, 0.0, 1.0, 2.0, 1.0, 1.0, 1e7, 5, None, 1, 1, t0))
    return spark.createDataFrame(rows, TICK)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)


def test_bucketed_sessions_equal_spark_session_windows(spark):
    # A tick exactly one gap after the previous one starts a new session in both.
    for seed in (3, 4):
        df = ticks(spark, seed)
        ours = win.session_window_stats(df)
        spark_sessions = win.session_window_stream(df)
        assert _rows(ours) == _rows(spark_sessions.select(*ours.columns))


def test_rolling_measures_equal_a_scan_of_every_horizon(spark):
    df = ticks(spark, 9).unionByName(ticks(spark, 10))
    rows = [r for r in df.collect() if r.symbol and r.event_time and r.last_price is not None and r.last_price == r.last_price]
    expected = []
    for r in rows:
        own = [o for o in rows if o.symbol == r.symbol and dt.timedelta(0) <= r.event_time - o.event_time <= dt.timedelta(hours=1)]
        volume = [1 + o.num_trades_24h % 10 for o in own]
        vwap = sum(o.last_price * v for o, v in zip(own, volume, strict=True)) / sum(volume)
        spread = statistics.stdev(o.last_price for o in own) if len(own) > 1 else None
        expected.append((r.symbol, r.event_time, r.last_price, round(vwap, 9), spread if spread is None else round(spread, 9), len(own)))
    found = [(r.symbol, r.event_time, r.last_price, round(r.vwap, 9), r.volatility if r.volatility is None else round(r.volatility, 9), r.n_in_horizon)
             for r in win.rolling_vwap_volatility(df).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_a_hundred_thousand_ticks_in_one_hour(spark):
    row = "'A' AS symbol, timestamp_micros(1772409600000000 + id * 36000) AS event_time, 1L AS commit_id, 1.5D AS last_price, id AS num_trades_24h"
    rows = win.rolling_vwap_volatility(spark.range(100_000).selectExpr(*row.split(", ")))
    assert rows.agg({"n_in_horizon": "sum", "volatility": "max"}).first()[:] in [(5_000_050_000, 0.0), (0.0, 5_000_050_000)]
