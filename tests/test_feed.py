"""Feed frames: filters, typing, rejects and the per-frame counts, on hand-built frames."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from freshviews.sources import feed, messages

# Made-up ticker objects for the tests; field values are invented.
GOOD = {"e": "tick24", "E": 1772429532495, "s": "AAAUSDT", "p": "1.5", "P": "-2.5", "o": "10", "c": "11.25",
        "h": "12", "l": "10", "v": "100", "q": "1000000", "n": 42}


def obj(**changes):
    out = dict(GOOD)
    for k, v in changes.items():
        if v is None:
            out.pop(k, None)
        else:
            out[k] = v
    return out


def frames(spark, payloads):
    rows = [(i + 1, dt.datetime(2026, 3, 2, 0, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "frame_id long, received_at timestamp, payload string")


def test_filters_and_types(spark):
    objs = [
        obj(),                                   # kept: volume bound is inclusive
        obj(q="999999.99"),                      # dropped: below the floor
        obj(q=None),                             # dropped: no volume
        obj(s="AAABTC"), obj(s="aaausdt"), obj(s="AAAUSDT "), obj(s=None),  # dropped symbols
        obj(c=None),                             # rejected: missing price
        obj(c="x"),                              # rejected: not a number
        obj(n="4.5"),                            # rejected: trade count not an integer
        obj(P="NaN"),                            # rejected: not finite
    ]
    df = frames(spark, [json.dumps(objs), "[]", '[{"s": "AAAUSDT", "q": "2000000"'])
    ticks = feed.accepted_ticks(df).collect()
    assert len(ticks) == 1
    t = ticks[0]
    assert t.symbol == "AAAUSDT" and t.price_change == 1.5 and t.price_change_pct == -2.5
    assert t.last_price == 11.25 and t.num_trades_24h == 42
    assert t.event_time == dt.datetime(2026, 3, 2, 5, 32, 12, 495000)

    rejects = {(r.frame_id, r.position, r.reason) for r in feed.rejected_objects(df).collect()}
    assert rejects == {(1, 7, "c"), (1, 8, "c"), (1, 9, "n"), (1, 10, "P"), (3, None, "bad_json")}

    quality = {r.frame_id: r for r in feed.frame_quality(df).collect()}
    q1 = quality[1]
    assert (q1.parse_ok, q1.n_objects, q1.n_bad_symbol, q1.n_low_volume, q1.n_rejected, q1.n_accepted) == \
        (True, 11, 4, 2, 4, 1)
    assert quality[2].n_objects == 0 and quality[2].parse_ok
    assert quality[3].parse_ok is False and quality[3].n_objects is None


def test_counts_partition_objects(spark, sf001):
    df = spark.read.parquet(f"{sf001}/feed_frames.parquet")
    q = feed.frame_quality(df).where("parse_ok")
    bad = q.where(F.col("n_bad_symbol") + F.col("n_low_volume") + F.col("n_rejected") + F.col("n_accepted")
                  != F.col("n_objects")).count()
    assert bad == 0
    accepted = q.agg(F.sum("n_accepted")).first()[0]
    assert accepted == feed.accepted_ticks(df).count()


def test_publish_round_trip(spark, sf001):
    df = spark.read.parquet(f"{sf001}/feed_frames.parquet")
    ticks = feed.accepted_ticks(df)
    msgs = messages.encode_messages(ticks)
    back = messages.decode_ticks(msgs)
    cols = list(messages.TICK_COLUMNS)
    assert back.select(*cols).exceptAll(ticks.select(*cols)).count() == 0
    assert ticks.select(*cols).exceptAll(back.select(*cols)).count() == 0
    keys = msgs.select(F.decode("msg_key", "UTF-8").alias("k"), F.get_json_object(F.decode("msg_value", "UTF-8"),
                                                                                    "$.symbol").alias("s"))
    assert keys.where("k <> s").count() == 0
