"""Malformed numbers, times and JSON cost only themselves. All inputs are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from freshviews.functions.ticker import is_mover
from freshviews.sources import feed, messages
from freshviews.sources.sinks import overwrite_batch
from freshviews.session import new_run_dir

GOOD = {"s": "AAAUSDT", "c": "1", "p": "1", "P": "1", "h": "1", "l": "1", "v": "1", "q": "2000000", "n": 1, "E": 1000}


def frames(spark, *payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "frame_id long, payload string")


def test_a_bad_element_costs_only_itself(spark):
    df = frames(spark, json.dumps([1, GOOD, None, "x", [2]]), json.dumps([GOOD])[:-3], "{'a': 1}", "[]", json.dumps([GOOD]) + " x")
    assert [r.symbol for r in feed.accepted_ticks(df).collect()] == ["AAAUSDT"]
    assert sorted((r.frame_id, r.reason) for r in feed.rejected_objects(df).collect()) == [(1, "bad_json"), (2, "bad_json"), (4, "bad_json")]


def test_numbers_with_suffixes_or_hexadecimal_digits_are_rejected(spark):
    df = frames(spark, json.dumps([GOOD | {"q": "2000000d"}, GOOD | {"c": "12.5d"}, GOOD | {"h": "0x1p3"}, GOOD | {"l": "1.5e3"}]))
    assert [r.low_24h for r in feed.accepted_ticks(df).collect()] == [1500.0]
    assert sorted(r.reason for r in feed.rejected_objects(df).collect()) == ["c", "h"]


def test_a_time_out_of_range_is_null_and_published_as_sent(spark):
    late = 9_000_000_000_000_000_000
    ticks = feed.accepted_ticks(frames(spark, json.dumps([GOOD | {"E": late}])), with_event_ms=True)
    assert ticks.first().event_time is None
    assert json.loads(bytes(messages.encode_messages(ticks).first().msg_value))["event_time_ms"] == late


def test_message_fields_of_another_type_are_null(spark):
    values = ['{"symbol": 123, "last_price": "5", "high_24h": 2, "num_trades_24h": 1.5, "event_time_ms": 9000000000000000000}',
              '{"symbol": "A", "last_price": "NaN", "price_change": 1.5, "event_time_ms": 1000}', "{'symbol': 'A'}", '{"last_price": NaN}', '{"symbol": "A"} x', "[1]"]
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, msg_value binary")
    found = {r.i: r for r in messages.decode_ticks(rows, keep=("i",)).collect()}
    first, second = found[0], found[1]
    assert (first.symbol, first.last_price, first.high_24h, first.num_trades_24h, first.event_time) == (None, None, 2.0, None, None)
    assert (second.symbol, second.last_price, second.price_change) == ("A", None, 1.5) and second.event_time is not None
    assert all(set(found[i][1:]) == {None} for i in (2, 3, 4, 5))


def test_infinite_changes_are_movers(spark):
    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame([(inf, 2e7), (-inf, inf), (nan, 2e7), (5.0, nan), (None, 2e7)], "price_change_pct double, quote_volume_24h double")
    assert [r[0] for r in df.select(is_mover()).collect()] == [True, True, False, False, False]


def test_a_smaller_replay_leaves_nothing_behind(spark):
    path = new_run_dir(spark, "batches")
    write = lambda batch, n: overwrite_batch(spark.range(n).withColumn("day", F.col("id")), path, batch, partition_cols=("day",))
    write(1, 3)
    write(2, 2)
    write(1, 1)
    read = lambda: {(r.batch_id, r.day) for r in spark.read.schema("id long, batch_id long, day long").parquet(path).collect()}
    assert read() == {(1, 0), (2, 0), (2, 1)}
    write(1, 0)
    assert read() == {(2, 0), (2, 1)}


def test_white_space_around_frames_and_messages_is_ignored(spark):
    around = ["", "\n", "\r\n", "\t", " \n\t\r "]
    df = frames(spark, *[a + json.dumps([GOOD]) + b for a in around for b in around])
    assert feed.accepted_ticks(df).count() == len(around) ** 2
    assert feed.rejected_objects(df).count() == 0
    values = [a + '{"symbol": "A", "event_time_ms": 1000}' + b for a in around for b in around]
    rows = spark.createDataFrame([(v.encode(),) for v in values], "msg_value binary")
    assert [r.symbol for r in messages.decode_ticks(rows).collect()] == ["A"] * len(values)


def test_more_than_one_value_is_no_json(spark):
    one = json.dumps([GOOD])
    df = frames(spark, one + one, f"{one},{one}", one + " ]", "", None)
    assert feed.accepted_ticks(df).count() == 0 and feed.rejected_objects(df).count() == 5
    values = ['{"symbol": "A"}{"symbol": "B"}', '{"symbol": "A"},{"symbol": "B"}', '{"symbol": "A"}]', "", None, "null"]
    rows = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "msg_value binary")
    assert {r.symbol for r in messages.decode_ticks(rows).collect()} == {None}


def test_a_text_that_holds_an_object_is_no_object(spark):
    assert feed.accepted_ticks(frames(spark, json.dumps([json.dumps(GOOD), GOOD]))).count() == 1


def test_the_last_of_a_repeated_field_counts(spark):
    rows = spark.createDataFrame([(b'{"symbol": "A", "last_price": 1, "symbol": "B", "last_price": 2}',)], "msg_value binary")
    assert [(r.symbol, r.last_price) for r in messages.decode_ticks(rows).collect()] == [("B", 2.0)]
