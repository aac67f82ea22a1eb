"""Topic messages: permissive decoding and validation reasons."""

from __future__ import annotations

from freshviews.sources import messages


def msgs(spark, values):
    rows = [("market.ticks", 0, i, None, v.encode("utf-8") if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key binary, "
                                       "msg_value binary")


FIELDS = ('"last_price": 1.0, "price_change": 0.1, "price_change_pct": 2.0, "high_24h": 2.0, "low_24h": 0.5, '
          '"base_volume_24h": 10.0, "quote_volume_24h": 20.0, "num_trades_24h": 5')


def test_decode_is_permissive(spark):
    df = msgs(spark, ['{"symbol": "AUSDT", "last_price": "x", "num_trades_24h": 1.5, "event_time_ms": 1000}',
                      "{bad"])
    rows = {r.symbol: r for r in messages.decode_ticks(df, keep=("kafka_offset",)).collect()}
    a = rows["AUSDT"]
    assert a.last_price is None and a.num_trades_24h is None and a.event_time is not None
    bad = [r for r in messages.decode_ticks(df, keep=("kafka_offset",)).collect() if r.kafka_offset == 1][0]
    assert all(bad[c] is None for c in messages.TICK_COLUMNS)


def test_validation_reasons(spark):
    values = [
        '{"symbol": "AUSDT", ' + FIELDS + ', "event_time_ms": 1000}',            # valid
        '{"symbol": "AUSDT", ' + FIELDS.replace(', "num_trades_24h": 5', '') + ', "event_time_ms": 1}',  # valid
        '{"symbol": "", ' + FIELDS + ', "event_time_ms": 1000}',                 # empty symbol
        '{"symbol": "AUSDT", ' + FIELDS + '}',                                   # no event time
        '{"symbol": "AUSDT", ' + FIELDS.replace('"low_24h": 0.5', '"low_24h": 1e400') + ', "event_time_ms": 1}',
        "[1, 2]",                                                                 # not an object
        '{"symbol": "AUSDT", ' + FIELDS,                                          # truncated
        '{"symbol": "AUSDT", ' + FIELDS.replace('"low_24h": 0.5', '"low_24h": NaN') + ', "event_time_ms": 1}',
    ]
    out = {r.kafka_offset: r.reason for r in messages.validate(msgs(spark, values)).collect()}
    # An infinite number is valid JSON but not a finite price; NaN is not JSON at all.
    assert out == {0: None, 1: None, 2: "symbol", 3: "event_time_ms", 4: "low_24h", 5: "bad_json", 6: "bad_json",
                   7: "bad_json"}
    assert messages.valid_ticks(msgs(spark, values)).count() == 2


def test_conditions_do_not_parse_a_message_again(spark):
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
    checked = messages.validate(msgs(spark, ["{}"]))
    assert parses(checked.where("reason IS NULL AND event_time IS NOT NULL")) == parses(checked)
