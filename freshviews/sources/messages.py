"""Broker messages of the ticker topic: decode, validate and publish.

A message value is a UTF-8 JSON object with ten fixed fields. Decoding is
permissive, like the streaming ingest: a field that is missing or not of its
type is null, and a value that is not JSON gives a row of nulls. Validation
splits decoded messages into ticks and a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshviews.functions.json import only_value
from freshviews.functions.numbers import is_finite
from freshviews.functions.time import epoch_ms_to_timestamp

MESSAGE_VALUE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("price_change", T.DoubleType()),
    T.StructField("price_change_pct", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
    T.StructField("base_volume_24h", T.DoubleType()),
    T.StructField("quote_volume_24h", T.DoubleType()),
    T.StructField("num_trades_24h", T.LongType()),
    T.StructField("event_time_ms", T.LongType()),
])

# Raw topic rows as read from the broker (or from files holding the same shape).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

PRICE_FIELDS = ("last_price", "price_change", "price_change_pct", "high_24h", "low_24h",
                "base_volume_24h", "quote_volume_24h")
TICK_COLUMNS = ("symbol",) + PRICE_FIELDS + ("num_trades_24h", "event_time")


def value_text(value: str = "msg_value") -> Column:
    return F.col(value).cast("string")


# The symbol keeps its JSON type while parsing, so that a number isn't taken for a text.
PARSED_SCHEMA = ", ".join(f"{f.name}: {'variant' if f.name == 'symbol' else f.dataType.simpleString()}"
                          for f in MESSAGE_VALUE_SCHEMA.fields)


def parse_values(messages: DataFrame, keep: tuple[str, ...] = (), value: str = "msg_value") -> DataFrame:
    """``keep`` with ``t``, the value's fields: null unless the value is a JSON object.

    A field that is absent or of another JSON type is null. Of a repeated field
    the last one counts.
    """
    # Conditions on the fields don't pass an explode. Otherwise each of them would parse the value again.
    parsed = messages.select(*keep, F.explode(F.array(only_value(value_text(value), f"struct<{PARSED_SCHEMA}>"))).alias("t"))
    is_text = F.schema_of_variant("t.symbol") == "STRING"
    symbol = F.when(is_text, F.try_variant_get("t.symbol", "$", "string"))
    return parsed.withColumn("t", F.when(F.col("t").isNotNull(), F.col("t").withField("symbol", symbol)))


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = (), value: str = "msg_value") -> DataFrame:
    """Decode each message into the tick columns; ``event_time`` from epoch milliseconds."""
    t = parse_values(messages, keep, value)
    return t.select(*keep, *[F.col(f"t.{c}").alias(c) for c in TICK_COLUMNS[:-1]],
                    epoch_ms_to_timestamp(F.col("t.event_time_ms")).alias("event_time"))


def _validity_rules() -> list[tuple[str, Column]]:
    t = F.col("t")
    checks = [
        ("bad_json", t.isNotNull()),
        ("symbol", t["symbol"].isNotNull() & (F.length(t["symbol"]) > 0)),
        ("event_time_ms", t["event_time_ms"].isNotNull()),
    ]
    checks += [(c, is_finite(t[c])) for c in PRICE_FIELDS]
    return checks


def validate(messages: DataFrame, value: str = "msg_value", keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Decoded messages with ``reason``: null when valid, else the first failed check."""
    t = parse_values(messages, keep, value)
    reason = None
    for name, ok in _validity_rules():
        cond = ~F.coalesce(ok, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return t.select(*keep, *[F.col(f"t.{c}").alias(c) for c in TICK_COLUMNS[:-1]],
                    epoch_ms_to_timestamp(F.col("t.event_time_ms")).alias("event_time"),
                    reason.alias("reason"))


def valid_ticks(messages: DataFrame) -> DataFrame:
    return validate(messages).where(F.col("reason").isNull()).drop("reason")


def quarantined(messages: DataFrame) -> DataFrame:
    return validate(messages).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason")


def encode_messages(ticks: DataFrame) -> DataFrame:
    """Keyed messages from tick rows: key is the symbol, value a JSON object of the ten fields."""
    sent = F.col("event_time_ms") if "event_time_ms" in ticks.columns else F.unix_millis("event_time")
    value = F.to_json(F.struct(
        *[F.col(c) for c in ("symbol",) + PRICE_FIELDS + ("num_trades_24h",)],
        sent.alias("event_time_ms")))
    return ticks.select(F.encode("symbol", "UTF-8").alias("msg_key"), F.encode(value, "UTF-8").alias("msg_value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send keyed messages to a topic, acknowledged by all replicas and retried up to 3 times.

    Needs the Spark Kafka connector on the classpath.
    """
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("kafka.retries", "3")
     .option("topic", topic)
     .save())
