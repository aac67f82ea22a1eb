"""Raw exchange feed frames to tick rows.

A frame is a JSON array of ticker objects with one-letter fields. Fields ``p``
and ``P`` differ only by case, so objects are parsed as string maps rather than
structs. Every per-object decision runs inside the frame's row with higher-order
functions (``filter``, ``size``): counting and filtering a frame never shuffles.

An object is *accepted* when its symbol ``s`` ends with ``USDT`` (case-sensitive,
untrimmed), its quote volume ``q`` reads as a number of at least 1,000,000, and
all its numbers are valid: ``c p P h l v q`` finite numbers and ``n E`` integers.
Objects that pass the symbol and volume filters but carry a bad number are
*rejects*; the rest are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshviews.functions.json import only_value
from freshviews.functions.numbers import text_is_finite_number, text_is_integer, text_to_double, text_to_long
from freshviews.functions.time import epoch_ms_to_timestamp

QUOTE_SUFFIX = "USDT"
MIN_QUOTE_VOLUME = 1_000_000.0

# Feed field -> tick column, for the seven decimal fields, in the order their
# validity is checked.
DOUBLE_FIELDS = (("c", "last_price"), ("p", "price_change"), ("P", "price_change_pct"),
                 ("h", "high_24h"), ("l", "low_24h"), ("v", "base_volume_24h"),
                 ("q", "quote_volume_24h"))
# Feed field -> tick column, for the two integer fields (trade count, event time in ms).
INTEGER_FIELDS = (("n", "num_trades_24h"), ("E", "event_time"))

TICK_COLUMNS = ("symbol", "last_price", "price_change", "price_change_pct", "high_24h", "low_24h",
                "base_volume_24h", "quote_volume_24h", "num_trades_24h", "event_time")


def parse_frames(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``objects``: the payload as an array of string maps, null when it is not a JSON array.

    An element that is not an object is a null map, which passes no filter.

    Frames that already carry ``objects`` are returned as they are, so one
    parse can feed several outputs.
    """
    if "objects" in frames.columns:
        return frames
    sound = only_value(F.col(payload), "array<map<string,string>>")
    # Only frames with elements of other kinds are parsed again, keeping each element's kind.
    mixed = F.transform(only_value(F.col(payload), "array<variant>"), _as_object)
    return frames.withColumn("objects", F.coalesce(sound, mixed))


def _as_object(element: Column) -> Column:
    return F.when(F.schema_of_variant(element).startswith("OBJECT"), F.try_variant_get(element, "$", "map<string,string>"))


def symbol_ok(obj: Column) -> Column:
    return F.coalesce(obj["s"].endswith(QUOTE_SUFFIX), F.lit(False))


def volume_ok(obj: Column) -> Column:
    return F.coalesce(text_to_double(obj["q"]) >= F.lit(MIN_QUOTE_VOLUME), F.lit(False))


def field_ok(obj: Column, field: str) -> Column:
    if field in dict(INTEGER_FIELDS):
        return F.coalesce(text_is_integer(obj[field]), F.lit(False))
    return text_is_finite_number(obj[field])


def numbers_ok(obj: Column) -> Column:
    ok = F.lit(True)
    for field, _ in DOUBLE_FIELDS + INTEGER_FIELDS:
        ok = ok & field_ok(obj, field)
    return ok


def first_bad_field(obj: Column) -> Column:
    """Name of the first invalid field in the order c, p, P, h, l, v, q, n, E."""
    expr = None
    for field, _ in DOUBLE_FIELDS + INTEGER_FIELDS:
        cond = ~field_ok(obj, field)
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr


def is_accepted(obj: Column) -> Column:
    return symbol_ok(obj) & volume_ok(obj) & numbers_ok(obj)


def is_rejected(obj: Column) -> Column:
    return symbol_ok(obj) & volume_ok(obj) & ~numbers_ok(obj)


def to_tick(obj: Column) -> list[Column]:
    """Columns of a tick row from an accepted feed object."""
    cols = [obj["s"].alias("symbol")]
    cols += [text_to_double(obj[f]).alias(name) for f, name in DOUBLE_FIELDS]
    cols.append(text_to_long(obj["n"]).alias("num_trades_24h"))
    cols.append(epoch_ms_to_timestamp(text_to_long(obj["E"])).alias("event_time"))
    return cols


def accepted_ticks(frames: DataFrame, keep: tuple[str, ...] = (), with_event_ms: bool = False) -> DataFrame:
    """Tick rows of every accepted object; a frame delivered twice gives its rows twice.

    ``with_event_ms`` adds ``event_time_ms``, the event time as the feed sent it.
    """
    parsed = parse_frames(frames)
    kept = parsed.select(*keep, F.explode(F.filter("objects", is_accepted)).alias("o"))
    sent = [text_to_long(F.col("o")["E"]).alias("event_time_ms")] if with_event_ms else []
    return kept.select(*keep, *to_tick(F.col("o")), *sent)


def rejected_objects(frames: DataFrame) -> DataFrame:
    """Rejects: objects passing the filters with a bad number, and frames that are not JSON arrays.

    Columns ``frame_id, position, symbol, reason``; ``position`` is the 0-based
    index in the frame's array, null for a ``bad_json`` frame.
    """
    parsed = parse_frames(frames)
    bad_frames = parsed.where(F.col("objects").isNull()).select(
        "frame_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("symbol"),
        F.lit("bad_json").alias("reason"))
    objs = parsed.where(F.col("objects").isNotNull()).select(
        "frame_id", F.posexplode("objects").alias("position", "o"))
    bad_objs = objs.where(is_rejected(F.col("o"))).select(
        "frame_id", F.col("position").cast("int"), F.col("o")["s"].alias("symbol"),
        first_bad_field(F.col("o")).alias("reason"))
    return bad_frames.unionByName(bad_objs)


def frame_quality(frames: DataFrame) -> DataFrame:
    """Per frame: whether it parsed and how many objects were dropped, rejected or accepted.

    The counts partition the objects: bad symbol, then low volume, then
    rejected, then accepted. All counts are null for a frame that is not a
    JSON array.
    """
    parsed = parse_frames(frames)
    arr = F.col("objects")

    def count(pred) -> Column:
        return F.size(F.filter(arr, pred)).cast("int")

    ok = arr.isNotNull()

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "frame_id", "received_at", ok.alias("parse_ok"),
        when_ok(F.size(arr).cast("int")).alias("n_objects"),
        when_ok(count(lambda o: ~symbol_ok(o))).alias("n_bad_symbol"),
        when_ok(count(lambda o: symbol_ok(o) & ~volume_ok(o))).alias("n_low_volume"),
        when_ok(count(is_rejected)).alias("n_rejected"),
        when_ok(count(is_accepted)).alias("n_accepted"),
    )
