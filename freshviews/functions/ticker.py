"""Measures of the top-movers model and the mover filter.

All expressions are null-safe and never raise under ANSI mode: a zero low
gives a null percentage instead of a division error, and NaN never passes a
filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the movers model: absolute 24h change in percent and quote volume.
MIN_ABS_CHANGE_PCT = 3.0
MIN_QUOTE_VOLUME = 10_000_000.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_mover(change_pct: Column | str = "price_change_pct",
             quote_volume: Column | str = "quote_volume_24h",
             min_abs_change: float = MIN_ABS_CHANGE_PCT,
             min_volume: float = MIN_QUOTE_VOLUME) -> Column:
    """Strict bounds on both measures; null or NaN fails (the result is never null)."""
    change, volume = _c(change_pct), _c(quote_volume)
    passes = (~F.isnan(change) & ~F.isnan(volume)
              & (F.abs(change) > F.lit(min_abs_change)) & (volume > F.lit(min_volume)))
    return F.coalesce(passes, F.lit(False))


def range_24h(high: Column | str = "high_24h", low: Column | str = "low_24h") -> Column:
    """High minus low, to 4 places."""
    return F.round(_c(high) - _c(low), 4)


def range_pct(high: Column | str = "high_24h", low: Column | str = "low_24h") -> Column:
    """Range as a percentage of the low, to 2 places; null when the low is 0 or null."""
    low_c = _c(low)
    return F.round((_c(high) - low_c) / F.nullif(low_c, F.lit(0.0)) * F.lit(100.0), 2)


def volume_usdt_m(quote_volume: Column | str = "quote_volume_24h") -> Column:
    """Quote volume in millions, to 2 places."""
    return F.round(_c(quote_volume) / F.lit(1_000_000.0), 2)


def trade_volume(num_trades: Column | str = "num_trades_24h") -> Column:
    """Stand-in per-tick volume: 1 + (trades mod 10), 1 when trades are unknown.

    The tick table only has 24-hour totals, which cannot be summed over ticks.
    """
    return F.lit(1) + F.coalesce(F.pmod(_c(num_trades), F.lit(10)), F.lit(0))
