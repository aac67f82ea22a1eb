"""Strict parsing of JSON that arrives as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as the standard has it: no single quotes, no bare NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_value(text: Column, schema: str) -> Column:
    """The JSON value that makes up the whole text, white space around it aside; null if there is none.

    Spark's parser stops after the first value and ignores what follows. In an
    array with a null after it, a value followed by more text is an error or
    changes the array's length. Fields of a struct that don't fit ``schema`` are
    null; an array or a map must fit as a whole.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<{schema}>", STRICT_JSON)
    return F.when(F.size(values) == 2, values[0])
