"""Small document tables made up for the tests, with the odd rows that every operator must handle."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="s0", first_id=0):
    """One document a text, ids counting up."""
    rows = [(first_id + i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty, blank, very long, repeated and non-ASCII texts; null and repeated ids; null languages and sources."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [
        (1, None, "en", "a", None),
        (2, "", "en", "a", 0),
        (3, " \t\n\r\x0b\x0c ", None, "a", 7),
        (4, "one", "en", None, 3),
        (5, long, "en", "b", len(long)),
        (6, long, "en", "b", len(long)),
        (7, "Été à Köln und 東京 \U0001f600 line\nline\nline", "fr", "b", 30),
        (8, "the same row twice here", "en", "b", 23),
        (8, "the same row twice here", "en", "b", 23),
        (9, "an id with two texts", "en", "b", 20),
        (9, "and this is the second one", "en", "b", 26),
        (None, "a text without an id", None, None, 20),
        (None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def with_extra_columns(df):
    """The table with more columns, under names that operators might use themselves."""
    names = ["text_hash", "row", "n_words", "kept", "keep", "weight", "tokens", "__id", "item_id", "part", "root"]
    return df.selectExpr("*", *[f"'{n}' AS {n}" for n in names])
