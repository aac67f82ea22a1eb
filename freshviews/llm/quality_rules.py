"""Quality rules: counts of words, symbols and repetition, then a perplexity band for each language.

The passes over the texts: one counts the models of characters
(:mod:`freshviews.llm.perplexity`), one measures every document, and two weigh
its words by those before them (:mod:`freshviews.llm.word_model`). Every language
has a model of its own; where those of characters don't fit into memory together,
groups of languages take turns. The bands come
from the measures of all documents, so they follow the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freshviews.llm.perplexity import ORDER, fit_models, language_groups
from freshviews.llm.store import BATCH_ROWS, keep_rows, setting, stored
from freshviews.llm.word_model import saved_bits
from freshviews.llm.words import Chunk, Words, chunks, find_words, range_hashes, windows

MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEATED_PERCENT = 20
#: Whole texts that Spark hands to Python at a time; both sides hold a batch more than once.
TEXTS_PER_BATCH = 1000
SYMBOLS = b"#*$%&|<>"
#: A band reaches ``BAND_WIDTH`` spreads of a text of its length from the language's median, and ``BAND_SLACK`` bits more.
BAND_WIDTH, BAND_SLACK = 5.0, 0.02

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _row_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[edges])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the hashes within their rows, and which of them equal the one before."""
    keys = hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    return order, np.concatenate([[False], keys[order][1:] == keys[order][:-1]])[: len(order)]


def _repeated_words(words: Words) -> np.ndarray:
    """How many words of each row lie in a window of ``REPEAT_WORDS`` words that the row has twice or more."""
    at, hashes = windows(words, REPEAT_WORDS)
    order, again = _repeats(hashes, words.row[at])
    again[:-1] |= again[1:]
    covered = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(covered, at[order[again]], 1)
    np.add.at(covered, at[order[again]] + REPEAT_WORDS, -1)
    return _row_sums(np.cumsum(covered)[:-1] > 0, words.first)


def _repeated_lines(chunk: Chunk, words: Words) -> np.ndarray:
    """How many lines of each row hold a word and equal an earlier line."""
    breaks = np.flatnonzero(chunk.data == 10)
    start = np.unique(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    start = start[start < len(chunk.data)]
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    after = np.append(start[1:], len(chunk.data))
    end = np.where(chunk.data[after - 1] == 10, after - 1, after) if len(start) else after[:0]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    order, again = _repeats(range_hashes(chunk.data, start[filled], end[filled]), row[filled])
    return np.bincount(row[filled][order[again]], minlength=len(chunk.offsets) - 1)


def measure(chunk: Chunk) -> dict[str, np.ndarray]:
    """The counts of every row of a chunk."""
    words = find_words(chunk)
    inside = np.zeros(len(chunk.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    starts_char = (chunk.data & 0xC0) != 0x80
    return {
        "n_words": np.diff(words.first),
        "word_chars": _row_sums((np.cumsum(inside[:-1], dtype=np.int8) > 0) & starts_char, chunk.offsets),
        "n_symbols": _row_sums(_IS_SYMBOL[chunk.data], chunk.offsets),
        "n_dup_lines": _repeated_lines(chunk, words),
        "n_repeat_words": _repeated_words(words)}


def _measures(models):
    """Counts and mean bits per character run of each text; ``models`` is a broadcast dictionary by language."""

    @arrow_udf("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, bits: double>")
    def measured(languages: pa.Array, texts: pa.Array) -> pa.Array:
        languages = np.array(languages.to_pylist(), object)
        out = {name: np.zeros(len(texts), np.int64) for name in _NAMES}
        bits = np.full(len(texts), np.nan)
        for language in set(languages):
            rows = np.flatnonzero(languages == language)
            for chunk in chunks(texts.take(pa.array(rows))):
                own = rows[chunk.first_row : chunk.first_row + len(chunk.offsets) - 1]
                for name, values in measure(chunk).items():
                    out[name][own] = values
                if language in models.value:
                    bits[own] = models.value[language].bits(chunk)
        columns = [*(pa.array(out[name]) for name in _NAMES), pa.array(bits, mask=np.isnan(bits))]
        return pa.StructArray.from_arrays(columns, [*_NAMES, "bits"])

    return measured


def score_documents(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """One row per row of ``docs(doc_id, text, lang)`` with its counts and the verdict ``kept``.

    ``base_failed``: under ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them repeated. Other documents are kept
    if the bits that spell them lie within their language's band, and if
    ``bits`` (the logarithm of the perplexity, per character), which count the
    words before each word too, don't exceed those by more than the band. Short texts vary more, so the band narrows
    with the square root of the length. Null texts are empty and fail; null
    is a language of its own. An empty table gives no rows.
    """
    session = docs.sparkSession
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("none"))
    keyed = docs.select("doc_id", "text", language.alias("language"), F.xxhash64(language, "text").alias("text_key"))
    sizes = keyed.groupBy("language").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).collect()
    sizes = {r["language"]: r["size"] for r in sizes}
    groups = language_groups(sizes)
    measures = None
    for group in groups or [[]]:
        own = keyed if len(groups) < 2 else keyed.where(F.col("language").isin(group))
        with setting(session, BATCH_ROWS, str(TEXTS_PER_BATCH)):
            models = session.sparkContext.broadcast(fit_models(own))
            measured = stored(own.select(
                "doc_id", F.xxhash64("text").alias("text_hash"), "text_key", "language", F.greatest(F.octet_length("text"), F.lit(1)).alias("length"),
                _measures(models)("language", F.col("text").cast("binary")).alias("m")).select("*", "m.*").drop("m"), "measures")
            saved = saved_bits(own, models, sum(sizes[name] for name in group))
        per_run = F.coalesce("saved", F.lit(0.0)) / F.greatest(F.col("length") - ORDER + 1, F.lit(1))
        measured = measured.join(saved, "text_key", "left").withColumnRenamed("bits", "spelled").withColumn(
            "bits", F.col("spelled") - per_run).drop("text_key", "saved")
        measures = measured if measures is None else measures.union(measured)
    centers = measures.groupBy("language").agg(F.percentile_approx("spelled", 0.5, 1000).alias("center"))
    away = F.abs(F.col("spelled") - F.col("center"))
    # Both tables have one row for each language, and the driver has listed all languages above.
    placed = measures.join(F.broadcast(centers), "language", "left")
    # 1.4826 times the median distance is the standard deviation of a normal distribution.
    spreads = placed.groupBy("language").agg((1.4826 * F.percentile_approx(away * F.sqrt("length"), 0.5, 1000)).alias("spread"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # A text that has copies is easy to expect, so word order only counts against texts that it makes harder to expect.
    in_band = F.greatest(away, F.col("bits") - F.col("spelled")) <= BAND_SLACK + band_width * F.col("spread") / F.sqrt("length")
    return placed.join(F.broadcast(spreads), "language", "left").select(
        "doc_id", "text_hash", *_NAMES, failed.alias("base_failed"), (~failed & F.coalesce(in_band, F.lit(True))).alias("kept"), "bits")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns unchanged."""
    return keep_rows(docs, score_documents(docs).where("kept"))
