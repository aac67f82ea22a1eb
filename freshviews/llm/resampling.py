"""Select documents that resemble good text, by importance resampling.

Two bag-of-n-grams models, one of the documents labelled good and one of all
documents, share one fixed number of hashed buckets. A document's log weight is
the log ratio of its probabilities under them. Adding Gumbel noise and taking
the largest k draws k documents without replacement in proportion to weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freshviews.llm.store import stored
from freshviews.llm.words import ALPHANUMERIC, NOT_SPACE, Chunk, chunks, find_words, windows
from freshviews.operators.ordering import global_ordinal

BUCKETS = 1 << 18
#: Labelled documents that the model of good text is fitted on at most.
EXAMPLES = 100_000
#: Standard errors by which a bucket's ratio must differ from 1 to count; the rest is noise that long texts would add up.
SIGNIFICANCE = 3.0
#: Share of rows drawn beyond the labelled share of good text, so that noise costs few good documents.
SPARE = 0.05

_MARKS = NOT_SPACE & ~ALPHANUMERIC


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a chunk's words, word pairs and runs of marks, and the row of each."""
    words, marks = find_words(chunk, ALPHANUMERIC), find_words(chunk, _MARKS)
    at, pairs = windows(words, 2)
    hashes = np.concatenate([words.hash, pairs, marks.hash])
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS, np.concatenate([words.row, words.row[at], marks.row])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    everything, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        labelled = batch["good"].to_numpy(zero_copy_only=False)
        for chunk in chunks(batch["text"]):
            found, row = features(chunk)
            everything += np.bincount(found, minlength=BUCKETS)
            own = labelled[chunk.first_row : chunk.first_row + len(chunk.offsets) - 1]
            if own.any():
                good += np.bincount(found[own[row]], minlength=BUCKETS)
    seen = np.flatnonzero(everything)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(everything[seen]), pa.array(good[seen])], ["bucket", "everything", "good"])


def fit_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's frequency in the documents of ``good(doc_id)`` to that in all of ``docs``."""
    labelled = F.broadcast(good.select(F.col("doc_id").alias("good_id")).distinct())  # at most EXAMPLES ids
    marked = docs.join(labelled, docs["doc_id"] == labelled["good_id"], "left").select(
        F.lower(docs["text"]).cast("binary").alias("text"), F.col("good_id").isNotNull().alias("good"))
    counts = (marked.mapInArrow(_count, "bucket long, everything long, good long").groupBy("bucket")
              .agg(F.sum("everything").alias("everything"), F.sum("good").alias("good")).toArrow())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"].to_numpy()], target[counts["bucket"].to_numpy()] = counts["everything"].to_numpy(), counts["good"].to_numpy()
    expected = raw * target.sum() / max(1.0, raw.sum())
    ratio = np.log((target + 0.5) / (expected + 0.5))
    error = SIGNIFICANCE / np.sqrt(expected + 0.5)
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0)).astype(np.float32)


def _log_weights(ratios):
    @arrow_udf("double")
    def weights(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for chunk in chunks(texts):
            found, row = features(chunk)
            n = len(chunk.offsets) - 1
            out[chunk.first_row : chunk.first_row + n] = np.bincount(row, ratios.value[found], minlength=n)
        return pa.array(out)

    return weights


def good_examples(labels: DataFrame, examples: int = EXAMPLES) -> tuple[DataFrame, float]:
    """Ids of documents labelled good and not toxic, ``examples`` at most, and the share of such labels."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.where("quality IS NOT NULL").agg(F.avg(good.cast("int"))).first()[0]
    chosen = labels.where(good & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    return chosen, share if share is not None else 1.0


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 23) -> DataFrame:
    """The drawn documents of ``docs(doc_id, text)``: ``doc_id, log_weight``.

    ``labels`` has ``doc_id, quality, toxic``. ``share`` of all rows is drawn,
    by default the share of good labels
    and ``SPARE`` more. The noise is a hash of id and text, so
    a repeated task draws the same rows; repeated rows tie and are drawn in any
    order. Null and empty texts have log weight zero. Without good labels all
    weights are zero; without documents there are no rows.
    """
    good, labelled_share = good_examples(labels)
    ratios = docs.sparkSession.sparkContext.broadcast(fit_ratios(docs, stored(good, "examples")))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weighed = stored(docs.select("doc_id", _log_weights(ratios)(F.lower("text").cast("binary")).alias("log_weight"),
                                 (-F.log(-F.log(uniform))).alias("noise")), "weights")
    k = round(min(1.0, labelled_share + SPARE if share is None else share) * weighed.count())
    ranked = global_ordinal(weighed, [(F.col("log_weight") + F.col("noise")).desc(), F.col("doc_id")], "rank")
    return ranked.where(F.col("rank") <= k).select("doc_id", "log_weight")
