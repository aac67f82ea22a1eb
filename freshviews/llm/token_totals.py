"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserted, deleted and recounted documents becomes one small table of
differences. Totals are the sum of the differences of all committed batches, so
no document is read again. A commit is one appended row that names the batch
and the attempt that wrote its differences: an attempt that died leaves files
that nobody reads, and a repeated batch changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freshviews.llm.word_encoder import encoder, load_definition

KEYS = ("source", "lang", "tokenizer_version")
COMMITS = "batch_id string, attempt string, committed_at timestamp"
DIFFERENCES = "source string, lang string, tokenizer_version string, documents long, tokens long, attempt string"


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> Column:
    """Number of tokens of the whole column ``text``, without special tokens; null has none."""
    shared = docs.sparkSession.sparkContext.broadcast(load_definition(tokenizer_path)[0])

    @arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        lengths = [np.diff(ends) for _, ends in encoder(shared.value).encode(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]))

    return counted(docs[text])


def differences(changes: DataFrame) -> DataFrame:
    """What ``changes`` add to each group's documents and tokens.

    ``op`` is ``insert``, ``delete`` or ``revise``; a revision has the former
    count in ``old_n_tokens``. Null counts are zero, null keys a group of their
    own. Rows with any other ``op`` change nothing.
    """
    n, old = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_tokens", "old_n_tokens"))
    sign = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("op") == "revise", n - old).otherwise(sign * n)
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


class TokenTotals:
    """Totals stored under a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        # An empty append makes both tables readable before the first batch.
        spark.createDataFrame([], COMMITS).write.mode("append").parquet(f"{path}/commits")
        spark.createDataFrame([], DIFFERENCES).write.mode("append").parquet(f"{path}/differences")

    def _commits(self) -> DataFrame:
        """The first attempt that committed each batch; two writers of one batch don't count twice."""
        first = F.min(F.struct("committed_at", "attempt")).alias("first")
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits").groupBy("batch_id").agg(first).select("batch_id", "first.attempt")

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes (see :func:`differences`); false if a batch of that name is there already."""
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        differences(changes).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.path}/differences")
        done = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer_version, documents, tokens`` over all committed batches; groups that are empty again are left out."""
        rows = self.spark.read.schema(DIFFERENCES).parquet(f"{self.path}/differences")
        return (rows.join(self._commits(), "attempt", "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 OR tokens != 0"))
