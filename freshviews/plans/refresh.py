"""Refresh bookkeeping: change rates, the full-or-incremental guard, the run audit,
freshness labels, and the refresh runner that stores versions.

The audit table has one row per run and source: the source version read, the
source's schema fingerprint, the result version written, the strategy, and
how many rows the run added, updated and excluded. Versions of sources without
a ``commit_id`` (small lookup tables) are recorded as a content checksum.
"""

from __future__ import annotations

import hashlib
import time
import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshviews.operators.latest import latest_per_key
from freshviews.plans.dims import changed_keys, dim_as_of
from freshviews.sources.tables import nothing_stored

# Incremental refresh pays off only below this share of changed source rows (percent).
MAX_CHANGE_PCT = 5.0
# More joins than this make the incremental merge too costly; recompute in full.
MAX_JOINS = 3

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("source_commit_id", T.LongType(), False),
    T.StructField("source_schema_hash", T.StringType(), False),
    T.StructField("result_commit_id", T.LongType(), False),
    T.StructField("materialized_at", T.TimestampType(), False),
    T.StructField("strategy_used", T.StringType(), False),
    T.StructField("refresh_mode", T.StringType(), False),
    T.StructField("rows_added", T.LongType(), False),
    T.StructField("rows_updated", T.LongType(), False),
    T.StructField("rows_excluded", T.LongType(), False),
    T.StructField("source_change_pct", T.DoubleType(), True),
    T.StructField("duration_ms", T.LongType(), False),
    T.StructField("result_path", T.StringType(), True),
])


# --- change rates ------------------------------------------------------------------------------

def change_fraction(df: DataFrame, old_condition: Column) -> float | None:
    """Percent of new rows relative to old rows (null when there are no old rows)."""
    row = df.agg(F.count_if(old_condition).alias("base"), F.count_if(~old_condition).alias("changed")).first()
    return None if row["base"] == 0 else 100.0 * row["changed"] / row["base"]


def fact_change(df: DataFrame, name: str, last: int, current: int | None = None) -> DataFrame:
    """One row: rows up to ``last`` and rows after it (up to ``current``) of an append-only source."""
    new_cond = F.col("commit_id") > F.lit(last)
    if current is not None:
        new_cond = new_cond & (F.col("commit_id") <= F.lit(current))
    return df.agg(F.lit(name).alias("source_name"),
                  F.count_if(F.col("commit_id") <= F.lit(last)).alias("base_rows"),
                  F.count_if(new_cond).alias("changed_rows"))


def dim_change(log: DataFrame, name: str, attrs: Sequence[str], last: int, current: int | None = None) -> DataFrame:
    """One row: ids present at ``last`` and ids inserted, updated or deleted since."""
    base = dim_as_of(log, last, attrs).select(F.lit(1).alias("b"), F.lit(0).alias("c"))
    changed = changed_keys(log, last, current, attrs).select(F.lit(0).alias("b"), F.lit(1).alias("c"))
    both = base.unionByName(changed)
    return both.agg(F.lit(name).alias("source_name"), F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("base_rows"),
                    F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("changed_rows"))


def with_rate(counts: DataFrame, threshold: float = MAX_CHANGE_PCT) -> DataFrame:
    """Add ``change_pct`` (null for an empty base) and ``force_full``."""
    pct = F.when(F.col("base_rows") > 0, F.lit(100.0) * F.col("changed_rows") / F.col("base_rows"))
    return counts.withColumn("change_pct", pct).withColumn(
        "force_full", (F.col("base_rows") == 0) | F.coalesce(pct > F.lit(threshold), F.lit(False)))


@dataclass(frozen=True)
class ModelSpec:
    """A refreshed model: its versioned sources and how many joins its merge needs."""

    name: str
    sources: tuple[str, ...]
    n_joins: int


def guard(rates: DataFrame, models: Sequence[ModelSpec], max_pct: float = MAX_CHANGE_PCT,
          max_joins: int = MAX_JOINS) -> DataFrame:
    """Per model: the greatest change rate of its sources, and INCREMENTAL or FORCE_FULL.

    A model is recomputed in full when any source rate is null (empty base) or
    above ``max_pct``, or when it needs more than ``max_joins`` joins, which
    also raises a warning.
    """
    spark = rates.sparkSession
    for m in models:
        if m.n_joins > max_joins:
            warnings.warn(f"model {m.name} has {m.n_joins} joins (limit {max_joins}); refreshing it in full",
                          stacklevel=2)
    pairs = spark.createDataFrame([(m.name, s, m.n_joins) for m in models for s in m.sources],
                                  "model_name string, source_name string, n_joins int")
    joined = pairs.join(rates.select("source_name", "change_pct"), "source_name", "left")
    per_model = joined.groupBy("model_name", "n_joins").agg(
        F.max("change_pct").alias("max_change_pct"),
        F.count_if(F.col("change_pct").isNull()).alias("n_null"))
    full = (F.col("n_null") > 0) | (F.col("max_change_pct") > F.lit(max_pct)) | (F.col("n_joins") > F.lit(max_joins))
    return per_model.select("model_name", "max_change_pct", F.col("n_joins").cast("int"),
                            F.when(full, "FORCE_FULL").otherwise("INCREMENTAL").alias("strategy"))


# --- audit readers -----------------------------------------------------------------------------

def last_runs(audit: DataFrame) -> DataFrame:
    """Per model, the rows (one per source) of its last run: greatest materialized_at, then run_id."""
    rows = audit.dropDuplicates()
    runs = rows.select("model_name", "materialized_at", "run_id").distinct()
    last = latest_per_key(runs, ["model_name"], ["materialized_at", "run_id"])
    return rows.join(last.select("model_name", "run_id"), ["model_name", "run_id"], "left_semi")


def versions_frame(spark: SparkSession, current: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_name, current_version)``: the greatest commit_id of each versioned source."""
    frames = [df.agg(F.lit(name).alias("source_name"), F.max("commit_id").cast("long").alias("current_version"))
              for name, df in current.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_decisions(audit: DataFrame, current: DataFrame) -> DataFrame:
    """Per model: how many sources moved since its last run, and ``refresh`` or ``skip``.

    Sources absent from ``current`` have no versions and never count as moved.
    """
    last = last_runs(audit).join(current, "source_name", "left")
    moved = F.count_if(F.col("current_version") > F.col("source_commit_id"))
    per_model = last.groupBy("model_name", "run_id").agg(moved.cast("int").alias("moved_sources"))
    return per_model.select("model_name", F.col("run_id").alias("last_run_id"), "moved_sources",
                            F.when(F.col("moved_sources") > 0, "refresh").otherwise("skip").alias("action"))


def freshness(audit: DataFrame, current: DataFrame) -> DataFrame:
    """Per model: ``invalid`` when a source's recorded fingerprint differs from its current one,
    else ``stale`` when a versioned source moved, else ``fresh``.

    A source's current fingerprint is the one recorded by its latest audit row
    over all models.
    """
    rows = audit.dropDuplicates()
    latest_hash = latest_per_key(rows.select("source_name", "materialized_at", "run_id", "source_schema_hash"),
                                 ["source_name"], ["materialized_at", "run_id"])
    fp = latest_hash.select("source_name", F.col("source_schema_hash").alias("current_hash"))
    last = last_runs(rows).join(fp, "source_name", "left").join(current, "source_name", "left")
    per_model = last.groupBy("model_name", "run_id", "materialized_at").agg(
        F.count_if(~F.col("source_schema_hash").eqNullSafe(F.col("current_hash"))).alias("n_invalid"),
        F.count_if(F.col("current_version") > F.col("source_commit_id")).alias("n_stale"))
    status = (F.when(F.col("n_invalid") > 0, "invalid").when(F.col("n_stale") > 0, "stale").otherwise("fresh"))
    return per_model.select("model_name", F.col("run_id").alias("last_run_id"),
                            F.col("materialized_at").alias("last_materialized_at"), status.alias("status"))


# --- diffs between two versions of a keyed result -------------------------------------------------

def diff_counts(cold: DataFrame, fresh: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows added, updated (any column differs, null equal to null) and excluded.

    Pass only the rows of touched keys on both sides: other keys cannot differ,
    so the diff costs as much as the change, not the result.
    """
    others = [c for c in cold.columns if c not in key]
    c = cold.select(*key, F.lit(True).alias("__in_c"), *[F.col(x).alias(f"__c_{x}") for x in others])
    f = fresh.select(*key, F.lit(True).alias("__in_f"), *[F.col(x).alias(f"__f_{x}") for x in others])
    j = c.join(f, list(key), "full_outer")
    same = F.lit(True)
    for x in others:
        same = same & F.col(f"__c_{x}").eqNullSafe(F.col(f"__f_{x}"))
    return j.agg(
        F.count_if(F.col("__in_c").isNull()).alias("rows_added"),
        F.count_if(F.col("__in_c").isNotNull() & F.col("__in_f").isNotNull() & ~same).alias("rows_updated"),
        F.count_if(F.col("__in_f").isNull()).alias("rows_excluded"))


# --- fingerprints ----------------------------------------------------------------------------------

def schema_fingerprint(df: DataFrame) -> str:
    """A short fingerprint of a table's schema (names and types)."""
    return hashlib.sha256(df.schema.simpleString().encode("utf-8")).hexdigest()[:16]


def content_checksum(df: DataFrame) -> int:
    """An order-independent checksum of a small table's content, used as its version."""
    value = df.select(F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("s")).first()["s"]
    return int(value % (2 ** 63)) if value is not None else 0


# --- the runner -----------------------------------------------------------------------------------

@dataclass
class RunResult:
    """What a refresh did: the stored result (read back), its version, and whether it wrote."""

    result: DataFrame
    run_id: int | None
    wrote: bool
    strategy: str


class Refresher:
    """Stores versions of models under ``root`` and appends their run records to ``root/audit``.

    A run pins its source versions before reading, writes the result to a new
    version folder (never over the version a merge reads), and appends its
    audit rows only after the result is written. Each attempt writes its own
    folder, so a run that died before its audit rows is simply retried; the
    unreferenced folder of the failed attempt is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit_path = f"{self.root}/audit"

    def audit(self) -> DataFrame:
        """The audit rows written so far (none before the first run)."""
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return self.spark.createDataFrame([], AUDIT_SCHEMA)

    def result_path(self, model: str, run_id: int) -> str:
        """The folder of one attempt at a run; a failed attempt's folder is never reused."""
        return f"{self.root}/results/{model}/run_id={run_id}/attempt={uuid.uuid4().hex[:12]}"

    def stored_path(self, model: str, run_id: int) -> str:
        row = (self.audit().where((F.col("model_name") == model) & (F.col("run_id") == run_id))
               .select("result_path").first())
        return row["result_path"]

    def last_run(self, model: str):
        rows = (self.audit().where(F.col("model_name") == model)
                .orderBy(F.col("materialized_at").desc(), F.col("run_id").desc()).limit(1).collect())
        return rows[0] if rows else None

    def last_versions(self, model: str) -> dict[str, int]:
        return {name: version for name, (version, _) in self.last_sources(model).items()}

    def last_sources(self, model: str) -> dict[str, tuple[int, str]]:
        """Version and schema fingerprint of each source that the model's last run read."""
        last = self.last_run(model)
        if last is None:
            return {}
        rows = (self.audit().where((F.col("model_name") == model) & (F.col("run_id") == last["run_id"]))
                .select("source_name", "source_commit_id", "source_schema_hash").collect())
        return {r["source_name"]: (r["source_commit_id"], r["source_schema_hash"]) for r in rows}

    def stored(self, model: str) -> DataFrame | None:
        last = self.last_run(model)
        return None if last is None else self.spark.read.parquet(last["result_path"])

    def next_run_id(self) -> int:
        row = self.audit().agg(F.max("run_id")).first()[0]
        return 1 if row is None else row + 1

    def run(self, model: str, sources: Mapping[str, tuple[DataFrame, int]],
            compute: Callable[[], DataFrame], strategy: str, mode: str,
            counts: Callable[[DataFrame], tuple[int, int, int]] | None = None,
            change_pct: float | None = None, recompute: Callable[[], DataFrame] | None = None) -> RunResult:
        """Refresh ``model`` unless no source changed version or schema since its last run.

        ``sources`` maps each source name to its DataFrame and pinned version.
        ``compute`` builds the new result from the pinned versions; ``counts``
        returns rows added, updated and excluded given the written result.
        Rows stored under another source schema can't be merged with new ones:
        after a schema change ``recompute`` builds the result instead, and all
        its rows count as added. Without it, ``compute`` must not read the
        stored result.
        """
        pinned = {name: (version, schema_fingerprint(df)) for name, (df, version) in sources.items()}
        last = self.last_sources(model)
        if last == pinned:
            return RunResult(self.stored(model), None, False, "SKIP")
        if recompute and any(name in last and last[name][1] != schema for name, (_, schema) in pinned.items()):
            compute, counts, strategy, mode = recompute, None, "FORCE_FULL", "full"
        started = time.monotonic()
        run_id = self.next_run_id()
        path = self.result_path(model, run_id)
        compute().write.mode("errorifexists").parquet(path)
        result = self.spark.read.parquet(path)
        added, updated, excluded = counts(result) if counts else (result.count(), 0, 0)
        duration = int((time.monotonic() - started) * 1000)
        rows = [(run_id, model, name, int(version), schema_fingerprint(df), run_id, None, strategy, mode,
                 int(added), int(updated), int(excluded), change_pct, duration, path)
                for name, (df, version) in sources.items()]
        schema = T.StructType([f if f.name != "materialized_at" else T.StructField("materialized_at", T.TimestampType())
                               for f in AUDIT_SCHEMA.fields])
        record = self.spark.createDataFrame(rows, schema).withColumn("materialized_at", F.current_timestamp())
        record.select(*AUDIT_SCHEMA.fieldNames()).write.mode("append").parquet(self.audit_path)
        return RunResult(result, run_id, True, strategy)
