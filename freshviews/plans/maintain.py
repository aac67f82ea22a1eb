"""Keep stored model results current: each refresh continues from the last one.

A model states how to compute its result in full and which rows change when its
sources grow. A refresh compares those rows, cancels out the ones that stay the
same, and rewrites only the partitions that are left with a difference. The
source versions that a result was computed from are stored with it, in the same
step, so a refresh that dies halfway is simply run again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.operators.joins import anti_join
from freshviews.plans import refresh as rf
from freshviews.sources import versions
from freshviews.sources.sinks import materialize
from freshviews.sources.stored_tables import PART, State, StoredTables, local_rows

COPIES = "__copies"


@dataclass(frozen=True)
class Sources:
    """Source tables between the versions that the last refresh read (``old``) and those of this one (``new``)."""

    tables: Mapping[str, DataFrame]
    new: Mapping[str, int]
    old: Mapping[str, int] = field(default_factory=dict)

    def now(self, name: str) -> DataFrame:
        """A versioned table as of this refresh, or a lookup table as it is."""
        table = self.tables[name]
        return versions.as_of(table, self.new[name]) if versions.COMMIT in table.columns else table

    def added(self, name: str) -> DataFrame:
        """The rows committed since the last refresh."""
        return versions.appended(self.tables[name], self.old[name], self.new[name])


@dataclass(frozen=True)
class Model:
    """A result to keep current.

    ``changes`` returns the stored rows that may leave and the rows that take
    their place, given the stored result. ``key`` is unique in the result;
    without one the result is small and replaced as a whole. ``state`` is another
    model that this one is computed from.
    """

    name: str
    sources: tuple[str, ...]
    full: Callable[[Sources], DataFrame]
    changes: Callable[[DataFrame, Sources], tuple[DataFrame, DataFrame]]
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    lookups: tuple[str, ...] = ()
    state: Model | None = None

    @property
    def by(self) -> Column | None:
        """The partition of a row; columns exist only once there is a session."""
        return self.partition() if self.partition else None


@dataclass(frozen=True)
class Outcome:
    """What a refresh did; ``parts`` has the rows gained and lost of each partition that changed."""

    action: str
    before: State
    after: State
    parts: Mapping[str | None, tuple[int, int]] = field(default_factory=dict)

    @property
    def rows_in(self) -> int:
        return sum(gained for gained, _ in self.parts.values())

    @property
    def rows_out(self) -> int:
        return sum(lost for _, lost in self.parts.values())


def net_change(gone: DataFrame, come: DataFrame, partition: Column | None) -> DataFrame:
    """Rows that differ between two sets, with how many copies came (or, below zero, went) and their partition.

    Null equals null, and copies count.
    """
    part = F.lit(None).cast("string") if partition is None else partition.cast("string")
    signed = gone.withColumn(COPIES, F.lit(-1)).unionByName(come.withColumn(COPIES, F.lit(1)))
    return (signed.groupBy(*gone.columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)
            .withColumn(PART, part))


class Maintainer:
    """Refreshes models in a store, and records each run in its audit table."""

    def __init__(self, spark: SparkSession, root: str, dimensions: Mapping[str, tuple[str, ...]]):
        self.spark, self.store = spark, StoredTables(spark, root)
        self.audit_path = f"{self.store.root}/audit"
        self.dimensions = dimensions
        self._rates: dict[tuple, bool] = {}

    def too_much_changed(self, model: Model, sources: Sources) -> bool:
        """Whether any source changed by more than an incremental refresh pays off for."""
        spans = {(name, sources.old[name], sources.new[name]) for name in model.sources}
        missing = [s for s in spans if s not in self._rates]
        if missing:
            counts = [rf.dim_change(sources.tables[name], name, self.dimensions[name], old, new) if name in self.dimensions
                      else rf.fact_change(sources.tables[name], name, old, new) for name, old, new in missing]
            found = {r["source_name"]: r["force_full"] for r in rf.with_rate(reduce(DataFrame.unionByName, counts)).collect()}
            self._rates |= {s: found[s[0]] for s in missing}
        return any(self._rates[s] for s in spans)

    def refresh(self, model: Model, tables: Mapping[str, DataFrame], current: Mapping[str, int], incremental: bool | None = None) -> Outcome:
        """Bring ``model`` to the ``current`` versions of its sources.

        In full if nothing is stored, a source's schema changed or too much
        changed; not at all if no source moved. ``incremental`` overrides the
        last of these checks.
        """
        started = time.monotonic()
        names = model.sources + model.lookups
        note = {n: [current[n], rf.schema_fingerprint(tables[n])] for n in names}
        before = self.store.state(model.name)
        old = {n: v for n, (v, _) in before.note.items()}
        sources = Sources(tables, {n: current[n] for n in names}, old)
        if not before.version or any(before.note[n][1] != note[n][1] for n in names):
            action = "full"
        elif old == sources.new:
            return Outcome("skip", before, before)
        elif any(old[n] != current[n] for n in model.lookups):
            action = "full"
        else:
            full = self.too_much_changed(model, sources) if incremental is None else not incremental
            action = "full" if full else "incremental"
        if model.state:
            self.refresh(model.state, tables, current, None if action == "full" else True)
            sources = Sources({**tables, model.state.name: self.store.read(model.state.name)}, sources.new, old)
        outcome = self._merged(model, sources, before, note) if action == "incremental" else self._recomputed(model, sources, before, note)
        self._record(model, outcome, note, int((time.monotonic() - started) * 1000))
        return outcome

    def _recomputed(self, model: Model, sources: Sources, before: State, note: dict) -> Outcome:
        after = self.store.replace(model.name, model.full(sources), model.by, note, before=before)
        if not before.version:
            return Outcome("full", before, after, {v: (n, 0) for v, (n, _) in after.parts.items()})
        old, new = (self.store.read(model.name, state=s) for s in (before, after))
        return Outcome("full", before, after, self._counts(net_change(old, new.select(*old.columns), model.by)))

    def _merged(self, model: Model, sources: Sources, before: State, note: dict) -> Outcome:
        gone, come = model.changes(self.store.read(model.name, state=before), sources)
        come = come.select(*gone.columns)
        if not model.key:
            after = self.store.replace(model.name, come, None, note, before=before)
            return Outcome("incremental", before, after, self._counts(net_change(gone, self.store.read(model.name, state=after), None)))
        # The difference is stored first: it is read several times and must not change in between.
        change = materialize(net_change(gone, come, model.by), f"{self.store.root}/changes/{model.name}/{uuid.uuid4().hex}")
        parts = self._counts(change)
        kept = anti_join(self.store.read(model.name, parts, before), change.where(F.col(COPIES) < 0), list(model.key))
        rows = kept.unionByName(change.where(F.col(COPIES) > 0).select(*gone.columns))
        return Outcome("incremental", before, self.store.replace(model.name, rows, model.by, note, parts, before), parts)

    def _counts(self, change: DataFrame) -> dict[str | None, tuple[int, int]]:
        """Rows gained and lost by partition."""
        n = F.col(COPIES)
        rows = change.groupBy(PART).agg(F.sum(F.greatest(n, F.lit(0))).alias("gained"), F.sum(F.greatest(-n, F.lit(0))).alias("lost")).collect()
        return {r[PART]: (r["gained"], r["lost"]) for r in rows}

    def audit(self) -> DataFrame:
        """The rows of all runs; each model has a folder of its own, as models refresh side by side."""
        return self.spark.read.schema(rf.AUDIT_SCHEMA).parquet(f"{self.audit_path}/*")

    def _record(self, model: Model, outcome: Outcome, note: dict, duration_ms: int) -> None:
        """One audit row for each source. A changed row counts as one added and one excluded."""
        version = outcome.after.version
        rows = [(version, model.name, name, source_version, schema, outcome.action, outcome.rows_in, outcome.rows_out, duration_ms)
                for name, (source_version, schema) in note.items()]
        record = local_rows(self.spark, rows, "run_id long, model_name string, source_name string, source_commit_id long, source_schema_hash string, "
                                              "refresh_mode string, rows_added long, rows_excluded long, duration_ms long")
        known = {"result_commit_id": F.col("run_id"), "materialized_at": F.current_timestamp(), "strategy_used": F.upper("refresh_mode"),
                 "rows_updated": F.lit(0).cast("long"), "source_change_pct": F.lit(None).cast("double"),
                 "result_path": F.lit(f"{self.store.root}/data/{model.name}")}
        record = record.withColumns(known).select(*rf.AUDIT_SCHEMA.fieldNames())
        record.coalesce(1).write.mode("append").parquet(f"{self.audit_path}/{model.name}")
