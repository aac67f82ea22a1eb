"""Tables that outlive a run: Parquet folders and a log that says which of them are current.

Each change of a table writes new folders, one for each partition it touches,
and then appends one small log file that lists all current folders. Readers see
the table before or after a change, never in between, and a run that dies leaves
only folders that nobody reads. Partitions without a change keep their files.

A table has one writer at a time. Folders that were replaced stay until
:meth:`StoredTables.clean` or the owner of the store removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshviews.sources.tables import nothing_stored

PART, APART = "__part", "__apart"
LOG = "version long, part string, folder string, n_rows long, n_files long, row_schema string, note string"


@dataclass(frozen=True)
class Part:
    """A current folder of a partition; ``value`` is the partition's value as text."""

    value: str | None
    folder: str
    n_rows: int
    n_files: int


@dataclass(frozen=True)
class State:
    """A table at one version; ``note`` is what its writer wants to know again, such as the source versions it read."""

    version: int = 0
    folders: tuple[Part, ...] = ()
    row_schema: T.StructType | None = None
    note: dict = field(default_factory=dict)

    @property
    def n_rows(self) -> int:
        return sum(p.n_rows for p in self.folders)

    @property
    def parts(self) -> dict[str | None, tuple[int, int]]:
        """Rows and files of each partition."""
        found: dict[str | None, tuple[int, int]] = {}
        for p in self.folders:
            rows, files = found.get(p.value, (0, 0))
            found[p.value] = rows + p.n_rows, files + p.n_files
        return found


def local_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A few rows as a table that needs no Python worker to read."""
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    arrays = [pa.array(c, kinds[field.split()[1]]) for c, field in zip(columns, schema.split(", "), strict=True)]
    return spark.createDataFrame(pa.table(arrays, names=names))


class StoredTables:
    """The tables under ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: set[str] = set()

    def state(self, name: str) -> State:
        """The current version of a table; version 0 if it was never written."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log/{name}")
            rows = log.where(F.col("version") == log.select(F.max("version")).scalar()).collect()
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            rows = []
        if not rows:
            return State()
        folders = tuple(Part(r["part"], r["folder"], r["n_rows"], r["n_files"]) for r in rows if r["folder"])
        first = rows[0]
        return State(first["version"], folders, T.StructType.fromJson(json.loads(first["row_schema"])), json.loads(first["note"]))

    def read(self, name: str, parts: Collection[str | None] | None = None, state: State | None = None) -> DataFrame:
        """The table's current rows, of the given partitions only if there are any given."""
        state = state or self.state(name)
        if not state.version:
            raise LookupError(f"no table {name!r} under {self.root}")
        folders = [p.folder for p in state.folders if parts is None or p.value in parts]
        if not folders:
            return self.spark.createDataFrame([], state.row_schema)
        return self.spark.read.schema(state.row_schema).parquet(*folders)

    def _write(self, name: str, rows: DataFrame, partition: Column | None, apart: str | None = None, as_dealt: bool = False) -> tuple[Part, ...]:
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        by = [] if partition is None else [PART]
        if by:
            rows = rows.withColumn(PART, partition.cast("string"))
            # Adaptive execution splits a large partition over several writers and merges small ones.
            if not as_dealt:
                rows = rows.repartition(PART, apart) if apart else rows.hint("rebalance", F.col(PART))
        if apart:
            rows, by = rows.withColumn(APART, F.col(apart)), [*by, APART]
        rows.write.partitionBy(*by).parquet(path)
        self.written.add(path)
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
        value = F.lit(None).cast("string") if partition is None else F.col(PART)
        layout = T.StructType([f for f in rows.schema.fields if f.name not in (PART, APART)] + [T.StructField(c, T.StringType()) for c in by])
        found = (self.spark.read.schema(layout).parquet(path).groupBy(value.alias("part"), folder.alias("folder"))
                 .agg(F.count("*").alias("n_rows"), F.count_distinct("_metadata.file_path").alias("n_files")).collect())
        return tuple(Part(r["part"], r["folder"], r["n_rows"], r["n_files"]) for r in found)

    def _log(self, name: str, state: State) -> State:
        entries = [(p.value, p.folder, p.n_rows, p.n_files) for p in state.folders] or [(None, None, 0, 0)]
        fixed = (json.dumps(state.row_schema.jsonValue()), json.dumps(state.note))
        log = local_rows(self.spark, [(state.version, *e, *fixed) for e in entries], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log/{name}")
        return state

    def replace(self, name: str, rows: DataFrame, partition: Column | None = None, note: dict | None = None,
                parts: Collection[str | None] | None = None, before: State | None = None, same_rows: bool = False,
                as_dealt: bool = False) -> State:
        """Put ``rows`` in the place of a table, or of its ``parts`` only; parts without rows go.

        ``partition`` gives each row's partition. All rows must belong to ``parts``
        where those are given. ``before`` saves reading the log if the current
        state is known. With ``same_rows`` nothing changes unless every partition
        has as many rows as it had. ``as_dealt`` leaves the rows in the tasks in
        which they are.
        """
        before = before or self.state(name)
        new = self._write(name, rows, partition, as_dealt=as_dealt) if parts is None or parts else ()
        kept = () if parts is None else tuple(p for p in before.folders if p.value not in parts)
        if clash := {p.value for p in new} & {p.value for p in kept}:
            raise ValueError(f"rows outside the replaced partitions of {name!r}: {sorted(map(str, clash))}")
        state = State(before.version + 1, kept + new, rows.schema, note or {})
        if same_rows and {v: n for v, (n, _) in state.parts.items()} != {v: n for v, (n, _) in before.parts.items()}:
            raise RuntimeError(f"the rewritten partitions of {name!r} have other row counts; nothing was changed")
        return self._log(name, state)

    def append(self, name: str, rows: DataFrame, partition: Column | None = None, note: dict | None = None, apart: str | None = None) -> State:
        """Add ``rows`` to a table as one change; without any rows nothing is written down.

        Rows that differ in the column ``apart`` go to files of their own.
        """
        before = self.state(name)
        new = self._write(name, rows, partition, apart)
        if before.version and not new:
            return before
        return self._log(name, State(before.version + 1, before.folders + new, rows.schema, note or before.note))

    def compact(self, name: str, partition: Column, rows_per_file: int = 1_000_000) -> State:
        """Merge the files of partitions that have more of them than their rows need; the rest keep theirs."""
        before = self.state(name)
        files = {v: -(-n // rows_per_file) for v, (n, _) in before.parts.items()}
        many = [v for v, (_, n) in before.parts.items() if n > files[v]]
        if not many:
            return before
        rows = self.read(name, many, before)
        # A table of one row for each partition. Rows are dealt by content, so a repeated task deals them alike.
        wanted = F.broadcast(local_rows(self.spark, [(v, files[v]) for v in many], f"{PART} string, files long"))
        dealt = rows.withColumn("__value", partition.cast("string")).join(wanted, F.col("__value").eqNullSafe(F.col(PART)))
        dealt = dealt.repartition("__value", F.pmod(F.xxhash64(*rows.columns), F.col("files"))).select(*rows.columns)
        return self.replace(name, dealt, partition, before.note, many, before, same_rows=True, as_dealt=True)

    def clean(self, name: str) -> None:
        """Delete the replaced folders of a table that this object wrote itself; rows read before the change are gone then."""
        current = {p.folder for p in self.state(name).folders}
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for path in [p for p in self.written if p.startswith(f"{self.root}/data/{name}/")]:
            top = files.Path(path)
            system = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            folders = [s.getPath() for s in system.listStatus(top) if s.isDirectory()] or [top]
            used = [f for f in folders if any(_same(f.toString(), c) for c in current)]
            for folder in folders if used else [top]:
                if folder not in used:
                    system.delete(folder, True)
            if not used:
                self.written.discard(path)


def _same(a: str, b: str) -> bool:
    """Whether two paths are one: ``file:/x`` and ``file:///x`` are, and a metadata path may escape characters."""
    plain = lambda p: p.split(":", 1)[-1].lstrip("/")
    return plain(a) == plain(b)
