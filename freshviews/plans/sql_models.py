"""Models written as SQL text, which name their inputs.

A model is a ``SELECT`` that reads tables and other models through
``{{ ref('name') }}``. The references alone decide the order in which models
run; each result is stored under its model's name before others read it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from graphlib import CycleError, TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from freshviews.sources.stored_tables import StoredTables
from freshviews.sources.tables import read_table

REFERENCE = re.compile(r"\{\{\s*ref\(\s*'([^']*)'\s*\)\s*\}\}")


class ModelError(ValueError):
    """Models that can't run: an unknown name, or models that read each other in a circle."""


def run_model(spark: SparkSession, sql: str, **inputs: DataFrame) -> DataFrame:
    """Plan a SQL model with its inputs, written ``{name}``, bound to DataFrames."""
    return spark.sql(sql, **inputs)


def load_models(folder: str | Path) -> dict[str, str]:
    """The models of a folder: the text of each ``<name>.sql``."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("*.sql"))}


def references(sql: str) -> set[str]:
    return set(REFERENCE.findall(sql))


def run_order(models: Mapping[str, str], tables: Collection[str]) -> list[str]:
    """The models, each after those it reads; :class:`ModelError` if there is no such order."""
    if both := set(models) & set(tables):
        raise ModelError(f"both a model and a table: {', '.join(sorted(both))}")
    for name, sql in models.items():
        if unknown := references(sql) - set(models) - set(tables):
            raise ModelError(f"model {name} reads unknown {', '.join(sorted(unknown))}")
    graph = {name: references(sql) & set(models) for name, sql in sorted(models.items())}
    try:
        return list(TopologicalSorter(graph).static_order())
    except CycleError as error:
        raise ModelError(f"models read each other in a circle: {' -> '.join(reversed(error.args[1]))}") from error


def run_models(spark: SparkSession, models: Mapping[str, str], tables: Mapping[str, str], store: StoredTables) -> dict[str, DataFrame]:
    """Run all models and return their stored results by name.

    ``tables`` maps the name of each table to the folder that holds it. Nothing
    runs if any reference can't be met.
    """
    results: dict[str, DataFrame] = {}
    for name in run_order(models, tables):
        inputs = {r: results[r] if r in results else read_table(spark, tables[r], r) for r in references(models[name])}
        # Braces have a meaning for Spark's formatter, so those of the text itself are doubled.
        parts = REFERENCE.split(models[name])
        sql = "".join(f"{{{p}}}" if i % 2 else p.replace("{", "{{").replace("}", "}}") for i, p in enumerate(parts))
        store.replace(name, run_model(spark, sql, **inputs))
        results[name] = store.read(name)
    return results
