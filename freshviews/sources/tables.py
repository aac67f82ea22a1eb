"""Load named tables from a folder of Parquet tables.

A table ``name`` lives at ``<base>/<name>.parquet`` (a file or a folder). Reads
are lazy: Catalyst prunes the columns a query uses and pushes its filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TICKER = "ticker"
FEED_FRAMES = "feed_frames"
TICKER_MESSAGES = "ticker_messages"
SYMBOLS_META = "symbols_meta"
EXCHANGES = "exchanges"
SALES = "sales_transactions"
STORE_VERSIONS = "store_versions"
PRODUCT_VERSIONS = "product_versions"
REFRESH_AUDIT = "refresh_audit"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def scan(spark: SparkSession, base: str, name: str, alias: str | None = None) -> DataFrame:
    """A table read by name, optionally aliased for use in ``spark.sql`` or joins."""
    df = read_table(spark, base, name)
    return df.alias(alias) if alias else df


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its path is missing or has no files yet, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
