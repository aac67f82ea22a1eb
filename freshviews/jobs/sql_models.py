"""The SQL models that come with the library (``freshviews/models``), run over a folder of tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import freshviews
from freshviews.plans.sql_models import load_models, run_models
from freshviews.session import new_run_dir
from freshviews.sources.stored_tables import StoredTables
from freshviews.sources.tables import EXCHANGES, TICKER

MODEL_FOLDER = Path(freshviews.__file__).parent / "models"


def run_sql_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movers per exchange, from a chain of SQL models that each store their result."""
    store = StoredTables(spark, new_run_dir(spark, "sql-models"))
    return run_models(spark, load_models(MODEL_FOLDER), {TICKER: base_dir, EXCHANGES: base_dir}, store)["exchange_movers"]


RUN_SQL_MODELS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS LAST, commit_id DESC NULLS LAST,
        quote_volume_24h DESC NULLS LAST, last_price DESC NULLS LAST, exchange_id DESC NULLS LAST,
        price_change_pct DESC NULLS LAST) AS rn
    FROM ticker WHERE symbol IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT l.*, e.exchange_name,
         coalesce(abs(price_change_pct) > 3.0 AND quote_volume_24h > 10000000
                  AND NOT isnan(price_change_pct) AND NOT isnan(quote_volume_24h), false) AS moves
  FROM latest l LEFT JOIN exchanges e ON l.exchange_id = e.id)
SELECT exchange_name, count(*) AS n_symbols, count(*) FILTER (WHERE moves) AS n_movers,
       max(abs(price_change_pct)) FILTER (WHERE moves) AS top_change_pct
FROM named GROUP BY exchange_name
"""
