"""The denormalized sales star and the reports built on it.

Facts are loaded daily and corrections resend a transaction id, so the fact
table at version v is one row per ``transaction_id``: the greatest
``commit_id``, then ``loaded_at``, then ``sale_price``. Stores and products are
change logs rebuilt with :mod:`freshviews.plans.dims`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshviews.operators.joins import enrich
from freshviews.operators.latest import latest_per_key
from freshviews.plans.dims import PRODUCT_ATTRS, STORE_ATTRS, dim_as_of

FACT_KEY = "transaction_id"
FACT_ORDER = ("commit_id", "loaded_at", "sale_price")
STAR_COLUMNS = ("transaction_id", "trans_date", "sale_price", "store_id", "city", "state", "region",
                "category", "vendor", "cost", "gross_margin")


def facts_as_of(sales: DataFrame, version: int | None) -> DataFrame:
    """One fact per transaction id as of ``version`` (all loads when ``None``)."""
    rows = sales if version is None else sales.where(F.col("commit_id") <= F.lit(version))
    return dedup_facts(rows)


def dedup_facts(rows: DataFrame) -> DataFrame:
    """One row per transaction id: greatest commit_id, loaded_at, sale_price (nulls lowest)."""
    return latest_per_key(rows, [FACT_KEY], FACT_ORDER)


def stores_as_of(store_log: DataFrame, version: int | None) -> DataFrame:
    return dim_as_of(store_log, version, STORE_ATTRS)


def products_as_of(product_log: DataFrame, version: int | None) -> DataFrame:
    return dim_as_of(product_log, version, PRODUCT_ATTRS)


def sales_star(facts: DataFrame, stores: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Facts joined to their store and product, with gross margin.

    ``how='inner'`` drops facts without a matching store or product; ``'left'``
    keeps them with null dimension columns. Null keys never match.
    """
    f = facts.select(FACT_KEY, "trans_date", "sale_price", "store_id", "item_id")
    with_store = enrich(f, stores, "store_id", "id", ["city", "state", "region"], how)
    star = enrich(with_store, products, "item_id", "id", ["category", "vendor", "cost"], how)
    return star.select(*STAR_COLUMNS[:-1], (F.col("sale_price") - F.col("cost")).alias("gross_margin"))


def sales_denorm(sales: DataFrame, store_log: DataFrame, product_log: DataFrame,
                 version: int | None = None, how: str = "inner") -> DataFrame:
    """The sales star with facts and both dimensions as of ``version``."""
    return sales_star(facts_as_of(sales, version), stores_as_of(store_log, version),
                      products_as_of(product_log, version), how)


def with_month(star: DataFrame) -> DataFrame:
    return star.withColumn("trans_month", F.trunc("trans_date", "month"))


def sales_by_region_month(star: DataFrame) -> DataFrame:
    """Sales count, revenue and margin per (region, month); null region is its own group."""
    return (
        with_month(star).groupBy("region", "trans_month")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("sale_price").alias("revenue"),
             F.sum("gross_margin").alias("margin"))
    )


def top_stores_by_region(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stores with the greatest revenue per (region, month).

    Revenue is aggregated first (combined map-side), so the ranking window runs
    over one row per store and month, not over sales.
    """
    per_store = (with_month(star).groupBy("region", "trans_month", "store_id")
                 .agg(F.sum("sale_price").alias("revenue")))
    w = Window.partitionBy("region", "trans_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last())
    ranked = per_store.withColumn("store_rank", F.row_number().over(w))
    return ranked.where(F.col("store_rank") <= k).select(
        "region", "trans_month", "store_id", "revenue", F.col("store_rank").cast("int"))
