"""Jobs over the sales star: the model, its reports, dimension history and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.operators.keys import duplicate_keys
from freshviews.operators.ordering import global_ordinal
from freshviews.plans import dims
from freshviews.plans import sales as model
from freshviews.sources.tables import PRODUCT_VERSIONS, SALES, STORE_VERSIONS, read_table

OLD_VERSION = 400


def sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales fact and the store and product change logs."""
    return (read_table(spark, base_dir, SALES), read_table(spark, base_dir, STORE_VERSIONS),
            read_table(spark, base_dir, PRODUCT_VERSIONS))


def current_star(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    sales, stores, products = sources(spark, base_dir)
    return model.sales_denorm(sales, stores, products, None, how)


def sales_denorm(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The sales star (INNER) with facts and dimensions as of ``version`` (default: latest)."""
    sales, stores, products = sources(spark, base_dir)
    return model.sales_denorm(sales, stores, products, version, "inner")


def sales_sorted_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current star in sale-date order with a 1-based position."""
    star = current_star(spark, base_dir)
    order = [F.col("trans_date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    return global_ordinal(star, order, "position")


def sales_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales count, revenue and margin per store region."""
    return model.sales_by_region_month(current_star(spark, base_dir))


def top_stores_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-revenue stores per region and month."""
    return model.top_stores_by_region(current_star(spark, base_dir))


def store_dim_as_of(spark: SparkSession, base_dir: str, version: int = OLD_VERSION) -> DataFrame:
    """The store dimension rebuilt from its change log as of ``version``."""
    return dims.dim_as_of(read_table(spark, base_dir, STORE_VERSIONS), version, dims.STORE_ATTRS)


def product_dim_as_of(spark: SparkSession, base_dir: str, version: int = OLD_VERSION) -> DataFrame:
    """The product dimension rebuilt from its change log as of ``version``."""
    return dims.dim_as_of(read_table(spark, base_dir, PRODUCT_VERSIONS), version, dims.PRODUCT_ATTRS)


def store_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every store version, for point-in-time lookups."""
    return dims.history_intervals(read_table(spark, base_dir, STORE_VERSIONS), dims.STORE_ATTRS)


def changed_dim_keys(spark: SparkSession, base_dir: str, old: int = OLD_VERSION,
                     new: int | None = None) -> DataFrame:
    """Store and product ids inserted, updated or deleted between two loads."""
    _, stores, products = sources(spark, base_dir)
    s = dims.changed_keys(stores, old, new, dims.STORE_ATTRS).select(F.lit("store").alias("dimension"), "id", "change")
    p = dims.changed_keys(products, old, new, dims.PRODUCT_ATTRS).select(F.lit("product").alias("dimension"), "id", "change")
    return s.unionByName(p)


def check_key_unique_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids held by more than one row, with row and distinct-row counts."""
    return duplicate_keys(read_table(spark, base_dir, SALES), ["transaction_id"])


def star_sql(version: str, how: str = "JOIN", facts_version: str | None = None,
             dims_version: str | None = None) -> str:
    """SQL of the sales star: facts as of one version, dimensions as of another."""
    fv = facts_version or version
    dv = dims_version or version
    return f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY commit_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, sale_price DESC NULLS LAST, item_id DESC NULLS LAST,
        trans_date DESC NULLS LAST, store_id DESC NULLS LAST) AS rn
    FROM sales_transactions WHERE commit_id <= {fv}) WHERE rn = 1),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_id DESC, change_id DESC) AS rn
    FROM store_versions WHERE commit_id <= {dv}) WHERE rn = 1 AND op = 'upsert'),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_id DESC, change_id DESC) AS rn
    FROM product_versions WHERE commit_id <= {dv}) WHERE rn = 1 AND op = 'upsert')
SELECT f.transaction_id, f.trans_date, f.sale_price, f.store_id, s.city, s.state, s.region,
       p.category, p.vendor, p.cost, f.sale_price - p.cost AS gross_margin
FROM f {how} s ON f.store_id = s.id {how} p ON f.item_id = p.id
"""


_LATEST_SALES = "(SELECT max(commit_id) FROM sales_transactions)"

SALES_DENORM_SQL = star_sql(_LATEST_SALES)

SALES_SORTED_BY_DATE_SQL = f"""
SELECT row_number() OVER (ORDER BY trans_date, transaction_id) AS position, *
FROM ({SALES_DENORM_SQL}) ORDER BY position
"""

SALES_BY_REGION_MONTH_SQL = f"""
SELECT region, date_trunc('month', trans_date)::DATE AS trans_month, count(*) AS n_sales,
       sum(sale_price) AS revenue, sum(gross_margin) AS margin
FROM ({SALES_DENORM_SQL}) GROUP BY ALL
"""

TOP_STORES_BY_REGION_SQL = f"""
SELECT * FROM (
  SELECT region, trans_month, store_id, revenue,
         CAST(row_number() OVER (PARTITION BY region, trans_month
                                 ORDER BY revenue DESC NULLS LAST, store_id) AS INTEGER) AS store_rank
  FROM (SELECT region, date_trunc('month', trans_date)::DATE AS trans_month, store_id,
               sum(sale_price) AS revenue
        FROM ({SALES_DENORM_SQL}) GROUP BY ALL))
WHERE store_rank <= 5
"""


def dim_sql(table: str, attrs: str, version: str) -> str:
    return f"""
SELECT id, {attrs}, commit_id, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_id DESC, change_id DESC) AS rn
  FROM {table} WHERE commit_id <= {version}) WHERE rn = 1 AND op = 'upsert'
"""


STORE_DIM_AS_OF_SQL = dim_sql("store_versions", "manager, city, state, zip, region", "400")

PRODUCT_DIM_AS_OF_SQL = dim_sql("product_versions", "cost, vendor, category", "400")

STORE_HISTORY_INTERVALS_SQL = """
SELECT id, change_id, valid_from, valid_to, manager, city, state, zip, region FROM (
  SELECT id, change_id, op, commit_id AS valid_from,
         lead(commit_id) OVER (PARTITION BY id ORDER BY commit_id, change_id) AS valid_to,
         manager, city, state, zip, region
  FROM (SELECT DISTINCT * FROM store_versions)) WHERE op = 'upsert'
"""


def _changed_sql(dimension: str, table: str, attrs: list[str]) -> str:
    old = dim_sql(table, ", ".join(attrs), "400")
    new = dim_sql(table, ", ".join(attrs), f"(SELECT max(commit_id) FROM {table})")
    differs = " OR ".join(f"o.{a} IS DISTINCT FROM n.{a}" for a in attrs)
    return f"""
SELECT '{dimension}' AS dimension, coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM ({old}) o FULL OUTER JOIN ({new}) n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR {differs}
"""


CHANGED_DIM_KEYS_SQL = (_changed_sql("store", "store_versions", ["manager", "city", "state", "zip", "region"])
                        + " UNION ALL "
                        + _changed_sql("product", "product_versions", ["cost", "vendor", "category"]))

CHECK_KEY_UNIQUE_SALES_SQL = """
SELECT transaction_id, sum(c) AS n, count(*) AS n_distinct FROM (
  SELECT transaction_id, sale_price, item_id, trans_date, store_id, commit_id, loaded_at, count(*) AS c
  FROM sales_transactions GROUP BY ALL)
GROUP BY transaction_id HAVING sum(c) > 1
"""


def sales_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current sale with the store as it stood when the sale was loaded.

    A point-in-time lookup through the store's validity intervals: the join is
    an equi-join on the store id plus a range condition on the load version,
    so each sale meets only its own store's few versions. Sales whose store did
    not exist at load time keep null store columns.
    """
    sales, stores, _ = sources(spark, base_dir)
    facts = model.facts_as_of(sales, None).select("transaction_id", "trans_date", "commit_id", "store_id")
    intervals = dims.history_intervals(stores, dims.STORE_ATTRS).select(
        F.col("id").alias("__id"), "valid_from", "valid_to", "city", "state", "region")
    cond = ((facts["store_id"] == intervals["__id"]) & (intervals["valid_from"] <= facts["commit_id"])
            & (intervals["valid_to"].isNull() | (facts["commit_id"] < intervals["valid_to"])))
    return facts.join(intervals, cond, "left").select(
        "transaction_id", "trans_date", "commit_id", "store_id", "city", "state", "region")


SALES_POINT_IN_TIME_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY commit_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, sale_price DESC NULLS LAST, item_id DESC NULLS LAST,
        trans_date DESC NULLS LAST, store_id DESC NULLS LAST) AS rn
    FROM sales_transactions) WHERE rn = 1),
h AS ({STORE_HISTORY_INTERVALS_SQL})
SELECT f.transaction_id, f.trans_date, f.commit_id, f.store_id, h.city, h.state, h.region
FROM f LEFT JOIN h ON f.store_id = h.id AND h.valid_from <= f.commit_id
  AND (h.valid_to IS NULL OR f.commit_id < h.valid_to)
"""
