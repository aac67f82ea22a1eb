"""Hot/cold merges: refresh a stored result from the source rows that changed since.

Every merge returns a lazy DataFrame. Reading it is a fresh read; writing it
with :func:`freshviews.sources.sinks.materialize` is a refresh. Each merge
equals a full recompute over the same source versions; the tests check that
identity on the project's tables and on generated histories.

The sales-star merges rest on one identity. With ``K_i`` the keys inserted,
updated or deleted in dimension ``i``, and ``T`` the touched facts (hot facts,
plus old facts whose foreign key is in some ``K_i``; one row per key, hot
wins)::

    fresh = (cold ANTI JOIN T on the fact key) UNION ALL model(T, current dimensions)

Removing *every* touched key before re-joining is what makes rows that stop
matching an inner join leave the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshviews.operators.joins import anti_join, semi_join
from freshviews.operators.latest import latest_per_key
from freshviews.operators.ordering import top_k
from freshviews.operators.setops import union_all
from freshviews.plans.sales import FACT_KEY, dedup_facts, sales_star

Model = Callable[[DataFrame], DataFrame]


# --- append-only sources -------------------------------------------------------------------

def merge_append_only(cold: DataFrame, hot: DataFrame, fn: Model) -> DataFrame:
    """A row-wise model over an append-only source: the stored result plus ``fn`` of the new rows."""
    return union_all(cold, fn(hot).select(*cold.columns))


def merge_latest_by_key(cold: DataFrame, hot: DataFrame, keys: Sequence[str],
                        order: Sequence[Column | str]) -> DataFrame:
    """The newest row per key over the stored latest rows and the new rows.

    The choice runs over cold and hot together, so a late hot row never
    replaces a newer cold one.
    """
    return latest_per_key(union_all(cold, hot.select(*cold.columns)), keys, order)


def merge_top_k(cold_top: DataFrame, hot: DataFrame, fn: Model, order: Sequence[Column], k: int) -> DataFrame:
    """Top ``k`` over the stored top ``k`` and the new rows.

    Exact for a ranking of rows of an append-only source: every row of the new
    top ``k`` is either new or was in the old top ``k``. A per-key ranking
    (where a newer row retracts an older one) must instead merge the latest
    row per key and rank at read time.
    """
    return top_k(union_all(cold_top, fn(hot).select(*cold_top.columns)), order, k)


def merge_top_k_by_key(cold_state: DataFrame, hot: DataFrame, keys: Sequence[str],
                       newest: Sequence[Column | str], rank: Model) -> DataFrame:
    """Top k over each key's newest row, refreshed from the stored newest rows and the new rows.

    The stored state holds every key's newest row, not only the top k, so a key
    whose new row falls out of the ranking makes room for the next one;
    ``rank`` filters and ranks the merged state at read time.
    """
    return rank(merge_latest_by_key(cold_state, hot, keys, newest))


# --- the sales star --------------------------------------------------------------------------

def affected_facts(sales: DataFrame, old: int, store_changes: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Old facts (one per transaction id at ``old``) whose store or product key changed.

    Adds ``store_changed`` and ``product_changed``. Only the change sets are
    small; the fact table is scanned for candidate ids by key, and only those
    ids are deduplicated, so no full recompute of the old facts happens.
    Null keys never match.
    """
    old_rows = sales.where(F.col("commit_id") <= F.lit(old))
    ks = store_changes.select(F.col("id").alias("__sid")).distinct()
    kp = product_changes.select(F.col("id").alias("__pid")).distinct()

    def flag(rows: DataFrame) -> DataFrame:
        joined = (rows.join(ks, rows["store_id"] == ks["__sid"], "left")
                  .join(kp, rows["item_id"] == kp["__pid"], "left"))
        return joined.select(*rows.columns, F.col("__sid").isNotNull().alias("store_changed"),
                             F.col("__pid").isNotNull().alias("product_changed"))

    # Any version of a transaction that references a changed key makes it a candidate; only the
    # candidates' versions are read again and deduplicated.
    candidates = (flag(old_rows.select(FACT_KEY, "store_id", "item_id"))
                  .where(F.col("store_changed") | F.col("product_changed")).select(FACT_KEY))
    facts = dedup_facts(semi_join(old_rows, candidates, [FACT_KEY]))
    flagged = flag(facts)
    return flagged.where(F.col("store_changed") | F.col("product_changed"))


def touched_facts(sales: DataFrame, old: int, new: int | None, affected: DataFrame | None) -> DataFrame:
    """Fact rows at ``new`` whose key is hot (loaded in ``(old, new]``) or affected; one per key."""
    hot = sales.where(F.col("commit_id") > F.lit(old))
    if new is not None:
        hot = hot.where(F.col("commit_id") <= F.lit(new))
    hot_facts = dedup_facts(hot) if new is None or new > old else None
    parts = []
    if hot_facts is not None:
        parts.append(hot_facts)
    if affected is not None:
        old_part = affected.select(*sales.columns)
        if hot_facts is not None:
            old_part = anti_join(old_part, hot_facts.select(FACT_KEY), [FACT_KEY], null_safe=False)
        parts.append(old_part)
    if not parts:
        return sales.limit(0)
    return union_all(*parts)


def merge_star(cold: DataFrame, touched: DataFrame, stores: DataFrame, products: DataFrame,
               how: str = "inner") -> DataFrame:
    """The join-merge identity: cold without touched keys, plus touched facts re-joined."""
    kept = anti_join(cold, touched.select(FACT_KEY), [FACT_KEY], null_safe=False)
    return union_all(kept, sales_star(touched, stores, products, how).select(*cold.columns))


# --- two growing facts ---------------------------------------------------------------------

def merge_fact_fact(cold_pairs: DataFrame, a_old: DataFrame, a_hot: DataFrame, b_old: DataFrame,
                    b_hot: DataFrame, pair: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Inner join of two growing sources: cold pairs plus each new pair exactly once.

    New pairs are ``a_hot x (b_old + b_hot)`` and ``a_old x b_hot``; using the old
    side in the second term keeps ``a_hot x b_hot`` from being counted twice.
    """
    return union_all(cold_pairs, pair(a_hot, union_all(b_old, b_hot)).select(*cold_pairs.columns),
                     pair(a_old, b_hot).select(*cold_pairs.columns))


# --- grouped aggregates ----------------------------------------------------------------------

def merge_group_aggregate(cold: DataFrame, source: DataFrame, hot: DataFrame, keys: Sequence[str],
                          aggregate: Model) -> DataFrame:
    """Recompute only the groups holding a hot row; keep every other stored group.

    Works for any aggregate. Group keys compare null-safely, so a null key is
    a group of its own. ``source`` is the whole current source (with the key
    columns); it is semi-joined to the touched keys before aggregating.
    """
    touched = hot.select(*keys).distinct()
    kept = anti_join(cold, touched, keys, null_safe=True)
    recomputed = aggregate(semi_join(source, touched, keys, null_safe=True))
    return union_all(kept, recomputed.select(*cold.columns))


def combine_group_aggregate(cold: DataFrame, hot_partial: DataFrame, keys: Sequence[str],
                            combine: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Merge stored groups with partial aggregates of the new rows, without rescanning the source.

    For decomposable aggregates (counts, sums, min, max) each output column is
    ``combine[col](cold_value, hot_value)``, either side possibly null for a
    group present on one side only. Keys match null-safely.
    """
    c = cold.select(*[F.col(k).alias(f"__c_{k}") for k in keys], *[F.col(x).alias(f"__c_{x}") for x in combine])
    h = hot_partial.select(*[F.col(k).alias(f"__h_{k}") for k in keys],
                           *[F.col(x).alias(f"__h_{x}") for x in combine])
    cond = None
    for k in keys:
        eq = F.col(f"__c_{k}").eqNullSafe(F.col(f"__h_{k}"))
        cond = eq if cond is None else cond & eq
    joined = c.join(h, cond, "full_outer")
    present = F.lit(False)
    for k in keys:
        present = present | F.col(f"__c_{k}").isNotNull()
    out = []
    for k in keys:
        out.append(F.coalesce(F.col(f"__c_{k}"), F.col(f"__h_{k}")).alias(k))
    # A group absent from cold has all cold columns null; the combine rules treat null as "no value".
    for x, rule in combine.items():
        out.append(rule(F.col(f"__c_{x}"), F.col(f"__h_{x}")).alias(x))
    return joined.select(*out).select(*cold.columns)


def add_counts(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def least_of(a: Column, b: Column) -> Column:
    return F.least(a, b)


def greatest_of(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


# --- chained models: the star and its regional monthly summary -----------------------------

SUMMARY_KEYS = ("region", "trans_month")


def summary_state(star: DataFrame) -> DataFrame:
    """The regional monthly summary with the counts that make it maintainable.

    Besides ``n_sales`` and the two sums it keeps how many values each sum
    saw, so a sum whose values were all retracted becomes null again.
    """
    s = star.withColumn("trans_month", F.trunc("trans_date", "month"))
    return s.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("sale_price").alias("revenue_sum"), F.count("sale_price").alias("revenue_n"),
        F.sum("gross_margin").alias("margin_sum"), F.count("gross_margin").alias("margin_n"))


def summary_from_state(state: DataFrame) -> DataFrame:
    """Project the maintained state to ``region, trans_month, n_sales, revenue, margin``."""
    return state.where(F.col("n_sales") > 0).select(
        *SUMMARY_KEYS, F.col("n_sales").cast("long"),
        F.when(F.col("revenue_n") > 0, F.col("revenue_sum")).cast("decimal(22,2)").alias("revenue"),
        F.when(F.col("margin_n") > 0, F.col("margin_sum")).cast("decimal(23,2)").alias("margin"))


def summary_delta(retracted: DataFrame, added: DataFrame) -> DataFrame:
    """Signed per-group change of the summary state from retracted and added star rows."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col("region"), F.trunc("trans_date", "month").alias("trans_month"),
                         F.lit(sign).alias("sign"), "sale_price", "gross_margin")

    rows = union_all(signed(retracted, -1), signed(added, 1))
    s = F.col("sign")
    return rows.groupBy(*SUMMARY_KEYS).agg(
        F.sum(s).alias("n_sales"),
        F.sum(F.col("sale_price") * s).alias("revenue_sum"),
        F.sum(F.when(F.col("sale_price").isNotNull(), s).otherwise(0)).alias("revenue_n"),
        F.sum(F.col("gross_margin") * s).alias("margin_sum"),
        F.sum(F.when(F.col("gross_margin").isNotNull(), s).otherwise(0)).alias("margin_n"))


def merge_chained_summary(cold_state: DataFrame, cold_star: DataFrame, touched: DataFrame,
                          stores: DataFrame, products: DataFrame) -> DataFrame:
    """Carry a star refresh into the summary built on it, retractions included.

    The touched fact keys pass from the star to the summary: their old star
    rows are retracted from their old groups (a fact that moved region by a
    store update leaves its old group), their new star rows are added, and
    only groups with a change are rewritten. Returns the new summary state.
    """
    retracted = semi_join(cold_star, touched.select(FACT_KEY), [FACT_KEY])
    added = sales_star(touched, stores, products, "inner")
    delta = summary_delta(retracted, added)
    state = cold_state.select(*SUMMARY_KEYS, "n_sales", "revenue_sum", "revenue_n", "margin_sum", "margin_n")

    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    def add_sum(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    merged = combine_group_aggregate(
        state, delta, SUMMARY_KEYS,
        {"n_sales": add, "revenue_sum": add_sum, "revenue_n": add, "margin_sum": add_sum, "margin_n": add})
    return merged.where(F.col("n_sales") > 0)


# --- partition-level and window refreshes -----------------------------------------------------

def refresh_touched_partitions(source: DataFrame, hot: DataFrame, partition_col: str, summarize: Model,
                               path: str) -> None:
    """Rewrite only the partitions of a stored summary that hold hot rows.

    ``source`` and ``hot`` carry ``partition_col``. The touched partitions are
    recomputed from the whole source and written with dynamic partition
    overwrite; every other partition keeps its files. A source that only grows
    cannot empty a touched partition, so no stale partition is left behind.
    """
    touched = hot.select(partition_col).distinct()
    recomputed = summarize(semi_join(source, touched, [partition_col], null_safe=True))
    (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def refresh_window_partitions(cold: DataFrame, source: DataFrame, hot: DataFrame, keys: Sequence[str],
                              window_model: Model) -> DataFrame:
    """Recompute a window function only for the window partitions holding hot rows."""
    touched = hot.select(*keys).distinct()
    kept = anti_join(cold, touched, keys, null_safe=True)
    return union_all(kept, window_model(semi_join(source, touched, keys, null_safe=True)).select(*cold.columns))
