"""Plan shape: merges use hash or sort-merge joins, no Python, and version filters reach the scan."""

from __future__ import annotations

import pytest

from freshviews.jobs import merges, movers, sales, ticks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [merges.merge_facts_and_dims, merges.merge_dim_change_inner, merges.merge_chained,
                                 merges.merge_latest_by_key, merges.merge_fact_fact, ticks.cold_ticks_not_in_hot,
                                 sales.sales_denorm])
def test_no_nested_loops_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_version_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(ticks.ticker_appended_since(spark, sf0001))
    assert "PushedFilters: [IsNotNull(commit_id), GreaterThan(commit_id,1248)]" in plan


def test_projection_prunes_columns(spark, sf0001):
    plan = _plan(movers.ticker_row_count(spark, sf0001))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(movers.key_bucket(spark, sf0001))
    assert "ReadSchema: struct<symbol:string>" in plan


def test_top_k_does_not_sort_everything(spark, sf0001):
    plan = _plan(movers.top_movers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
