"""SQL models: order, refused references, stored results."""

from __future__ import annotations

import itertools

import pytest

from freshviews.jobs.sql_models import MODEL_FOLDER
from freshviews.plans.sql_models import ModelError, load_models, run_model, run_models, run_order
from freshviews.session import new_run_dir
from freshviews.sources.stored_tables import StoredTables


def test_inputs_are_bound_by_name(spark):
    ticks = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", 5.0)], "symbol string, price double")
    names = spark.createDataFrame([("A", "first"), ("C", "none")], "symbol string, label string")
    sql = "SELECT label, max(price) AS top FROM {prices} JOIN {labels} USING (symbol) GROUP BY label"
    assert [tuple(r) for r in run_model(spark, sql, prices=ticks, labels=names).collect()] == [("first", 3.0)]


def test_any_listing_gives_the_same_order():
    models = load_models(MODEL_FOLDER)
    orders = {tuple(run_order(dict(listed), {"ticker", "exchanges"})) for listed in itertools.permutations(models.items())}
    assert orders == {("latest_ticks", "named_ticks", "movers", "exchange_movers")}


@pytest.mark.parametrize("models, message", [
    ({"a": "SELECT * FROM {{ ref('b') }}"}, "unknown b"),
    ({"a": "SELECT * FROM {{ref('b')}}", "b": "SELECT * FROM {{ ref( 'a' ) }}"}, "circle"),
    ({"a": "SELECT * FROM {{ ref('a') }}"}, "circle"),
    ({"ticker": "SELECT 1"}, "both"),
])
def test_nothing_runs_where_a_reference_cannot_be_met(spark, models, message):
    store = StoredTables(spark, new_run_dir(spark, "models"))
    with pytest.raises(ModelError, match=message):
        run_models(spark, {"fine": "SELECT 1 AS x"} | models, {"ticker": ""}, store)
    assert not store.state("fine").version


def test_results_are_stored_under_their_names(spark):
    store = StoredTables(spark, new_run_dir(spark, "models"))
    models = {"second": "SELECT x + 1 AS x, '{\"a\": 1}' AS text FROM {{ ref('first') }}", "first": "SELECT 1 AS x"}
    run_models(spark, models, {}, store)
    assert [tuple(r) for r in store.read("second").collect()] == [(2, '{"a": 1}')]
    assert [r.x for r in StoredTables(spark, store.root).read("first").collect()] == [1]
