"""Held-out accuracy of the kit model, sketch accuracy, and the shape of physical plans."""

from __future__ import annotations

import math
import os

import pytest
from conftest import frame

from kitmetrics.plans import cpk, forecast, kit_model, margin
from kitmetrics.sources.tables import load


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_kit_model_beats_supplied_forecast_on_held_out_weeks(spark, base):
    scored = kit_model.kit_forecast_model(load(spark, base, "forecast_lines"),
                                          load(spark, base, "slot_orders"))
    err = kit_model.holdout_error(scored).first()
    assert err.rows > 0
    assert err.model_mae < err.forecast_mae


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: forecast.forecast_cost_by_entity(t("forecast_lines")),
    lambda t: cpk.cpk_slot_matrix(t("forecast_lines")),
    lambda t: cpk.tag_skus(t("forecast_lines"), t("slot_tags")),
    lambda t: margin.margin_by_tag(t("box_recipes")),
])
def test_plans_have_no_python_or_cartesian_nodes(spark, base, build):
    plan = _plan(build(lambda n: load(spark, base, n)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, base):
    df = forecast.forecast_line_extract(load(spark, base, "forecast_lines"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(version), IsNotNull(week), IsNotNull(entity)" in plan
    totals = forecast.forecast_cost_totals(load(spark, base, "forecast_lines"))
    scan = [line for line in _plan(totals).splitlines() if "FileScan" in line][0]
    assert "loaded_at" not in scan and "sku_code" not in scan


@pytest.mark.parametrize("report", [
    margin.order_margin_lines, margin.margin_kpis, margin.margin_by_type, margin.margin_by_tag,
    margin.margin_subtotals])
def test_a_week_filter_on_margins_reaches_the_scan(spark, base, report):
    plan = _plan(report(load(spark, base, "box_recipes")).where("week = '2025-W20'"))
    assert "EqualTo(week,2025-W20)" in plan


def test_weeks_without_orders_are_predicted_and_not_held_out(spark):
    orders = [dict(week=f"2025-W{w}", entity="AU", dc="Sydney", slot=s, recipe_family="classic",
                   box_plan="plan", number_of_recipes=3, box_size=2, kit_count=10 * s + w)
              for w in range(20, 28) for s in (1, 2)]
    lines = [dict(version="v3", week=f"2025-W{w}", entity="AU", dc="Sydney", slot=s, recipe_size=2,
                  forecast_kitcount=10 * s + w) for w in range(20, 32) for s in (1, 2)]
    scored = kit_model.kit_forecast_model(frame(spark, "forecast_lines", lines),
                                          frame(spark, "slot_orders", orders))
    splits = {(r.week, r.split) for r in scored.where("predicted_kits is not null").collect()}
    assert {w for w, s in splits if s == "holdout"} == {f"2025-W{w}" for w in range(24, 28)}
    assert {w for w, s in splits if s == "unlabelled"} == {f"2025-W{w}" for w in range(28, 32)}


def test_supplier_costs_are_dealt_out_before_they_are_added_up(spark, base):
    lines = load(spark, base, "forecast_lines")
    for read, tasks in ((1, 8), (3, 24)):
        found = cpk.supplier_cost_by_dc_size(lines.limit(100).repartition(read))
        assert found.rdd.getNumPartitions() == 3 * tasks
