"""Small hand-built cases with known answers, including NULLs, zeros and repeated rows."""

from __future__ import annotations

import pytest
from conftest import frame, rows_of
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import compact_money, money_label, signed_percent_label
from kitmetrics.plans import (
    boxcount,
    cpk,
    forecast,
    lookups,
    margin,
    menu,
)


def _line(i, type_, gross, net, cost, serves, kits, boxes, **kw):
    row = dict(recipe_line_id=i, order_line_items_id=100 + i, composite_order_id="AU-1",
               week="2025-W20", entity="AU", slot=1, order_item_type="box", product_type=type_,
               primary_tag="T", box_size=2, number_of_recipes=3, serves=serves, kit_count=kits,
               box_count=boxes, total_gross_revenue_excl_sales_tax=gross,
               total_net_revenue_excl_sales_tax=net, total_direct_costs=cost,
               loaded_at=None)
    row.update(kw)
    return row


def test_margin_kpis_and_by_type(spark):
    lines = [
        _line(1, "Core", 200, 160, 80, 20, 10, 3),
        _line(2, "Addon", 40, 40, 10, 4, 2, 0),
        _line(3, None, 60, 50, 30, 6, 3, 1),
        _line(1, "Core", 200, 160, 80, 20, 10, 3),  # a repeated load of line 1
    ]
    br = frame(spark, "box_recipes", lines)
    kpi = margin.margin_kpis(br).first()
    assert (kpi.boxes, kpi.kits, kpi.aov, kpi.asp) == (4, 15, 75.0, 20.0)
    assert kpi.gross_margin_pct == pytest.approx(60.0)
    assert kpi.net_margin_pct == pytest.approx(52.0)
    by_type = {r.product_type: r for r in margin.margin_by_type(br).collect()}
    assert set(by_type) == {"Core", "Addon"}
    core, addon = by_type["Core"], by_type["Addon"]
    assert (core.aov, core.asp, core.revenue_per_serve, core.cpk, core.cps) == (50, 20, 10, 8, 4)
    assert core.gross_margin_pct == pytest.approx(60) and core.net_margin_pct == pytest.approx(50)
    assert (addon.aov, addon.asp, addon.revenue_per_serve, addon.cpk, addon.cps) == (10, 20, 0, 5, 0)
    assert addon.gross_margin_pct == pytest.approx(75) and addon.net_margin_pct == pytest.approx(75)


def _sale(slot, core, non_core, cogs, residual, **kw):
    row = dict(version="v3", week="2025-W20", entity="AU", slot=slot, title="A",
               recipe_family="classic", primary_tag="T", recipe_size=2, dc="Sydney",
               core_sales=core, non_core_sales=non_core, cogs=cogs, residual_cogs=residual,
               sales_count_kit=1, box_count=1)
    row.update(kw)
    return row


def test_sales_cogs_sums_parts_separately_and_zero_ratios(spark):
    ss = frame(spark, "slot_sales", [
        _sale(1, 100, None, 30, None), _sale(1, 50, 10, 10, None),
        _sale(2, 0, 0, 0, 0), _sale(3, 0, None, 5, None),
        _sale(4, 1, 1, 1, 1, title=None),  # a NULL title leaves the slot view
    ])
    got = {r.slot: r for r in menu.sales_cogs_by_slot(ss).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].total_sales, got[1].total_cogs, got[1].cogs_per_sales) == (160, 40, 0.25)
    assert got[2].cogs_per_sales == 0.0 and got[3].cogs_per_sales is None


def test_entity_domain_truncation_and_half_even(spark):
    fl = frame(spark, "forecast_lines", [
        dict(version="v3", week="2025-W20", entity=e, forecast_total_cost=c)
        for e, c in (("AU", 3.5), ("NZ", 2.5), ("XX", 9))
    ])
    got = rows_of(forecast.forecast_cost_by_entity(fl), "entity", "sort_no", "total_cost")
    assert got == [("AO", 2, 0), ("AU", 1, 3), ("NZ", 3, 2)]
    fi = frame(spark, "forecast_issues", [
        dict(issue_type="price", version="v3", week="2025-W20", entity=e, total_costs=c)
        for e, c in (("AU", 3.5), ("NZ", 2.5), ("XX", 9))
    ])
    assert rows_of(forecast.price_error_trend(fi), "entity", "total_costs") == [("AU", 4), ("NZ", 2)]


def _fl(**kw):
    row = dict(version="v2", week="2025-W20", entity="AU", dc="Sydney", slot=1, recipe_size=2,
               recipe_title="A", primary_tag="T", product_type="Core", sku_code="PTN-1",
               sku_name="Item", forecast_kitcount=100, loaded_at=None)
    row.update(kw)
    return row


def test_slot_kit_counts_average_per_dc_then_sum(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(dc="Sydney", forecast_kitcount=100), _fl(dc="Sydney", forecast_kitcount=100),
        _fl(dc="Sydney", forecast_kitcount=100), _fl(dc="Perth", forecast_kitcount=30),
        _fl(dc="Perth", forecast_kitcount=50),
    ])
    assert cpk.slot_kit_counts(fl).first().kitcount == 140


def test_slot_matrix_merges_titles_and_keeps_equal_rows_once(spark):
    differ = frame(spark, "forecast_lines", [
        _fl(recipe_title="B", cpk=2, forecast_kitcount=140),
        _fl(recipe_title="A", cpk=3, forecast_kitcount=140),
    ])
    row = cpk.cpk_slot_matrix(differ).first()
    assert (row.recipe_title, row.cpk_2p_v2, row.kits_2p_v2) == ("A | B", 5.0, 280.0)
    same = frame(spark, "forecast_lines", [
        _fl(recipe_title="B", cpk=2, forecast_kitcount=140),
        _fl(recipe_title="A", cpk=2, forecast_kitcount=140),
    ])
    row = cpk.cpk_slot_matrix(same).first()
    assert (row.recipe_title, row.cpk_2p_v2, row.kits_2p_v2, row.mix_2p_v2) == ("A | B", 2.0, 140.0, 1.0)
    assert row.cpk_2p_variance == -1.0  # no v3 rows: v3 is 0


def test_slot_matrix_drops_null_tags_before_mix(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(slot=1, forecast_kitcount=60, cpk=1),
        _fl(slot=2, primary_tag=None, forecast_kitcount=40, cpk=1),
    ])
    rows = cpk.cpk_slot_matrix(fl).collect()
    assert [(r.slot, r.mix_2p_v2) for r in rows] == [(1, 1.0)]


def test_tag_matrix_counts_a_tags_kits_on_each_type(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(slot=1, primary_tag="T", product_type="Core", forecast_kitcount=100, cpk_primary_tag=1),
        _fl(slot=2, primary_tag="T", product_type="Surcharge", forecast_kitcount=50,
            cpk_primary_tag=1),
        _fl(slot=3, primary_tag="U", product_type="Core", forecast_kitcount=100, cpk_primary_tag=1),
        _fl(slot=3, primary_tag="U", product_type="Core", forecast_kitcount=100, cpk_primary_tag=1,
            version="V2"),  # upper-case version joins v2
    ])
    st = frame(spark, "slot_tags", [
        dict(entity="AU", week="2025-W20", slot=1, primary_tag="T", product_type="Core"),
        dict(entity="AU", week="2025-W20", slot=1, primary_tag="T", product_type="Core"),
        dict(entity="AU", week="2025-W20", slot=2, primary_tag="T", product_type="Surcharge"),
        dict(entity="AU", week="2025-W20", slot=3, primary_tag="U", product_type="Core"),
        dict(entity="AU", week="2025-W20", slot=4, primary_tag="not mapped", product_type="Core"),
    ])
    got = rows_of(cpk.cpk_tag_matrix(fl, st), "primary_tag", "product_type", "kits_2p_v2",
                  "mix_2p_v2")
    assert got == [("T", "Core", 150.0, 150 / 500), ("T", "Surcharge", 150.0, 150 / 500),
                   ("U", "Core", 200.0, 200 / 500)]


def test_tag_skus_count_a_line_once_per_map_row(spark):
    fl = frame(spark, "forecast_lines", [_fl(forecast_sku_quantity=10, forecast_total_cost=20)])
    st = frame(spark, "slot_tags", [
        dict(entity="AU", week="2025-W20", slot=1, primary_tag="T", product_type="Core"),
        dict(entity="AU", week="2025-W20", slot=1, primary_tag="T", product_type="Surcharge"),
    ])
    row = cpk.tag_skus(fl, st).first()
    assert (row.quantity, row.cost, row.sku_unit_cost) == (20.0, 40.0, 4.0)


def test_unit_cost_is_summed_differently_per_level(spark):
    rows = [_fl(recipe_size=s, forecast_sku_quantity=q, forecast_total_cost=c)
            for s, q, c in ((2, 10, 20), (2, 30, 120), (4, 10, 50))]
    fl = frame(spark, "forecast_lines", rows)
    st = frame(spark, "slot_tags", [
        dict(entity="AU", week="2025-W20", slot=1, primary_tag="T", product_type="Core")])
    per_size = dict(rows_of(cpk.slot_skus(fl), "size_label", "sku_unit_cost"))
    assert per_size == {"2P": 6.0, "4P": 5.0}
    assert cpk.slot_sku_variance_sku(fl).first().unit_cost_v2 == pytest.approx(8.5)
    assert cpk.tag_sku_variance_sku(fl, st).first().unit_cost_v2 == pytest.approx(11.0)
    assert cpk.slot_sku_variance_group(fl).first().unit_cost_v2 == pytest.approx(3.8)


def test_missing_base_version_gives_null_variance_and_zero_change(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(version="v3", forecast_sku_quantity=10, forecast_total_cost=20)])
    group = cpk.slot_sku_variance_group(fl).first()
    assert (group.quantity_v2, group.cost_v2, group.unit_cost_v3) == (0.0, 0.0, 2.0)
    assert group.quantity_variance is None and group.cost_variance is None
    totals = cpk.sku_variance_totals(fl).first()
    assert (totals.quantity_change_pct, totals.cost_change_pct) == (0.0, 0.0)


def test_incremental_revenue_range_and_positive_revenue(spark):
    lines = [
        _line(i, "Surcharge", 1, 1, 1, 1, 1, 1, box_size=2, week=w,
              non_core_gross_revenue_excl_sales_tax=v)
        for i, (w, v) in enumerate((("2025-W20", 6), ("2025-W20", 10), ("2025-W20", 0),
                                    ("2025-W29", 8), ("2025-W20", None)))
    ]
    br = frame(spark, "box_recipes", lines)
    assert rows_of(margin.incremental_revenue(br), "week", "incremental_rev") == [("2025-W20", 4.0)]
    wide = margin.incremental_revenue(br, week_to="2025-W29")
    assert rows_of(wide, "week", "incremental_rev") == [("2025-W20", 4.0), ("2025-W29", 4.0)]


def test_reconciliation_keeps_unknown_entities_last(spark):
    bc = frame(spark, "box_counts", [
        dict(source=s, week="2025-W20", entity=e, box_count=n, kit_count=1)
        for s, e, n in (("EDW", "XX", 1), ("EDW", "NZ", 5), ("EDW", "AU", 10), ("FACT", "AU", 12))
    ])
    got = [(r.entity, r.fact_minus_edw, r.anz_minus_edw)
           for r in boxcount.box_count_reconciliation(bc).collect()]
    assert got == [("AU", 2, -10), ("NZ", -5, -5), ("XX", -1, -1)]
    chart = boxcount.box_count_trend_chart(bc).first()
    assert (chart.au_edw, chart.au_fact, chart.au_anz, chart.nz_fact) == (10, 12, None, None)


def test_slot_detail_blanks_repeated_labels_and_adds_a_total(spark):
    ss = frame(spark, "slot_sales", [
        _sale(1, s, 0, c, 0, dc=dc, recipe_size=size)
        for dc, size, s, c in (("Perth", 2, 100, 25), ("Sydney", 2, 100, 50),
                               ("Sydney", 4, 200, 50))
    ])
    got = [(r.row_no, r.is_total, r.dc_label, r.size_label, r.sales, r.cogs, r.cogs_per_sales)
           for r in menu.slot_sales_detail(ss).orderBy("row_no").collect()]
    assert got == [(1, False, "Perth", "2", 100.0, 25.0, 0.25),
                   (2, False, "Sydney", "", 100.0, 50.0, 0.5),
                   (3, False, "", "4", 200.0, 50.0, 0.25),
                   (4, True, "—", "—", 400.0, 125.0, 1.0)]


def test_supplier_split_weighting(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(sku_category="PTN", forecast_sku_quantity=100, forecast_total_cost=c, supplier_split=w)
        for c, w in ((200, 0.75), (400, 0.25))
    ])
    row = cpk.supplier_weighted_cost(fl).first()
    assert (row.weighted_quantity, row.weighted_cost, row.unit_cost) == (100.0, 250.0, 2.5)


def test_compact_money(spark):
    values = [1250000.0, 1500.0, 999999.0, 999.0, -2500.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.label for r in df.select(compact_money("v").alias("label")).collect()]
    assert got == ["$1.25M", "$1.50K", "$1000.00K", "$999", "$-2,500", None]


def test_split_errors_hide_entities_without_errors(spark):
    fi = frame(spark, "forecast_issues", [
        dict(issue_type="split", version="v3", week=w, entity=e, count_error=n)
        for w, e, n in (("2025-W20", "AU", 2), ("2025-W21", "AU", 0), ("2025-W20", "AO", 0),
                        ("2025-W21", "NZ", None))
    ])
    got = rows_of(forecast.split_error_trend(fi), "week", "au", "ao", "nz")
    assert got == [("2025-W20", 2, None, None), ("2025-W21", None, None, None)]


def test_share_columns_stay_within_one_group(spark):
    fl = frame(spark, "forecast_lines", [
        _fl(slot=1, recipe_size=2, forecast_kitcount=30),
        _fl(slot=1, recipe_size=4, forecast_kitcount=10),
        _fl(slot=2, recipe_size=2, forecast_kitcount=None),
    ])
    mix = cpk.slot_size_mix(fl)
    assert rows_of(mix, "slot", "size_label", "mix") == [(1, "2P", 0.75), (1, "4P", 0.25),
                                                        (2, "2P", None)]
    assert mix.where(F.col("slot") == 1).agg(F.sum("mix")).first()[0] == 1.0


def test_menu_totals_of_each_view(spark):
    def row(family, tag, title, boxes, sales, cogs):
        return dict(version="v2", week="2025-W20", entity="AU", recipe_family=family, primary_tag=tag,
                    title=title, box_count=boxes, core_sales=sales, cogs=cogs)

    sales = frame(spark, "slot_sales", [
        row("a", "t", "x", 2, 10, 5), row("a", None, "x", 1, 10, 1), row(None, "t", None, 0, 5, 5)])
    values = [tuple(view(sales).first())[3:] for view in (
        menu.sales_cogs_kpis, menu.sales_cogs_kpis_by_family, menu.sales_cogs_kpis_by_tag)]
    assert values == [(2, 10.0, 5.0, 0.5, 5.0), (3, 20.0, 6.0, 0.3, 20 / 3), (2, 15.0, 10.0, 10 / 15, 7.5)]


def test_tag_totals_of_the_version_comparison(spark):
    def line(version, slot, quantity, cost):
        return dict(version=version, week="2025-W20", entity="AU", slot=slot, sku_code="ABC-1",
                    sku_name="x", recipe_size=2, forecast_sku_quantity=quantity,
                    forecast_total_cost=cost)

    lines = frame(spark, "forecast_lines", [line("v2", 1, 10, 20), line("v2", 2, 10, 20),
                                            line("v3", 1, 10, 30), line("v3", 3, 99, 99)])
    tags = frame(spark, "slot_tags", [dict(entity="AU", week="2025-W20", slot=s, primary_tag=t)
                                      for s, t in ((1, "t"), (2, "t"), (3, "u"))])
    found = {r["primary_tag"]: r for r in cpk.tag_sku_variance_totals(lines, tags).collect()}
    assert tuple(found["t"])[3:] == (20.0, 10.0, -50.0, 2.0, 3.0, 50.0, 40.0, 30.0, -25.0)
    assert found["u"]["cost_change_pct"] == 0.0


def test_active_items_are_neither_deleted_nor_without_status(spark):
    items = frame(spark, "inventory_items", [
        dict(item_id=i, item_code=c, status_id=s, line_del=d)
        for i, c, s, d in ((1, "a", 10, 0), (2, "b", 20, 0), (3, "c", 10, 1), (4, None, 10, 0), (5, "e", None, 0))])
    assert rows_of(lookups.active_inventory_items(items)) == [(1, "a"), (4, None)]


def test_labels(spark):
    values = spark.createDataFrame([(1234.5, 0.0), (-2500.0, -0.04), (0.0, 1234.46), (None, None)],
                                   "a double, b double")
    got = values.select(money_label("a"), money_label("a", 2), signed_percent_label("b")).collect()
    assert [tuple(r) for r in got] == [
        ("$1,234", "$1,234.50", "+0.0%"), ("$-2,500", "$-2,500.00", "-0.0%"),
        ("$0", "$0.00", "+1234.5%"), (None, None, None)]


def test_box_count_labels_show_signed_differences(spark):
    rows = [dict(source=s, week="W1", entity=e, box_count=n) for s, e, n in
            [("EDW", "AU", 12345), ("FACT", "AU", 12401), ("ANZ", "NZ", 7)]]
    assert rows_of(boxcount.box_count_labels(frame(spark, "box_counts", rows))) == [
        ("W1", "AU", "12,345", "12,401 (+56)", "0 (-12,345)"), ("W1", "NZ", "0", "0 (+0)", "7 (+7)")]


def _budget(spark):
    recipe = dict(version="B", week="W1", entity="AU", dc="Sydney", box_size=2, sku_code="PRO-1", sku_name="x")
    recipes = [recipe | dict(primary_tag="T", sku_uptake=2, static_price=3, cpk=1),
               recipe | dict(primary_tag=None, sku_uptake=1, static_price=5, cpk=4)]
    kits = [dict(version="B", week="W1", entity="AU", city="Sydney", recipe_type="T", recipe_size=2, kits=10)]
    days = [dict(week="W1", year=2025, month=m) for m in (3, 3, 4)]
    return [frame(spark, n, r) for n, r in
            (("budget_recipes", recipes), ("budget_kits", kits), ("week_calendar", days))]
