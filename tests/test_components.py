"""SKU-supplier components against a brute-force union-find."""

from __future__ import annotations

import os

import duckdb
from conftest import frame, rows_of

from kitmetrics.operators.components import connected_components, supplier_sku_components


def _brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sku, sup in edges:
        a, b = find(("s", sku)), find(("p", sup))
        if a != b:
            parent[a] = b
    groups = {}
    for sku, sup in edges:
        groups.setdefault(find(("s", sku)), (set(), set()))
        groups[find(("s", sku))][0].add(sku)
        groups[find(("s", sku))][1].add(sup)
    out = []
    for skus, sups in groups.values():
        for s in skus:
            out.append((s, min(skus), len(skus), len(sups)))
    return sorted(out)


def test_small_graph_with_null_links(spark):
    links = [("A", "x"), ("B", "x"), ("B", "y"), ("C", "y"), ("D", "z"), ("E", None),
             (None, "z"), ("A", "x")]
    fl = frame(spark, "forecast_lines", [dict(sku_code=s, supplier_code=p) for s, p in links])
    got = rows_of(supplier_sku_components(fl))
    assert got == [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1)]


def test_long_chain_settles(spark):
    links = [(f"S{i:04d}", f"P{i}") for i in range(2000)] + [
        (f"S{i + 1:04d}", f"P{i}") for i in range(1999)]
    fl = frame(spark, "forecast_lines", [dict(sku_code=s, supplier_code=p) for s, p in links])
    got = rows_of(supplier_sku_components(fl))
    assert got == _brute_force(links)


def test_components_of_a_general_graph(spark):
    edges = [(1, 2), (2, 1), (3, 2), (7, 7), (9, 8), (8, 10), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    groups = {}
    for node, component in found.collect():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [7], [8, 9, 10]]


def test_matches_union_find_on_forecast_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    edges = duckdb.sql(
        f"select distinct sku_code, supplier_code from '{folder}/forecast_lines.parquet' "
        "where sku_code is not null and supplier_code is not null").fetchall()
    fl = spark.read.parquet(f"{folder}/forecast_lines.parquet")
    assert rows_of(supplier_sku_components(fl)) == _brute_force(edges)


def test_components_broadcast_nothing(spark):
    links = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "sku_code string, supplier_code string")
    plan = supplier_sku_components(links)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
