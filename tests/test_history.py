"""Forecast periods and customer summaries: plain recomputation, loads in any order, new weeks."""

from __future__ import annotations

import datetime

import duckdb
import pytest
from conftest import frame, rows_of
from pyspark.sql import functions as F

from kitmetrics.jobs import history
from kitmetrics.sinks import read_table
from kitmetrics.sources.tables import load


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_periods_match_sql(spark, data_dir, tmp_path, scale):
    found = history.forecast_history_job(spark, f"{data_dir}/{scale}", str(tmp_path))
    con = duckdb.connect()
    con.sql("set timezone = 'UTC'")
    con.sql(f"create view forecast_lines as select * from '{data_dir}/{scale}/forecast_lines.parquet'")
    expected = con.sql(history.FORECAST_HISTORY_SQL)
    assert found.columns == expected.columns

    def plain(rows):
        return sorted((tuple(x.replace(tzinfo=None) if isinstance(x, datetime.datetime) else x for x in r)
                       for r in rows), key=str)

    times = [F.date_format(x, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(x) for x in ("valid_from", "valid_to")]
    theirs = con.sql(f"select * replace (strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') as valid_from, "
                     f"strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') as valid_to) from ({history.FORECAST_HISTORY_SQL})")
    assert plain(found.select(*found.columns[:-2], *times).collect()) == plain(theirs.fetchall())


def test_loads_may_come_in_any_order(spark, tmp_path):
    def at(day, quantity, slot=1, week="2025-W20"):
        row = frame(spark, "forecast_lines", [{"week": week, "slot": slot, "forecast_sku_quantity": quantity}])
        return row.withColumn("loaded_at", F.lit(datetime.datetime(2025, 5, day)))

    loads = [at(1, 5), at(2, 7), at(3, 5), at(4, 5), at(2, None, slot=None), at(3, None, slot=None), at(1, 1, week=None)]
    expected = [("2025-W20", 1, 5.0, 1, 2), ("2025-W20", 1, 7.0, 2, 3), ("2025-W20", 1, 5.0, 3, None),
                ("2025-W20", None, None, 2, None), (None, 1, 1.0, 1, None)]
    for name, order in (("a", [0, 3, 2, 4, 6, 1, 5]), ("b", [5, 1, 6, 0, 1, 2, 3, 4])):
        for i in order:
            found = history.add_forecast_loads(spark, loads[i], str(tmp_path / name))
        assert rows_of(found.select("week", "slot", "quantity", F.day("valid_from"), F.day("valid_to"))) == sorted(
            expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_customers_of_week_ranges(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    found = history.customers_by_week_range(spark, base, str(tmp_path)).collect()
    orders = load(spark, base, "order_boxes").select("entity", "week", "composite_order_id").toPandas()
    for entity, rows in orders.groupby("entity"):
        weeks = sorted(rows["week"].unique())
        mine = {(x.first_week, x.last_week): x for x in found if x.entity == entity}
        assert mine.keys() == {(a, b) for a in weeks for b in weeks if a <= b}
        for (first, last), x in mine.items():
            inside = rows[(rows["week"] >= first) & (rows["week"] <= last)]
            assert x.boxes == len(inside)
            assert x.customers_approx == pytest.approx(inside["composite_order_id"].nunique(), rel=0.05)


def test_only_weeks_with_new_orders_are_summarised_again(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = [{"week": w, "entity": e, "composite_order_id": c} for w, e, c in
            [("W1", "AU", "a"), ("W2", "AU", "a"), ("W2", None, "b"), ("W3", "AU", None), (None, "AU", "a")]]
    orders = frame(spark, "order_boxes", rows)
    history.write_customer_summaries(orders, path)
    new = frame(spark, "order_boxes", [{"week": "W2", "entity": "AU", "composite_order_id": "c"}])
    history.write_customer_summaries(orders.where("week != 'W1'").unionByName(new), path, new)
    found = history.customers_by_range(read_table(spark, path, history.SUMMARIES))
    assert rows_of(found) == [
        ("AU", "W1", "W1", 1, 1.0), ("AU", "W1", "W2", 3, 2.0), ("AU", "W1", "W3", 4, 2.0), ("AU", "W2", "W2", 2, 2.0),
        ("AU", "W2", "W3", 3, 2.0), ("AU", "W3", "W3", 1, 0.0), (None, "W2", "W2", 1, 1.0)]


def test_states_and_periods_shuffle_once(spark, data_dir):
    lines = load(spark, f"{data_dir}/sf0.001", "forecast_lines")
    for found in (history.load_states(lines), history.periods(spark.createDataFrame([], history.LOADS))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
