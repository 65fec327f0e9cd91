"""Hourly order totals from a stream: late orders, restarts and equality with plain sums."""

from __future__ import annotations

import datetime

from conftest import frame, rows_of
from pyspark.sql import functions as F

from kitmetrics.sources.tables import load, table_path
from kitmetrics.streaming.hourly import hourly_orders_stream


def orders(spark, *created):
    """Made-up orders of one dollar, created at these hours of June 2025."""
    start = datetime.datetime(2025, 6, 1)
    rows = [{"order_line_items_id": i, "entity": "AU", "week": "2025-W22", "order_item_revenue_excl_sales_tax": 1}
            for i in range(len(created))]
    times = F.array(*(F.lit(start + datetime.timedelta(hours=x)) for x in created))
    table = frame(spark, "order_boxes", rows)
    return table.withColumn("created_at", F.element_at(times, (F.col("order_line_items_id") + 1).cast("int")))


def test_hourly_orders_match_plain_sums(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    found = hourly_orders_stream(spark, table_path(base, "order_boxes"), str(tmp_path / "t"), str(tmp_path / "c"))
    expected = load(spark, base, "order_boxes").groupBy(
        F.date_trunc("hour", "created_at").alias("hour_start"), "entity").agg(
        F.count("*").alias("boxes"), F.sum("order_item_revenue_excl_sales_tax").cast("double").alias("revenue"))
    assert rows_of(found) == rows_of(expected)


def test_orders_for_closed_hours_are_set_aside(spark, tmp_path):
    source, args = str(tmp_path / "orders"), (str(tmp_path / "t"), str(tmp_path / "c"))

    def boxes():
        found = hourly_orders_stream(spark, source, *args)
        return [(x.hour_start.day, x.hour_start.hour, x.boxes) for x in found.orderBy("hour_start").collect()]

    orders(spark, 0.5, 0.9, 2, 24.99).write.parquet(source)
    assert boxes() == [(1, 0, 2), (1, 2, 1), (2, 0, 1)]
    # nothing was created 24 hours after the first hour's end, so it is still open
    orders(spark, 0.7, 25).write.mode("append").parquet(source)
    assert boxes() == [(1, 0, 3), (1, 2, 1), (2, 0, 1), (2, 1, 1)]
    # now it is closed, but the second hour isn't
    orders(spark, 0.1, 1.5).write.mode("append").parquet(source)
    expected = [(1, 0, 3), (1, 1, 1), (1, 2, 1), (2, 0, 1), (2, 1, 1)]
    assert boxes() == expected
    late = spark.read.parquet(f"{args[0]}/late_orders")
    assert [x.created_at.minute for x in late.collect()] == [6]
    assert boxes() == expected
