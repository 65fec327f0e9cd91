"""Checks on forecast lines before ordering: SKUs without an item, and missing prices.

A line without a price gets the average price of its SKU: in its dc that week, else
anywhere in the entity that week, else over all weeks. Prices are averaged from one
aggregate per SKU, dc and week, so only lines without a price meet a join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import div_or_null, sum0_double
from kitmetrics.plans.lookups import active_inventory_items
from kitmetrics.sources.schemas import MONEY, RATIO

PRICE_KEYS = ["version", "week", "entity", "dc", "sku_code"]
CANDIDATES = ["dc_price", "nation_price", "period_avg_price"]
REPLACEMENT_KEYS = [*PRICE_KEYS, "sku_name", "supplier_code", "supplier_name"]


def forecast_skus_without_item(forecast_lines: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Forecast quantity and cost of SKUs that no active inventory item has.

    ``reason`` is 'inactive' when an item has the code, else 'unknown'.
    """
    active = active_inventory_items(inventory_items).select("item_code", F.lit(True).alias("active"))
    known = inventory_items.select("item_code", F.lit(False).alias("active"))
    codes = active.unionByName(known).groupBy(F.col("item_code").alias("sku_code")).agg(
        F.max("active").alias("active"))
    skus = forecast_lines.groupBy("version", "week", "entity", "sku_code").agg(
        F.count(F.lit(1)).alias("lines"), sum0_double("forecast_sku_quantity").alias("quantity"),
        sum0_double("forecast_total_cost").alias("cost"))
    return skus.join(codes, "sku_code", "left").where("active is null or not active").select(
        "version", "week", "entity", "sku_code",
        F.when(F.col("active").isNull(), F.lit("unknown")).otherwise(F.lit("inactive")).alias("reason"),
        "lines", "quantity", "cost")


def _price_candidates(forecast_lines: DataFrame) -> DataFrame:
    """The candidate prices of each SKU, dc and week that has lines without a price."""
    sums = forecast_lines.groupBy(*PRICE_KEYS).agg(
        F.sum("sku_unit_cost").alias("total"), F.count("sku_unit_cost").alias("priced"),
        F.count_if(F.col("sku_unit_cost").isNull()).alias("missing"))

    def average(*keys: str) -> Column:
        group = Window.partitionBy(*keys)
        return div_or_null(F.sum("total").over(group), F.sum("priced").over(group))

    return sums.select(
        *PRICE_KEYS, "missing",
        F.when(F.col("dc").isNotNull(), div_or_null("total", "priced")).alias("dc_price"),
        average("version", "week", "entity", "sku_code").alias("nation_price"),
        average("version", "entity", "sku_code").alias("period_avg_price"),
    ).where("missing > 0").drop("missing").withColumn("applied_price", F.coalesce(*CANDIDATES))


def lines_without_price(forecast_lines: DataFrame) -> DataFrame:
    """The lines that lack a price, with the candidate prices and the one that applies."""
    lines = forecast_lines.where(F.col("sku_unit_cost").isNull()).alias("l")
    prices = _price_candidates(forecast_lines).alias("p")
    same = reduce(and_, [F.col(f"l.{k}").eqNullSafe(F.col(f"p.{k}")) for k in PRICE_KEYS])
    return lines.join(prices, same, "left").select("l.*", *CANDIDATES, "applied_price")


def price_replacements(missing: DataFrame) -> DataFrame:
    """``lines_without_price`` per SKU and supplier: prices considered, and the cost they give."""
    prices = [*CANDIDATES, "applied_price"]
    return missing.groupBy(*REPLACEMENT_KEYS, *prices).agg(
        F.count(F.lit(1)).alias("line_count"),
        sum0_double("forecast_sku_quantity").alias("forecast_sku_quantity"),
    ).select(*REPLACEMENT_KEYS, "line_count", "forecast_sku_quantity", *prices,
             (F.col("forecast_sku_quantity") * F.col("applied_price")).alias("total_costs"))


def repaired_lines(forecast_lines: DataFrame, missing: DataFrame) -> DataFrame:
    """All forecast lines, with missing prices filled and the cost that follows from them."""
    cost = F.col("forecast_sku_quantity").cast("double") * F.col("applied_price")
    filled = missing.withColumn("sku_unit_cost", F.col("applied_price").cast(RATIO)).withColumn(
        "forecast_total_cost",
        F.when(F.col("applied_price").isNull(), F.col("forecast_total_cost")).otherwise(cost.cast(MONEY)))
    return forecast_lines.where(F.col("sku_unit_cost").isNotNull()).unionByName(
        filled.select(*forecast_lines.columns))


FORECAST_SKUS_WITHOUT_ITEM_SQL = """
select version, week, entity, sku_code,
  case when sku_code in (select item_code from inventory_items where item_code is not null)
       then 'inactive' else 'unknown' end as reason,
  count(*) as lines, coalesce(sum(forecast_sku_quantity), 0)::double as quantity,
  coalesce(sum(forecast_total_cost), 0)::double as cost
from forecast_lines l
where not exists (select 1 from inventory_items i
                  where i.item_code = l.sku_code and i.status_id = 10 and i.line_del = 0)
group by all
"""

PRICE_REPLACEMENTS_SQL = """
with m as (
  select version, week, entity, dc, sku_code, sku_name, supplier_code, supplier_name,
    count(*) as line_count, coalesce(sum(forecast_sku_quantity), 0)::double as forecast_sku_quantity
  from forecast_lines where sku_unit_cost is null group by all),
c as (
  select m.*,
    (select avg(sku_unit_cost) from forecast_lines l where l.version = m.version and l.week = m.week
       and l.entity = m.entity and l.dc = m.dc and l.sku_code = m.sku_code) as dc_price,
    (select avg(sku_unit_cost) from forecast_lines l where l.version = m.version and l.week = m.week
       and l.entity = m.entity and l.sku_code = m.sku_code) as nation_price,
    (select avg(sku_unit_cost) from forecast_lines l where l.version = m.version
       and l.entity = m.entity and l.sku_code = m.sku_code) as period_avg_price
  from m)
select *, coalesce(dc_price, nation_price, period_avg_price) as applied_price,
  forecast_sku_quantity * coalesce(dc_price, nation_price, period_avg_price) as total_costs
from c
"""
