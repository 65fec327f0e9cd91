"""Declared schemas of the input tables.

Every column is nullable; the loaders read with these schemas so that report
output types are fixed before any data is scanned.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATIO = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

FORECAST_LINES = _schema(
    ("week", S), ("entity", S), ("version", S), ("dc", S), ("slot", I),
    ("recipe_id", S), ("recipe_title", S), ("recipe_size", I), ("primary_tag", S),
    ("product_type", S), ("sku_code", S), ("sku_name", S), ("sku_category", S),
    ("sku_picks_per_recipe", MONEY), ("sku_unit_cost", RATIO), ("supplier_code", S),
    ("supplier_name", S), ("supplier_split", RATIO), ("recipe_forecast_quantity", L),
    ("forecast_sku_quantity", MONEY), ("forecast_total_cost", MONEY),
    ("forecast_kitcount", L), ("cpk", RATIO), ("cpk_primary_tag", RATIO),
    ("cpk_product_type", RATIO), ("loaded_at", T),
)

SLOT_TAGS = _schema(
    ("entity", S), ("week", S), ("slot", I), ("primary_tag", S), ("product_type", S),
)

FORECAST_ISSUES = _schema(
    ("issue_type", S), ("version", S), ("week", S), ("entity", S), ("dc", S),
    ("sku_code", S), ("sku_name", S), ("supplier_code", S), ("supplier_name", S),
    ("count_error", L), ("dc_price", MONEY), ("nation_price", MONEY),
    ("period_avg_price", MONEY), ("applied_price", MONEY), ("line_count", L),
    ("forecast_sku_quantity", MONEY), ("total_costs", MONEY), ("detected_at", T),
)

SLOT_ORDERS = _schema(
    ("week", S), ("entity", S), ("dc", S), ("slot", I), ("recipe_family", S),
    ("box_plan", S), ("number_of_recipes", I), ("box_size", I), ("kit_count", L),
)

BOX_COUNTS = _schema(
    ("source", S), ("week", S), ("entity", S), ("dc", S), ("recipe_family", S),
    ("box_plan", S), ("number_of_recipes", I), ("box_size", I), ("kit_count", L),
    ("box_count", L), ("loaded_at", T),
)

ORDER_BOXES = _schema(
    ("order_line_items_id", L), ("composite_order_id", S), ("week", S), ("entity", S),
    ("product_sku", S), ("box_size", I), ("number_of_recipes", I),
    ("order_item_revenue_excl_sales_tax", MONEY), ("shipping_revenue_excl_sales_tax", MONEY),
    ("order_item_net_revenue", MONEY), ("ship_entity", S), ("courier", S),
    ("created_at", T),
)

BOX_RECIPES = _schema(
    ("recipe_line_id", L), ("order_line_items_id", L), ("composite_order_id", S),
    ("week", S), ("entity", S), ("slot", I), ("order_item_type", S), ("primary_tag", S),
    ("product_type", S), ("box_size", I), ("number_of_recipes", I), ("serves", L),
    ("kit_count", L), ("box_count", L), ("total_gross_revenue_excl_sales_tax", MONEY),
    ("shipping_revenue_excl_tax", MONEY), ("core_gross_revenue_excl_sales_tax", MONEY),
    ("non_core_gross_revenue_excl_sales_tax", MONEY), ("total_direct_costs", MONEY),
    ("total_net_revenue_excl_sales_tax", MONEY), ("net_p1c_margin", D), ("loaded_at", T),
)

COST_UPLOADS = _schema(
    ("posting_id", L), ("week", S), ("entity", S), ("slot", I), ("dc", S),
    ("persons", I), ("cost_type", S), ("cost_center", S), ("cost_value", MONEY),
    ("uploaded_at", T),
)

SLOT_SALES = _schema(
    ("week", S), ("version", S), ("entity", S), ("slot", I), ("title", S),
    ("box_type", S), ("product_type", S), ("recipe_family", S), ("primary_tag", S),
    ("recipe_size", I), ("dc", S), ("sales_count_kit", L), ("cost_per_kit", MONEY),
    ("cogs_per_kit", MONEY), ("cost", MONEY), ("cogs", MONEY), ("box_count", L),
    ("core_sales", MONEY), ("non_core_sales", MONEY), ("residual_cost", MONEY),
    ("residual_cogs", MONEY), ("adj_cost_per_kit", MONEY), ("adj_cogs_per_kit", MONEY),
    ("adj_cost_per_box", MONEY), ("adj_cogs_per_box", MONEY),
)

BUDGET_RECIPES = _schema(
    ("version", S), ("week", S), ("entity", S), ("dc", S), ("primary_tag", S),
    ("box_size", I), ("sku_code", S), ("sku_name", S), ("sku_uptake", RATIO),
    ("static_price", MONEY), ("cpk", RATIO),
)

BUDGET_KITS = _schema(
    ("version", S), ("week", S), ("entity", S), ("city", S), ("recipe_type", S),
    ("recipe_size", I), ("kits", L), ("box_count", L),
)

WEEK_CALENDAR = _schema(
    ("day", DateType()), ("week", S), ("year", I), ("month", I),
)

INVENTORY_ITEMS = _schema(
    ("item_id", L), ("item_code", S), ("status_id", I), ("line_del", I),
)

SCHEMAS: dict[str, StructType] = {
    "forecast_lines": FORECAST_LINES,
    "slot_tags": SLOT_TAGS,
    "forecast_issues": FORECAST_ISSUES,
    "slot_orders": SLOT_ORDERS,
    "box_counts": BOX_COUNTS,
    "order_boxes": ORDER_BOXES,
    "box_recipes": BOX_RECIPES,
    "cost_uploads": COST_UPLOADS,
    "slot_sales": SLOT_SALES,
    "budget_recipes": BUDGET_RECIPES,
    "budget_kits": BUDGET_KITS,
    "week_calendar": WEEK_CALENDAR,
    "inventory_items": INVENTORY_ITEMS,
}
