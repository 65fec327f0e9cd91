"""Every report, run over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the input
tables (``<folder>/<table>.parquet``), loads what the report reads and returns
the report as a lazy DataFrame. The report logic itself lives in
``kitmetrics.plans`` and takes DataFrames, so it can equally run on tables
from a catalog or on a stream's micro-batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from kitmetrics.jobs import finance, history, refresh, review
from kitmetrics.operators import components
from kitmetrics.plans import (
    allocation,
    baskets,
    boxcount,
    budget,
    cpk,
    customers,
    forecast,
    kit_model,
    lookups,
    margin,
    menu,
    production,
    purchasing,
    timing,
)
from kitmetrics.session import output_dir
from kitmetrics.sources import ingest
from kitmetrics.sources.tables import load, table_path
from kitmetrics.streaming import hourly, totals


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load(spark, base, n) for n in names]


# Forecast cost and data quality
def forecast_line_extract(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_line_extract(*_t(spark, base, "forecast_lines"))


def forecast_cost_totals(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_cost_totals(*_t(spark, base, "forecast_lines"))


def forecast_cost_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_cost_by_entity(*_t(spark, base, "forecast_lines"))


def forecast_cost_trend(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_cost_trend(*_t(spark, base, "forecast_lines"))


def split_error_trend(spark: SparkSession, base: str) -> DataFrame:
    return forecast.split_error_trend(*_t(spark, base, "forecast_issues"))


def price_error_lines(spark: SparkSession, base: str) -> DataFrame:
    return forecast.price_error_lines(*_t(spark, base, "forecast_issues"))


def price_error_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return forecast.price_error_by_entity(*_t(spark, base, "forecast_issues"))


def price_error_trend(spark: SparkSession, base: str) -> DataFrame:
    return forecast.price_error_trend(*_t(spark, base, "forecast_issues"))


def price_error_share(spark: SparkSession, base: str) -> DataFrame:
    return forecast.price_error_share(*_t(spark, base, "forecast_lines", "forecast_issues"))


def compact_money_labels(spark: SparkSession, base: str) -> DataFrame:
    return forecast.compact_money_labels(*_t(spark, base, "forecast_lines"))


def sku_cost_share_top(spark: SparkSession, base: str) -> DataFrame:
    return forecast.sku_cost_share_top(*_t(spark, base, "forecast_lines"))


def sku_unit_cost_week_change(spark: SparkSession, base: str) -> DataFrame:
    return forecast.sku_unit_cost_week_change(*_t(spark, base, "forecast_lines"))


def late_rows_by_week(spark: SparkSession, base: str) -> DataFrame:
    return forecast.late_rows_by_week(*_t(spark, base, "forecast_lines", "week_calendar"))


# Production kits
def production_kits(spark: SparkSession, base: str) -> DataFrame:
    return production.production_kits(*_t(spark, base, "slot_orders"))


def production_kit_matrix(spark: SparkSession, base: str) -> DataFrame:
    return production.production_kit_matrix(*_t(spark, base, "slot_orders"))


# Cost per kit
def slot_kit_counts(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_kit_counts(*_t(spark, base, "forecast_lines"))


def cpk_by_slot(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_by_slot(*_t(spark, base, "forecast_lines"))


def cpk_by_tag(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_by_tag(*_t(spark, base, "forecast_lines", "slot_tags"))


def cpk_by_type(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_by_type(*_t(spark, base, "forecast_lines", "slot_tags"))


def cpk_slot_matrix(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_slot_matrix(*_t(spark, base, "forecast_lines"))


def cpk_tag_matrix(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_tag_matrix(*_t(spark, base, "forecast_lines", "slot_tags"))


def cpk_type_matrix(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cpk_type_matrix(*_t(spark, base, "forecast_lines", "slot_tags"))


def slot_size_mix(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_size_mix(*_t(spark, base, "forecast_lines"))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return cpk.filter_options(*_t(spark, base, "forecast_lines"))


def slot_skus(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_skus(*_t(spark, base, "forecast_lines"))


def tag_skus(spark: SparkSession, base: str) -> DataFrame:
    return cpk.tag_skus(*_t(spark, base, "forecast_lines", "slot_tags"))


def slot_sku_variance_group(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_sku_variance_group(*_t(spark, base, "forecast_lines"))


def slot_sku_variance_sku(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_sku_variance_sku(*_t(spark, base, "forecast_lines"))


def tag_sku_variance_sku(spark: SparkSession, base: str) -> DataFrame:
    return cpk.tag_sku_variance_sku(*_t(spark, base, "forecast_lines", "slot_tags"))


def tag_sku_variance_group(spark: SparkSession, base: str) -> DataFrame:
    return cpk.tag_sku_variance_group(*_t(spark, base, "forecast_lines", "slot_tags"))


def tag_sku_variance_totals(spark: SparkSession, base: str) -> DataFrame:
    return cpk.tag_sku_variance_totals(*_t(spark, base, "forecast_lines", "slot_tags"))


def sku_variance_totals(spark: SparkSession, base: str) -> DataFrame:
    return cpk.sku_variance_totals(*_t(spark, base, "forecast_lines"))


def slot_ingredients(spark: SparkSession, base: str) -> DataFrame:
    return cpk.slot_ingredients(*_t(spark, base, "forecast_lines"))


def supplier_weighted_cost(spark: SparkSession, base: str) -> DataFrame:
    return cpk.supplier_weighted_cost(*_t(spark, base, "forecast_lines"))


def forecast_vs_ordered_kits(spark: SparkSession, base: str) -> DataFrame:
    return cpk.forecast_vs_ordered_kits(*_t(spark, base, "forecast_lines", "slot_orders"))


def cost_per_kit_trend(spark: SparkSession, base: str) -> DataFrame:
    return cpk.cost_per_kit_trend(*_t(spark, base, "forecast_lines"))


# Order margin
def order_margin_lines(spark: SparkSession, base: str) -> DataFrame:
    return margin.order_margin_lines(*_t(spark, base, "box_recipes"))


def margin_kpis(spark: SparkSession, base: str) -> DataFrame:
    return margin.margin_kpis(*_t(spark, base, "box_recipes"))


def margin_by_type(spark: SparkSession, base: str) -> DataFrame:
    return margin.margin_by_type(*_t(spark, base, "box_recipes"))


def margin_by_tag(spark: SparkSession, base: str) -> DataFrame:
    return margin.margin_by_tag(*_t(spark, base, "box_recipes"))


def incremental_revenue(spark: SparkSession, base: str) -> DataFrame:
    return margin.incremental_revenue(*_t(spark, base, "box_recipes"))


def incremental_revenue_matrix(spark: SparkSession, base: str) -> DataFrame:
    return margin.incremental_revenue_matrix(*_t(spark, base, "box_recipes"))


def slot_margin_rank(spark: SparkSession, base: str) -> DataFrame:
    return margin.slot_margin_rank(*_t(spark, base, "box_recipes"))


def weekly_margin_trend(spark: SparkSession, base: str) -> DataFrame:
    return margin.weekly_margin_trend(*_t(spark, base, "box_recipes"))


def duplicate_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return margin.duplicate_order_lines(*_t(spark, base, "box_recipes"))


# Orders and customers
def unshipped_boxes(spark: SparkSession, base: str) -> DataFrame:
    return customers.unshipped_boxes(*_t(spark, base, "order_boxes"))


def exact_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.exact_distinct_customers(*_t(spark, base, "order_boxes"))


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.approx_distinct_customers(*_t(spark, base, "order_boxes"))


def approx_box_revenue_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return customers.approx_box_revenue_quantiles(*_t(spark, base, "order_boxes"))


def repeat_customer_boxes(spark: SparkSession, base: str) -> DataFrame:
    return customers.repeat_customer_boxes(*_t(spark, base, "order_boxes"))


# Cost allocation
def kits_shipped(spark: SparkSession, base: str) -> DataFrame:
    return allocation.kits_shipped(*_t(spark, base, "box_recipes", "order_boxes"))


def kit_unit_cost(spark: SparkSession, base: str) -> DataFrame:
    return allocation.kit_unit_cost(*_t(spark, base, "cost_uploads", "box_recipes", "order_boxes"))


def box_direct_cost(spark: SparkSession, base: str) -> DataFrame:
    return allocation.box_direct_cost(*_t(spark, base, "cost_uploads", "box_recipes", "order_boxes"))


def order_line_margin(spark: SparkSession, base: str) -> DataFrame:
    return allocation.order_line_margin(
        *_t(spark, base, "order_boxes", "box_recipes", "cost_uploads"))


def unallocated_postings(spark: SparkSession, base: str) -> DataFrame:
    return allocation.unallocated_postings(
        *_t(spark, base, "cost_uploads", "box_recipes", "order_boxes"))


def allocation_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocation_balance_check(
        *_t(spark, base, "cost_uploads", "box_recipes", "order_boxes"))


# Box and kit counts
def box_count_lines(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_lines(*_t(spark, base, "box_counts"))


def box_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_reconciliation(*_t(spark, base, "box_counts"))


def box_count_trend(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_trend(*_t(spark, base, "box_counts"))


def box_count_trend_chart(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_trend_chart(*_t(spark, base, "box_counts"))


def box_count_source_gaps(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_source_gaps(*_t(spark, base, "box_counts"))


def box_count_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_moving_average(*_t(spark, base, "box_counts"))


def kit_count_lines(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.kit_count_lines(*_t(spark, base, "slot_orders"))


# Menu sales and COGS
def slot_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    return menu.slot_sales_lines(*_t(spark, base, "slot_sales"))


def sales_cogs_by_slot(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_by_slot(*_t(spark, base, "slot_sales"))


def sales_cogs_by_family(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_by_family(*_t(spark, base, "slot_sales"))


def sales_cogs_by_tag(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_by_tag(*_t(spark, base, "slot_sales"))


def sales_cogs_kpis_by_family(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_kpis_by_family(*_t(spark, base, "slot_sales"))


def sales_cogs_kpis_by_tag(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_kpis_by_tag(*_t(spark, base, "slot_sales"))


def sales_cogs_kpis(spark: SparkSession, base: str) -> DataFrame:
    return menu.sales_cogs_kpis(*_t(spark, base, "slot_sales"))


def slot_sales_detail(spark: SparkSession, base: str) -> DataFrame:
    return menu.slot_sales_detail(*_t(spark, base, "slot_sales"))


# Budget composition
def budget_kit_totals(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_kit_totals(*_t(spark, base, "budget_kits"))


def budget_composition(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_composition(
        *_t(spark, base, "budget_recipes", "budget_kits", "week_calendar"))


def budget_cost_matrix(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_cost_matrix(
        *_t(spark, base, "budget_recipes", "budget_kits", "week_calendar"))


def budget_uptake_matrix(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_uptake_matrix(
        *_t(spark, base, "budget_recipes", "budget_kits", "week_calendar"))


def budget_price_matrix(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_price_matrix(
        *_t(spark, base, "budget_recipes", "budget_kits", "week_calendar"))


# Customers, baskets, purchasing, and further views
def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_retention_cohorts(*_t(spark, base, "order_boxes"))


def menu_slot_pairs(spark: SparkSession, base: str) -> DataFrame:
    return baskets.menu_slot_pairs(*_t(spark, base, "box_recipes"))


def forecast_cost_bridge(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_cost_bridge(*_t(spark, base, "forecast_lines"))


def forecast_skus_without_item(spark: SparkSession, base: str) -> DataFrame:
    return purchasing.forecast_skus_without_item(*_t(spark, base, "forecast_lines", "inventory_items"))


def box_count_labels(spark: SparkSession, base: str) -> DataFrame:
    return boxcount.box_count_labels(*_t(spark, base, "box_counts"))


def sku_variance_labels(spark: SparkSession, base: str) -> DataFrame:
    return cpk.sku_variance_labels(*_t(spark, base, "forecast_lines"))


def supplier_weighted_lines(spark: SparkSession, base: str) -> DataFrame:
    return cpk.supplier_weighted_lines(*_t(spark, base, "forecast_lines"))


def supplier_cost_by_dc_size(spark: SparkSession, base: str) -> DataFrame:
    return cpk.supplier_cost_by_dc_size(*_t(spark, base, "forecast_lines"))


def budget_tag_matrices(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_tag_matrices(*_t(spark, base, "budget_recipes", "budget_kits", "week_calendar"))


# Lookups
def week_list(spark: SparkSession, base: str) -> DataFrame:
    return lookups.week_list(*_t(spark, base, "week_calendar"))


def active_inventory_items(spark: SparkSession, base: str) -> DataFrame:
    return lookups.active_inventory_items(*_t(spark, base, "inventory_items"))


# Ingestion, review jobs, refresh and streams: these write tables under the
# session's output folder (see ``kitmetrics.session.output_dir``), one folder
# per input folder so that runs over different inputs never mix.
def _out(spark: SparkSession, base: str, job: str) -> str:
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{job}/{tag}"


def forecast_lines_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "forecast_lines_ingest")
    return ingest.ingest_forecast_lines(spark, table_path(base, "forecast_lines"),
                                        f"{out}/forecast_lines", f"{out}/quarantine")


def order_recipes_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "order_recipes_ingest")
    return ingest.ingest_order_recipes(spark, table_path(base, "box_recipes"),
                                       f"{out}/order_recipes", f"{out}/quarantine")


def cost_uploads_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "cost_uploads_ingest")
    return ingest.ingest_cost_uploads(spark, table_path(base, "cost_uploads"),
                                      f"{out}/cost_uploads", f"{out}/quarantine")


def forecast_cost_review_job(spark: SparkSession, base: str) -> DataFrame:
    return review.forecast_cost_review_job(spark, base, _out(spark, base, "reports"))


def order_margin_review_job(spark: SparkSession, base: str) -> DataFrame:
    return review.order_margin_review_job(spark, base, _out(spark, base, "reports"))


def box_count_review_job(spark: SparkSession, base: str) -> DataFrame:
    return review.box_count_review_job(spark, base, _out(spark, base, "reports"))


def menu_cogs_review_job(spark: SparkSession, base: str) -> DataFrame:
    return review.menu_cogs_review_job(spark, base, _out(spark, base, "reports"))


def budget_composition_job(spark: SparkSession, base: str) -> DataFrame:
    return review.budget_composition_job(spark, base, _out(spark, base, "reports"))


def cost_allocation_job(spark: SparkSession, base: str) -> DataFrame:
    return review.cost_allocation_job(spark, base, _out(spark, base, "reports"))


def missing_price_fill_job(spark: SparkSession, base: str) -> DataFrame:
    return finance.missing_price_fill_job(spark, base, _out(spark, base, "reports"))


def budget_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return finance.budget_matrix_job(spark, base, _out(spark, base, "reports"))


def budget_forecast_actual_job(spark: SparkSession, base: str) -> DataFrame:
    return finance.budget_forecast_actual_job(spark, base, _out(spark, base, "reports"))


def late_week_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh.refresh_reports(spark, base, _out(spark, base, "reports"),
                                   since=refresh.DEFAULT_LAST_REFRESH)


def box_counts_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "box_counts_stream")
    return totals.box_counts_stream(spark, table_path(base, "box_counts"), f"{out}/totals",
                                    f"{out}/checkpoint")


def order_margin_stream_kpis(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "order_margin_stream")
    return totals.order_margin_stream(spark, table_path(base, "box_recipes"), f"{out}/kpis",
                                      f"{out}/checkpoint")


def cost_uploads_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "cost_uploads_stream")
    return totals.cost_uploads_stream(spark, table_path(base, "cost_uploads"), f"{out}/totals",
                                      f"{out}/checkpoint")


def supplier_sku_components(spark: SparkSession, base: str) -> DataFrame:
    return components.supplier_sku_components(*_t(spark, base, "forecast_lines"))


def kit_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    return kit_model.kit_forecast_model(*_t(spark, base, "forecast_lines", "slot_orders"))


# What was known, open or late at a moment
def forecast_known_at_order(spark: SparkSession, base: str) -> DataFrame:
    return timing.forecast_known_at_order(*_t(spark, base, "order_boxes", "forecast_lines"))


def orders_during_price_issues(spark: SparkSession, base: str) -> DataFrame:
    return timing.orders_during_price_issues(*_t(spark, base, "forecast_issues", "order_boxes"))


def late_load_bursts(spark: SparkSession, base: str) -> DataFrame:
    return timing.late_load_bursts(*_t(spark, base, "forecast_lines", "box_recipes", "week_calendar"))


def box_revenue_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return timing.box_revenue_percentiles(*_t(spark, base, "order_boxes"))


def margin_subtotals(spark: SparkSession, base: str) -> DataFrame:
    return margin.margin_subtotals(*_t(spark, base, "box_recipes"))


def slot_headings(spark: SparkSession, base: str) -> DataFrame:
    return menu.slot_headings(*_t(spark, base, "slot_sales"))


def hourly_orders_stream(spark: SparkSession, base: str) -> DataFrame:
    out = _out(spark, base, "hourly_orders_stream")
    return hourly.hourly_orders_stream(spark, table_path(base, "order_boxes"), out, f"{out}/checkpoint")


# What earlier loads said
def forecast_history_job(spark: SparkSession, base: str) -> DataFrame:
    return history.forecast_history_job(spark, base, _out(spark, base, "reports"))


def customers_by_week_range(spark: SparkSession, base: str) -> DataFrame:
    return history.customers_by_week_range(spark, base, _out(spark, base, "reports"))
