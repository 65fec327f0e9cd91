"""Review jobs: build a family of reports over the whole history and write each as a table.

Each job computes its reports (optionally only for a range of weeks), writes
every report to ``<out_dir>/<report>`` partitioned by week (and entity where
the report has one), replacing the whole table or, for a range of weeks, the
partitions it recomputed, and returns
(report, week, row_count) for the written tables. A week range is applied to
the finished report, and Catalyst pushes it down to the scans wherever the
report's groups stay within one week; reports that look across weeks (such as
hiding an entity without errors in any week) stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitmetrics.plans import allocation, boxcount, budget, cpk, forecast, margin, menu, production
from kitmetrics.session import checkpoint_dir, output_dir
from kitmetrics.sinks import (
    clear_partitions,
    partition_columns,
    read_table,
    rows_per_week,
    table_exists,
    write_table,
)
from kitmetrics.sources.tables import load


def _in_range(df: DataFrame, week_from: str | None, week_to: str | None) -> DataFrame:
    if "week" not in df.columns:
        return df
    if week_from is not None:
        df = df.where(F.col("week") >= week_from)
    if week_to is not None:
        df = df.where(F.col("week") <= week_to)
    return df


# Reports of one job are independent Spark jobs; submitting a few at once keeps
# the executors busy while one report waits on a small final stage.
PARALLEL_WRITES = 4


def run_concurrently(tasks: list[Callable[[], None]], workers: int = PARALLEL_WRITES) -> None:
    """Run independent Spark actions from a small thread pool; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def write_reports(spark: SparkSession, built: Mapping[str, DataFrame], out_dir: str,
                  week_from: str | None = None, week_to: str | None = None) -> DataFrame:
    """Write each report as a table and return its rows per week."""
    whole = week_from is None and week_to is None
    run_concurrently([
        (lambda n=name, d=df: write_table(_in_range(d, week_from, week_to), f"{out_dir}/{n}",
                                          whole=whole))
        for name, df in built.items()
    ])
    summaries = [rows_per_week(spark, name, f"{out_dir}/{name}", df.schema)
                 for name, df in built.items()]
    return reduce(DataFrame.unionByName, summaries)


def forecast_review_reports(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The forecast cost and data-quality reports of the cost-per-kit review."""
    fl, st, fi, so = (load(spark, base, n) for n in
                      ("forecast_lines", "slot_tags", "forecast_issues", "slot_orders"))
    return {
        "forecast_cost_by_entity": forecast.forecast_cost_by_entity(fl),
        "forecast_cost_trend": forecast.forecast_cost_trend(fl),
        "split_error_trend": forecast.split_error_trend(fi),
        "price_error_by_entity": forecast.price_error_by_entity(fi),
        "price_error_trend": forecast.price_error_trend(fi),
        "production_kit_matrix": production.production_kit_matrix(so),
        "cpk_slot_matrix": cpk.cpk_slot_matrix(fl),
        "cpk_tag_matrix": cpk.cpk_tag_matrix(fl, st),
        "cpk_type_matrix": cpk.cpk_type_matrix(fl, st),
        "slot_sku_variance_group": cpk.slot_sku_variance_group(fl),
    }


def forecast_cost_review_job(spark: SparkSession, base: str, out_dir: str | None = None,
                             week_from: str | None = None, week_to: str | None = None) -> DataFrame:
    """Build and write every forecast cost and data-quality report (all weeks by default)."""
    return write_reports(spark, forecast_review_reports(spark, base),
                         output_dir(spark, out_dir) + "/forecast_review", week_from, week_to)


def order_margin_reports(spark: SparkSession, base: str,
                         weeks: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Order margin KPIs, margin by type and tag, and incremental revenue (of ``weeks`` only).

    Recipe lines are deduplicated once and checkpointed, and every report
    reads that clean copy.
    """
    checkpoint_dir(spark)
    lines = load(spark, base, "box_recipes")
    if weeks is not None:
        lines = lines.where(F.col("week").isin(*weeks))
    lines = margin.unique_lines(lines).checkpoint(eager=True)
    return {
        "margin_kpis": margin.margin_kpis(lines, unique=True),
        "margin_by_type": margin.margin_by_type(lines, unique=True),
        "margin_by_tag": margin.margin_by_tag(lines, unique=True),
        "incremental_revenue": margin.incremental_revenue(lines, unique=True),
    }


def order_margin_review_job(spark: SparkSession, base: str, out_dir: str | None = None,
                            week_from: str | None = None, week_to: str | None = None) -> DataFrame:
    """Build and write the order margin reports, each recipe line counted once."""
    return write_reports(spark, order_margin_reports(spark, base),
                         output_dir(spark, out_dir) + "/order_margin_review", week_from, week_to)


def box_count_reports(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Box-count reconciliation between counting systems and the weekly trends."""
    bc = load(spark, base, "box_counts")
    return {
        "box_count_reconciliation": boxcount.box_count_reconciliation(bc),
        "box_count_trend": boxcount.box_count_trend(bc),
        "box_count_trend_chart": boxcount.box_count_trend_chart(bc),
    }


def box_count_review_job(spark: SparkSession, base: str, out_dir: str | None = None,
                         week_from: str | None = None, week_to: str | None = None) -> DataFrame:
    """Build and write the box-count reconciliation and trends."""
    return write_reports(spark, box_count_reports(spark, base),
                         output_dir(spark, out_dir) + "/box_count_review", week_from, week_to)


def menu_cogs_reports(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Menu sales and COGS by slot, family and tag, KPIs, slot detail and supplier costs."""
    ss, fl = load(spark, base, "slot_sales"), load(spark, base, "forecast_lines")
    return {
        "sales_cogs_by_slot": menu.sales_cogs_by_slot(ss),
        "sales_cogs_by_family": menu.sales_cogs_by_family(ss),
        "sales_cogs_by_tag": menu.sales_cogs_by_tag(ss),
        "sales_cogs_kpis": menu.sales_cogs_kpis(ss),
        "slot_sales_detail": menu.slot_sales_detail(ss),
        "supplier_weighted_cost": cpk.supplier_weighted_cost(fl),
    }


def menu_cogs_review_job(spark: SparkSession, base: str, out_dir: str | None = None,
                         week_from: str | None = None, week_to: str | None = None) -> DataFrame:
    """Build and write the menu sales and COGS reports for all versions, weeks and entities."""
    return write_reports(spark, menu_cogs_reports(spark, base),
                         output_dir(spark, out_dir) + "/menu_cogs_review", week_from, week_to)


def budget_composition_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Budget kit totals and SKU composition, plus the cost, uptake and price matrices."""
    br, bk, cal = (load(spark, base, n) for n in ("budget_recipes", "budget_kits", "week_calendar"))
    built = {
        "budget_kit_totals": budget.budget_kit_totals(bk),
        "budget_composition": budget.budget_composition(br, bk, cal),
        "budget_cost_matrix": budget.budget_cost_matrix(br, bk, cal),
        "budget_uptake_matrix": budget.budget_uptake_matrix(br, bk, cal),
        "budget_price_matrix": budget.budget_price_matrix(br, bk, cal),
    }
    return write_reports(spark, built, output_dir(spark, out_dir) + "/budget")


def cost_allocation_job(spark: SparkSession, base: str, out_dir: str | None = None,
                        weeks: Sequence[str] | None = None) -> DataFrame:
    """Allocate direct ingredient postings to shipped kits and boxes; margin per order line.

    Each stage is written as a table and the next stage reads the written
    table, so the large join of lines to boxes runs once and lineage stays short.
    Stages of a week depend on that week's rows only: with ``weeks``, just these are
    read and replaced.
    """
    out = output_dir(spark, out_dir) + "/cost_allocation"

    def chosen(df: DataFrame) -> DataFrame:
        return df if weeks is None else df.where(F.col("week").isin(*weeks))

    def stored(df: DataFrame, name: str) -> DataFrame:
        if weeks is not None and table_exists(spark, f"{out}/{name}"):
            # a partition that has no rows left would otherwise keep its old ones
            old = chosen(read_table(spark, f"{out}/{name}", df.schema))
            clear_partitions(spark, f"{out}/{name}", old.select(*partition_columns(df)).distinct(), df.schema)
        write_table(df, f"{out}/{name}", whole=weeks is None)
        return chosen(read_table(spark, f"{out}/{name}", df.schema))

    br, ob, cu = (chosen(load(spark, base, n)) for n in ("box_recipes", "order_boxes", "cost_uploads"))
    lines = stored(allocation.shipped_kit_lines(br, ob), "shipped_kit_lines")
    kits = stored(allocation.kits_shipped_from_lines(lines), "kits_shipped")
    unit = stored(allocation.kit_unit_cost_from(allocation.eligible_postings(cu), kits), "kit_unit_cost")
    costs = allocation.box_direct_cost_from(lines, unit, F.min("week").alias("week"))
    boxes = stored(costs, "box_direct_cost").drop("week")
    return stored(allocation.order_line_margin_from(ob, boxes), "order_line_margin")
