"""Menu sales and COGS reports over ``slot_sales``.

Sales are core plus non-core sales and COGS are COGS plus residual COGS. In
the grouped views each part is summed on its own (NULLs skipped, 0 when
empty) before adding, and a zero-over-zero ratio is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import div0, sum0

SLOT_SALES_COLUMNS = [
    "week", "version", "entity", "slot", "title", "box_type", "product_type", "recipe_family",
    "primary_tag", "recipe_size", "dc", "sales_count_kit", "cost_per_kit", "cogs_per_kit",
    "cost", "cogs", "box_count", "core_sales", "non_core_sales", "residual_cost",
    "residual_cogs", "adj_cost_per_kit", "adj_cogs_per_kit", "adj_cost_per_box",
    "adj_cogs_per_box",
]
SCOPE = ["version", "week", "entity"]
TOTAL_LABEL = "—"


def slot_sales_lines(slot_sales: DataFrame) -> DataFrame:
    """All menu sales and COGS rows, as stored."""
    return slot_sales.select(*SLOT_SALES_COLUMNS)


def _sales_cogs(slot_sales: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Kits, boxes, sales, COGS and their ratio per scope and ``dims``; NULL dims left out."""
    rows = slot_sales
    for d in dims:
        rows = rows.where(F.col(d).isNotNull())
    agg = rows.groupBy(*SCOPE, *dims).agg(
        sum0("sales_count_kit").cast("long").alias("kits"),
        sum0("box_count").cast("long").alias("boxes"),
        (sum0("core_sales") + sum0("non_core_sales")).alias("_sales"),
        (sum0("cogs") + sum0("residual_cogs")).alias("_cogs"),
    )
    sales, cogs = F.col("_sales").cast("double"), F.col("_cogs").cast("double")
    ratio = F.when((sales == 0) & (cogs == 0), F.lit(0.0)).otherwise(F.try_divide(cogs, sales))
    return agg.select(
        *SCOPE, *dims, "kits", "boxes", sales.alias("total_sales"), cogs.alias("total_cogs"),
        ratio.alias("cogs_per_sales"),
    )


def sales_cogs_by_slot(slot_sales: DataFrame) -> DataFrame:
    """Menu kits, boxes, sales, COGS and COGS-to-sales per slot, title, family and tag."""
    dims = ["slot", "title", "recipe_family", "primary_tag"]
    return _sales_cogs(slot_sales, dims).orderBy(*SCOPE, *dims)


def sales_cogs_by_family(slot_sales: DataFrame) -> DataFrame:
    """As ``sales_cogs_by_slot`` per recipe family, largest sales first."""
    return _sales_cogs(slot_sales, ["recipe_family"]).orderBy(F.desc("total_sales"))


def sales_cogs_by_tag(slot_sales: DataFrame) -> DataFrame:
    """As ``sales_cogs_by_slot`` per primary tag, largest sales first."""
    return _sales_cogs(slot_sales, ["primary_tag"]).orderBy(F.desc("total_sales"))


def sales_cogs_kpis(slot_sales: DataFrame) -> DataFrame:
    """Menu totals per version, week and entity over the rows the slot view keeps."""
    return _kpis(slot_sales.dropna(subset=["title", "recipe_family", "primary_tag"]))


def sales_cogs_kpis_by_family(slot_sales: DataFrame) -> DataFrame:
    """As ``sales_cogs_kpis`` over the family view, which keeps rows that have a family."""
    return _kpis(slot_sales.dropna(subset=["recipe_family"]))


def sales_cogs_kpis_by_tag(slot_sales: DataFrame) -> DataFrame:
    """As ``sales_cogs_kpis`` over the tag view, which keeps rows that have a primary tag."""
    return _kpis(slot_sales.dropna(subset=["primary_tag"]))


def _kpis(rows: DataFrame) -> DataFrame:
    # The totals of a view's sums equal the sums over its rows, so one pass is enough.
    agg = rows.groupBy(*SCOPE).agg(
        sum0("box_count").cast("long").alias("boxes"),
        (sum0("core_sales") + sum0("non_core_sales")).cast("double").alias("sales"),
        (sum0("cogs") + sum0("residual_cogs")).cast("double").alias("cogs"),
    )
    return agg.select(
        *SCOPE, "boxes", "sales", "cogs",
        div0("cogs", "sales").alias("cogs_per_sales"), div0("sales", "boxes").alias("sales_per_box"),
    )


def slot_sales_detail(slot_sales: DataFrame) -> DataFrame:
    """Per-slot detail by dc and size, repeated labels blanked, with a total row.

    Rows of a slot are numbered by dc, size (NULLs last) and then every other
    column, so the order does not depend on arrival. A window partition holds
    one slot's rows of one version, week and entity: at most one row per size
    and dc plus their repeats.
    """
    group = ["version", "week", "entity", "slot"]
    rest = [c for c in SLOT_SALES_COLUMNS if c not in group + ["dc", "recipe_size"]]
    order = [F.col("dc").asc_nulls_last(), F.col("recipe_size").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    w = Window.partitionBy(*group).orderBy(*order)
    sales = F.col("core_sales") + F.col("non_core_sales")
    cogs = F.col("cogs") + F.col("residual_cogs")
    size_text = F.col("recipe_size").cast("string")
    prev_dc, prev_size = F.lag("dc").over(w), F.lag(size_text).over(w)
    detail = slot_sales.select(
        *group,
        F.row_number().over(w).cast("int").alias("row_no"),
        F.lit(False).alias("is_total"),
        F.when(prev_dc.isNotNull() & (F.col("dc") == prev_dc), F.lit("")).otherwise(F.col("dc"))
        .alias("dc_label"),
        F.when(prev_size.isNotNull() & (size_text == prev_size), F.lit("")).otherwise(size_text)
        .alias("size_label"),
        F.col("sales_count_kit").alias("kits"),
        F.col("box_count").alias("boxes"),
        F.col("adj_cogs_per_kit").cast("double").alias("adj_cogs_per_kit"),
        sales.cast("double").alias("sales"),
        cogs.cast("double").alias("cogs"),
        F.coalesce(F.try_divide(cogs.cast("double"), sales.cast("double")), F.lit(0.0))
        .alias("cogs_per_sales"),
    )
    totals = detail.groupBy(*group).agg(
        (F.max("row_no") + 1).cast("int").alias("row_no"),
        F.lit(True).alias("is_total"),
        F.lit(TOTAL_LABEL).alias("dc_label"),
        F.lit(TOTAL_LABEL).alias("size_label"),
        sum0("kits").cast("long").alias("kits"),
        sum0("boxes").cast("long").alias("boxes"),
        F.coalesce(F.sum("adj_cogs_per_kit"), F.lit(0.0)).alias("adj_cogs_per_kit"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("cogs"), F.lit(0.0)).alias("cogs"),
        F.coalesce(F.sum("cogs_per_sales"), F.lit(0.0)).alias("cogs_per_sales"),
    )
    return detail.unionByName(totals)


SALES_COGS_BY_SLOT_SQL = """
with a as (
  select version, week, entity, slot, title, recipe_family, primary_tag,
    coalesce(sum(sales_count_kit), 0)::bigint kits, coalesce(sum(box_count), 0)::bigint boxes,
    (coalesce(sum(core_sales), 0) + coalesce(sum(non_core_sales), 0))::double total_sales,
    (coalesce(sum(cogs), 0) + coalesce(sum(residual_cogs), 0))::double total_cogs
  from slot_sales
  where title is not null and recipe_family is not null and primary_tag is not null
  group by all)
select *, case when total_sales = 0 and total_cogs = 0 then 0
               when total_sales = 0 then null else total_cogs / total_sales end as cogs_per_sales
from a order by version, week, entity, slot, title, recipe_family, primary_tag
"""

SALES_COGS_KPIS_SQL = """
with a as (
  select version, week, entity, coalesce(sum(box_count), 0)::bigint boxes,
    (coalesce(sum(core_sales), 0) + coalesce(sum(non_core_sales), 0))::double sales,
    (coalesce(sum(cogs), 0) + coalesce(sum(residual_cogs), 0))::double cogs
  from slot_sales
  where title is not null and recipe_family is not null and primary_tag is not null
  group by all)
select *, case when sales = 0 then 0 else cogs / sales end as cogs_per_sales,
  case when boxes = 0 then 0 else sales / boxes end as sales_per_box
from a
"""

SALES_COGS_BY_FAMILY_SQL = """
with a as (
  select version, week, entity, recipe_family,
    coalesce(sum(sales_count_kit), 0)::bigint kits, coalesce(sum(box_count), 0)::bigint boxes,
    (coalesce(sum(core_sales), 0) + coalesce(sum(non_core_sales), 0))::double total_sales,
    (coalesce(sum(cogs), 0) + coalesce(sum(residual_cogs), 0))::double total_cogs
  from slot_sales where recipe_family is not null group by all)
select *, case when total_sales = 0 and total_cogs = 0 then 0
               when total_sales = 0 then null else total_cogs / total_sales end as cogs_per_sales
from a order by total_sales desc
"""


def slot_headings(slot_sales: DataFrame) -> DataFrame:
    """The heading above a slot's sales detail: slot, title, recipe family and primary tag.

    All labels come from the slot's first row by dc, size, title, family and tag, NULLs last.
    """
    labels = ["title", "recipe_family", "primary_tag"]
    order = [x for c in ["dc", "recipe_size", *labels] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = slot_sales.groupBy("version", "week", "entity", "slot").agg(F.min(F.struct(*order)).alias("first"))
    shown = [F.coalesce(c, F.lit("")) for c in labels]
    return first.select("version", "week", "entity", "slot", *(f"first.{c}" for c in labels)).withColumn(
        "heading", F.concat(F.col("slot").cast("string"), F.lit(" : "), shown[0], F.lit(" | "), shown[1],
                            F.lit(" | "), shown[2]))


SLOT_HEADINGS_SQL = """
with ranked as (
    select *, row_number() over (
        partition by version, week, entity, slot
        order by dc nulls last, recipe_size nulls last, title nulls last, recipe_family nulls last,
                 primary_tag nulls last) as place
    from slot_sales)
select version, week, entity, slot, title, recipe_family, primary_tag,
       slot || ' : ' || coalesce(title, '') || ' | ' || coalesce(recipe_family, '') || ' | '
           || coalesce(primary_tag, '') as heading
from ranked where place = 1
"""
