"""Order margin reports over order-recipe lines (``box_recipes``).

A recipe line may be loaded more than once; its copies are identical rows,
so every report first keeps one row per ``recipe_line_id``. Sums skip NULLs
and are 0 when empty, and a ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import div0, div_or_null, margin_pct, sum0, sum0_double
from kitmetrics.operators.shaping import dedupe_by_key

LINE_COLUMNS = [
    "recipe_line_id", "entity", "week", "composite_order_id", "order_item_type",
    "order_line_items_id", "primary_tag", "product_type", "box_size", "serves",
    "number_of_recipes", "kit_count", "box_count", "total_gross_revenue_excl_sales_tax",
    "shipping_revenue_excl_tax", "core_gross_revenue_excl_sales_tax",
    "non_core_gross_revenue_excl_sales_tax", "total_direct_costs",
    "total_net_revenue_excl_sales_tax", "net_p1c_margin",
]
GROSS = "total_gross_revenue_excl_sales_tax"
NET = "total_net_revenue_excl_sales_tax"
COST = "total_direct_costs"
NON_CORE = "non_core_gross_revenue_excl_sales_tax"
ADDON = "Addon"
INCREMENTAL_TYPES = ("Modularity", "Surcharge")
REVIEW_WEEKS = ("2025-W20", "2025-W28")


def unique_lines(box_recipes: DataFrame) -> DataFrame:
    """One row per recipe line id (repeated loads are identical copies).

    Week and entity are part of the key so that a filter on them reaches the scan.
    """
    return dedupe_by_key(box_recipes, ["recipe_line_id", "week", "entity"])


def order_margin_lines(box_recipes: DataFrame) -> DataFrame:
    """Order-recipe lines with revenue, cost and margin columns, one row per line."""
    return unique_lines(box_recipes).select(*LINE_COLUMNS)


def _measures() -> list:
    return [
        sum0("box_count").cast("long").alias("boxes"),
        sum0("kit_count").cast("long").alias("kits"),
        sum0("serves").cast("long").alias("serves"),
        sum0_double(GROSS).alias("gross"),
        sum0_double(NET).alias("net"),
        sum0_double(COST).alias("cost"),
    ]


def _lines(box_recipes: DataFrame, unique: bool) -> DataFrame:
    return box_recipes if unique else unique_lines(box_recipes)


def margin_kpis(box_recipes: DataFrame, unique: bool = False) -> DataFrame:
    """Headline order KPIs per week and entity: boxes, kits, revenue, cost, AOV, ASP, margins.

    ``unique=True`` states that the lines are already one row per recipe line.
    """
    agg = _lines(box_recipes, unique).groupBy("week", "entity").agg(*_measures())
    return agg.select(
        "week", "entity", "boxes", "kits", "gross", "net", "cost",
        div0("gross", "boxes").alias("aov"),
        div0("gross", "kits").alias("asp"),
        margin_pct("cost", "gross").alias("gross_margin_pct"),
        margin_pct("cost", "net").alias("net_margin_pct"),
    )


def _margin_by(box_recipes: DataFrame, dims: Sequence[str], unique: bool = False) -> DataFrame:
    """Margin per ``dims`` with AOV relative to all boxes of the week and entity.

    One aggregation at (week, entity, dims) including NULL dims; the week's
    box total is a window over those aggregated rows, then NULL dims go.
    """
    agg = _lines(box_recipes, unique).groupBy("week", "entity", *dims).agg(*_measures())
    all_boxes = F.sum("boxes").over(Window.partitionBy("week", "entity"))
    agg = agg.withColumn("all_boxes", all_boxes)
    keep = F.lit(True)
    for d in dims:
        keep = keep & F.col(d).isNotNull()
    is_addon = F.col("product_type") == ADDON
    out = agg.where(keep).select(
        "week", "entity", *dims, "gross",
        div0("gross", "all_boxes").alias("aov"),
        div0("gross", "kits").alias("asp"),
        F.when(is_addon, F.lit(0.0)).otherwise(div0("gross", "serves")).alias("revenue_per_serve"),
        div0("cost", "kits").alias("cpk"),
        F.when(is_addon, F.lit(0.0)).otherwise(div0("cost", "serves")).alias("cps"),
        margin_pct("cost", "gross").alias("gross_margin_pct"),
        margin_pct("cost", "net").alias("net_margin_pct"),
    )
    return out.orderBy(F.desc("gross"))


def margin_by_type(box_recipes: DataFrame, unique: bool = False) -> DataFrame:
    """Order revenue, per-box, per-kit and per-serve values and margins per product type."""
    return _margin_by(box_recipes, ["product_type"], unique)


def margin_by_tag(box_recipes: DataFrame, unique: bool = False) -> DataFrame:
    """As ``margin_by_type`` per primary tag and product type."""
    return _margin_by(box_recipes, ["primary_tag", "product_type"], unique)


def incremental_revenue(
    box_recipes: DataFrame,
    week_from: str = REVIEW_WEEKS[0],
    week_to: str = REVIEW_WEEKS[1],
    types: Sequence[str] = INCREMENTAL_TYPES,
    unique: bool = False,
) -> DataFrame:
    """Non-core revenue per person for upgrade and surcharge recipes.

    Per entity, week, type, slot and box size: sum of non-core revenue over
    sum of box sizes (NULL when that is 0), for lines with positive non-core
    revenue in the week range (inclusive, as text). Copies of a line are equal, so
    the filter comes before they are dropped and reaches the scan.
    """
    rows = _lines(box_recipes.where(
        F.col("product_type").isin(*types)
        & F.col("week").between(week_from, week_to)
        & (F.col(NON_CORE) > 0)
    ), unique)
    keys = ["entity", "week", "product_type", "slot", "box_size"]
    return (
        rows.groupBy(*keys)
        .agg(div_or_null(F.sum(NON_CORE), F.sum("box_size")).alias("incremental_rev"))
        .orderBy(*keys)
    )


def review_week_labels(week_from: str = REVIEW_WEEKS[0], week_to: str = REVIEW_WEEKS[1]) -> list[str]:
    """Week labels of a review range within one year, e.g. 2025-W20 .. 2025-W28."""
    year, first = week_from.split("-W")
    year_to, last = week_to.split("-W")
    if year != year_to:
        raise ValueError("a review range lies within one year")
    return [f"{year}-W{n:02d}" for n in range(int(first), int(last) + 1)]


def incremental_revenue_matrix(
    box_recipes: DataFrame,
    week_from: str = REVIEW_WEEKS[0],
    week_to: str = REVIEW_WEEKS[1],
    types: Sequence[str] = INCREMENTAL_TYPES,
) -> DataFrame:
    """Incremental revenue per entity, type, slot and box size with a column per review week.

    NULL where the week has no value, 0 where the value is NULL, else rounded
    to cents with halves to even.
    """
    rows = incremental_revenue(box_recipes, week_from, week_to, types)
    weeks = review_week_labels(week_from, week_to)
    cell = F.coalesce(F.bround("incremental_rev", 2), F.lit(0.0))
    return rows.groupBy("entity", "product_type", "slot", "box_size").agg(
        *[F.max(F.when(F.col("week") == w, cell)).alias("w" + w.replace("-W", "_")) for w in weeks]
    )


def slot_margin_rank(box_recipes: DataFrame, top: int = 5) -> DataFrame:
    """Top menu slots by order revenue per week and entity, with their gross margin.

    Dense rank, so equal revenue shares a rank; ranks 1..``top`` are kept.
    """
    per_slot = unique_lines(box_recipes).groupBy("week", "entity", "slot").agg(
        sum0_double(GROSS).alias("gross"), sum0_double(COST).alias("_cost")
    )
    w = Window.partitionBy("week", "entity").orderBy(F.desc("gross"))
    ranked = per_slot.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "week", "entity", "slot", "gross", margin_pct("_cost", "gross").alias("margin_pct"), "rank"
    )


def weekly_margin_trend(box_recipes: DataFrame) -> DataFrame:
    """Weekly gross margin per entity with its change from the entity's previous week."""
    kpis = margin_kpis(box_recipes).select("entity", "week", "gross_margin_pct")
    w = Window.partitionBy("entity").orderBy("week")
    return kpis.select(
        "entity", "week", "gross_margin_pct",
        F.lag("week").over(w).alias("prev_week"),
        (F.col("gross_margin_pct") - F.lag("gross_margin_pct").over(w)).alias("change_pts"),
    )


def duplicate_order_lines(box_recipes: DataFrame) -> DataFrame:
    """Rows, distinct recipe lines and repeated rows per week, to watch load quality.

    Copies of a line are counted per (week, line) first, so the distinct count
    is a second aggregation over already-combined rows.
    """
    per_line = box_recipes.groupBy("week", "recipe_line_id").agg(F.count(F.lit(1)).alias("_n"))
    per_week = per_line.groupBy("week").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count("recipe_line_id").cast("long").alias("lines"),
    )
    return per_week.withColumn("repeated_rows", F.col("row_count") - F.col("lines"))


MARGIN_KPIS_SQL = """
with l as (select distinct on (recipe_line_id) * from box_recipes),
a as (select week, entity, coalesce(sum(box_count), 0)::bigint boxes,
        coalesce(sum(kit_count), 0)::bigint kits,
        coalesce(sum(total_gross_revenue_excl_sales_tax), 0)::double gross,
        coalesce(sum(total_net_revenue_excl_sales_tax), 0)::double net,
        coalesce(sum(total_direct_costs), 0)::double cost
      from l group by all)
select week, entity, boxes, kits, gross, net, cost,
  case when boxes = 0 then 0 else gross / boxes end as aov,
  case when kits = 0 then 0 else gross / kits end as asp,
  case when gross = 0 then 0 else 100 * (1 - cost / gross) end as gross_margin_pct,
  case when net = 0 then 0 else 100 * (1 - cost / net) end as net_margin_pct
from a
"""

MARGIN_BY_TYPE_SQL = """
with l as (select distinct on (recipe_line_id) * from box_recipes),
t as (select week, entity, coalesce(sum(box_count), 0) all_boxes from l group by all),
a as (select week, entity, product_type,
        coalesce(sum(kit_count), 0) kits, coalesce(sum(serves), 0) serves,
        coalesce(sum(total_gross_revenue_excl_sales_tax), 0)::double gross,
        coalesce(sum(total_net_revenue_excl_sales_tax), 0)::double net,
        coalesce(sum(total_direct_costs), 0)::double cost
      from l where product_type is not null group by all)
select a.week, a.entity, product_type, gross,
  case when all_boxes = 0 then 0 else gross / all_boxes end as aov,
  case when kits = 0 then 0 else gross / kits end as asp,
  case when product_type = 'Addon' or serves = 0 then 0 else gross / serves end as revenue_per_serve,
  case when kits = 0 then 0 else cost / kits end as cpk,
  case when product_type = 'Addon' or serves = 0 then 0 else cost / serves end as cps,
  case when gross = 0 then 0 else 100 * (1 - cost / gross) end as gross_margin_pct,
  case when net = 0 then 0 else 100 * (1 - cost / net) end as net_margin_pct
from a join t using (week, entity) order by gross desc
"""

INCREMENTAL_REVENUE_SQL = """
with l as (select distinct on (recipe_line_id) * from box_recipes)
select entity, week, product_type, slot, box_size,
  case when sum(box_size) = 0 then null
       else sum(non_core_gross_revenue_excl_sales_tax)::double / sum(box_size) end as incremental_rev
from l
where product_type in ('Modularity', 'Surcharge') and week between '2025-W20' and '2025-W28'
  and non_core_gross_revenue_excl_sales_tax > 0
group by all order by entity, week, product_type, slot, box_size
"""

DUPLICATE_ORDER_LINES_SQL = """
select week, count(*)::bigint as row_count, count(distinct recipe_line_id)::bigint as lines,
  (count(*) - count(distinct recipe_line_id))::bigint as repeated_rows
from box_recipes group by week
"""

SLOT_MARGIN_RANK_SQL = """
with l as (select distinct on (recipe_line_id) * from box_recipes),
s as (select week, entity, slot,
        coalesce(sum(total_gross_revenue_excl_sales_tax), 0)::double gross,
        coalesce(sum(total_direct_costs), 0)::double cost
      from l group by all),
r as (select *, dense_rank() over (partition by week, entity order by gross desc) rk from s)
select week, entity, slot, gross,
  case when gross = 0 then 0 else 100 * (1 - cost / gross) end as margin_pct, rk::int as rank
from r where rk <= 5
"""


def margin_subtotals(box_recipes: DataFrame) -> DataFrame:
    """Order margin per week at every combination of entity, product type and primary tag.

    ``level`` names the columns that a row is grouped by, or is ``total``, and tells a NULL
    type or tag from a subtotal. All levels come from one pass over the finest groups.
    """
    columns = ["entity", "product_type", "primary_tag"]
    measures = {"boxes": "box_count", "kits": "kit_count", "gross": GROSS, "net": NET, "cost": COST}
    finest = unique_lines(box_recipes).groupBy("week", *columns).agg(
        *(sum0(c).alias(name) for name, c in measures.items()))
    names = ["+".join(c for i, c in enumerate(columns) if n >> i & 1) or "total" for n in range(1 << len(columns))]
    # exploded rather than by grouping sets, which a filter on the week can't pass
    levels = finest.withColumn("level", F.explode(F.array(*map(F.lit, names)))).groupBy(
        "week", "level", *(F.when(F.contains("level", F.lit(c)), F.col(c)).alias(c) for c in columns)).agg(
        *(F.sum(name).alias(name) for name in measures))
    return levels.select(
        "week", "level", *columns,
        F.col("boxes").cast("long").alias("boxes"), F.col("kits").cast("long").alias("kits"),
        *(F.col(c).cast("double").alias(c) for c in ("gross", "net", "cost")),
        margin_pct("cost", "gross").alias("gross_margin_pct"),
        margin_pct("cost", "net").alias("net_margin_pct"))


MARGIN_SUBTOTALS_SQL = """
with lines as (select distinct * from box_recipes),
sums as (
    select week, entity, product_type, primary_tag,
           concat_ws('+', case when grouping(entity) = 0 then 'entity' end,
                     case when grouping(product_type) = 0 then 'product_type' end,
                     case when grouping(primary_tag) = 0 then 'primary_tag' end) as level,
           sum(box_count)::bigint as boxes, sum(kit_count)::bigint as kits,
           coalesce(sum(total_gross_revenue_excl_sales_tax), 0)::double as gross,
           coalesce(sum(total_net_revenue_excl_sales_tax), 0)::double as net,
           coalesce(sum(total_direct_costs), 0)::double as cost
    from lines group by week, cube (entity, product_type, primary_tag))
select week, case when level = '' then 'total' else level end as level, entity, product_type, primary_tag,
       boxes, kits, gross, net, cost,
       case when gross = 0 then 0 else 100 * (1 - cost / gross) end as gross_margin_pct,
       case when net = 0 then 0 else 100 * (1 - cost / net) end as net_margin_pct
from sums
"""
