"""Reports on what was known, open or late at a moment: forecasts, price issues and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.operators.ordered import BEFORE, MICROS_PER_HOUR, latest_before, sums_before
from kitmetrics.plans.margin import unique_lines

REVENUE = "order_item_revenue_excl_sales_tax"


def forecast_known_at_order(order_boxes: DataFrame, forecast_lines: DataFrame) -> DataFrame:
    """For each box, the latest forecast of its week that was loaded when it was ordered.

    Tells late forecasts from wrong ones. ``version`` is in lower case, the greatest if
    several were loaded at that time, and ``known_cost`` is the cost of all its lines known by
    then. A box ordered before any forecast has NULL in these columns.
    """
    keys = ["week", "entity"]
    loads = forecast_lines.groupBy(*keys, F.lower("version").alias("version"), "loaded_at").agg(
        F.sum("forecast_total_cost").alias("cost"))
    so_far = Window.partitionBy(*keys, "version").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    states = loads.withColumn("cost", F.coalesce(F.sum("cost").over(so_far), F.lit(0))).groupBy(*keys, "loaded_at").agg(
        F.max(F.struct("version", "cost")).alias("top")).select(*keys, "loaded_at", "top.*")
    boxes = order_boxes.select("order_line_items_id", *keys, "created_at")
    found = latest_before(boxes, "created_at", states, "loaded_at", keys)
    age = F.unix_micros("created_at") - F.unix_micros("state.loaded_at")
    return found.select(
        *boxes.columns, F.col("state.loaded_at").alias("forecast_loaded_at"), "state.version",
        (age / MICROS_PER_HOUR).alias("age_hours"), F.col("state.cost").cast("double").alias("known_cost"))


FORECAST_KNOWN_AT_ORDER_SQL = """
with last as (
    select b.order_line_items_id, max(f.loaded_at) as loaded
    from order_boxes b join forecast_lines f
      on f.week = b.week and f.entity = b.entity and f.loaded_at <= b.created_at
    group by 1),
picked as (
    select b.order_line_items_id, b.week, b.entity, b.created_at, l.loaded, max(lower(f.version)) as version
    from order_boxes b left join last l using (order_line_items_id)
    left join forecast_lines f on f.week = b.week and f.entity = b.entity and f.loaded_at = l.loaded
    group by all),
loads as (
    select week, entity, lower(version) as version, loaded_at, sum(forecast_total_cost) as cost
    from forecast_lines group by all)
select p.order_line_items_id, p.week, p.entity, make_timestamp(epoch_us(p.created_at)) as created_at,
       make_timestamp(epoch_us(p.loaded)) as forecast_loaded_at, p.version,
       (epoch_us(p.created_at) - epoch_us(p.loaded)) / 3600000000 as age_hours,
       case when count(p.loaded) > 0 then coalesce(sum(f.cost), 0)::double end as known_cost
from picked p left join loads f
  on f.week = p.week and f.entity = p.entity and f.version = p.version and f.loaded_at <= p.created_at
group by all
"""


def orders_during_price_issues(forecast_issues: DataFrame, order_boxes: DataFrame,
                               open_days: int = 7) -> DataFrame:
    """Boxes and revenue ordered while a SKU's price was in doubt, per entity and SKU.

    A price issue is open for ``open_days`` days of 24 hours, and overlapping ones count once.
    Orders are counted by differences: those before a period's end less those before its
    start, so no order meets the many SKUs that are open at its time.
    """
    length = open_days * 24 * MICROS_PER_HOUR
    issues = forecast_issues.where("issue_type = 'price'").groupBy(
        "entity", "sku_code", F.unix_micros("detected_at").alias("start")).agg(F.count("*").alias("issues"))
    by_time = Window.partitionBy("entity", "sku_code").orderBy("start")
    # a period goes on while the next issue begins before the last one ends
    starts = F.coalesce(F.col("start") - F.lag("start").over(by_time) > length, F.lit(True))
    periods = issues.withColumn("starts", starts).withColumn(
        "period", F.sum(F.col("starts").cast("int")).over(by_time)).groupBy("entity", "sku_code", "period").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("end"), F.sum("issues").alias("issues"))

    edges = periods.select("entity", "sku_code", F.explode(F.array(
        F.struct(F.col("start").alias("time"), F.lit(-1).alias("sign")),
        F.struct(F.col("end").alias("time"), F.lit(1).alias("sign")))).alias("edge")).select(
        "entity", "sku_code", "edge.*")
    orders = order_boxes.select("entity", F.unix_micros("created_at").alias("time"), F.lit(1).alias("boxes"),
                                F.col(REVENUE).alias("revenue"))
    # an edge comes before the orders of its moment: starts are included, ends are not
    events = edges.unionByName(orders, allowMissingColumns=True).withColumns({
        "day": F.floor(F.col("time") / (24 * MICROS_PER_HOUR)), "is_order": F.col("boxes").isNotNull()})
    counted = sums_before(events, ["entity"], "day", ["time", "is_order"], ["boxes", "revenue"]).where(
        ~F.col("is_order")).groupBy("entity", "sku_code").agg(
        F.sum(F.col("sign") * F.col("boxes" + BEFORE)).cast("long").alias("boxes"),
        F.sum(F.col("sign") * F.col("revenue" + BEFORE)).cast("double").alias("revenue"))
    opened = periods.groupBy("entity", "sku_code").agg(
        F.sum("issues").alias("issues"),
        (F.sum(F.col("end") - F.col("start")) / MICROS_PER_HOUR).alias("open_hours"))
    return opened.join(counted, ["entity", "sku_code"]).select(
        "entity", "sku_code", "issues", "open_hours", "boxes", "revenue")


ORDERS_DURING_PRICE_ISSUES_SQL = """
with issues as (
    select entity, sku_code, epoch_us(detected_at) as s, epoch_us(detected_at) + 604800000000 as e
    from forecast_issues where issue_type = 'price'),
cut as (
    select *, lead(s) over (partition by entity, sku_code order by s) as next from issues),
hours as (
    select entity, sku_code, count(*) as issues, sum(least(e, coalesce(next, e)) - s) / 3600000000 as open_hours
    from cut group by all),
met as (
    select distinct i.entity, i.sku_code, b.order_line_items_id, b.order_item_revenue_excl_sales_tax as revenue
    from issues i join order_boxes b
      on b.entity = i.entity and epoch_us(b.created_at) >= i.s and epoch_us(b.created_at) < i.e)
select h.entity, h.sku_code, h.issues, h.open_hours, count(m.order_line_items_id) as boxes,
       coalesce(sum(m.revenue), 0)::double as revenue
from hours h left join met m on m.entity = h.entity and m.sku_code = h.sku_code
group by all
"""


def late_load_bursts(forecast_lines: DataFrame, box_recipes: DataFrame, week_calendar: DataFrame,
                     late_days: int = 14, gap_hours: int = 6) -> DataFrame:
    """Rows loaded ``late_days`` or more after their week began, grouped into bursts.

    A burst goes on while rows of its table, week and entity are loaded at most ``gap_hours``
    after the one before, so one refresh of the reports per burst is enough. Copies of a
    recipe line count once; weeks without a calendar day are left out.
    """
    due = week_calendar.groupBy("week").agg(
        ((F.unix_date(F.min("day")).cast("long") + late_days) * 24 * MICROS_PER_HOUR).alias("due"))
    columns = ["week", "entity", "loaded_at"]
    loads = forecast_lines.select(F.lit("forecast_lines").alias("table_name"), *columns).unionByName(
        unique_lines(box_recipes).select(F.lit("box_recipes").alias("table_name"), *columns)).groupBy(
        "table_name", *columns).agg(F.count("*").alias("late_rows"))
    late = loads.join(due, "week").where(F.unix_micros("loaded_at") >= F.col("due"))
    group = ["table_name", "week", "entity"]
    by_time = Window.partitionBy(*group).orderBy("loaded_at")
    pause = F.unix_micros("loaded_at") - F.unix_micros(F.lag("loaded_at").over(by_time))
    return late.withColumn("pause", pause).withColumn("burst", F.count_if(
        F.col("pause") > gap_hours * MICROS_PER_HOUR).over(by_time)).groupBy(*group, "burst").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.sum("late_rows").alias("late_rows")).drop("burst")


LATE_LOAD_BURSTS_SQL = """
with loads as (
    select 'forecast_lines' as table_name, week, entity, loaded_at from forecast_lines
    union all
    select 'box_recipes', week, entity, loaded_at
    from (select distinct recipe_line_id, week, entity, loaded_at from box_recipes)),
late as (
    select l.*, lag(loaded_at) over (partition by table_name, week, entity order by loaded_at) as earlier
    from loads l join (select week, min(day) as day from week_calendar group by 1) using (week)
    where epoch_us(loaded_at) >= epoch_us(day::timestamp) + 14 * 86400000000),
bursts as (
    select *, sum(case when epoch_us(loaded_at) - epoch_us(earlier) > 6 * 3600000000 then 1 else 0 end)
        over (partition by table_name, week, entity order by loaded_at) as burst
    from late)
select table_name, week, entity, make_timestamp(epoch_us(min(loaded_at))) as first_loaded_at,
       make_timestamp(epoch_us(max(loaded_at))) as last_loaded_at, count(*) as late_rows
from bursts group by table_name, week, entity, burst
"""


def box_revenue_percentiles(order_boxes: DataFrame,
                            percents: tuple[int, ...] = (1, 5, 10, 25, 50, 75, 90, 95, 99)) -> DataFrame:
    """Exact percentiles of box revenue per entity: one of its own values, never interpolated.

    Equal values are counted first and then ranked within steps of one currency unit, so an
    entity's orders are never sorted in one task.
    """
    values = order_boxes.groupBy("entity", F.col(REVENUE).alias("revenue")).agg(
        F.count("*").alias("boxes")).withColumn("unit", F.floor("revenue"))
    ranked = sums_before(values, ["entity"], "unit", ["revenue"], ["boxes"])
    sizes = values.groupBy("entity").agg(F.sum("boxes").alias("n"))
    rank = F.floor((F.col("percent") * F.col("n") + 99) / 100)
    return ranked.join(sizes, "entity").withColumn(
        "percent", F.explode(F.array(*map(F.lit, percents)))).where(
        (rank > F.col("boxes" + BEFORE)) & (rank <= F.col("boxes" + BEFORE) + F.col("boxes"))).select(
        "entity", "percent", F.col("n").alias("boxes"), "revenue")


BOX_REVENUE_PERCENTILES_SQL = """
with ranked as (
    select entity, order_item_revenue_excl_sales_tax as revenue,
           row_number() over (partition by entity order by order_item_revenue_excl_sales_tax) as place,
           count(*) over (partition by entity) as boxes
    from order_boxes)
select entity, percent, boxes, revenue
from ranked, (select unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) as percent)
where place = (percent * boxes + 99) // 100
"""
