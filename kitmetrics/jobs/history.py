"""Jobs that keep what earlier loads said: forecast periods, and weekly customer summaries.

Both tables are split by week. The folder's name is the week behind a ``w``, because a
folder can't stand for an empty or missing week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitmetrics.session import output_dir
from kitmetrics.sinks import gathered, read_table, table_exists, upsert, write_table
from kitmetrics.sources.tables import load

LINE_KEY = ["version", "week", "entity", "dc", "slot", "recipe_size", "sku_code", "supplier_code"]


def _schema(columns: str) -> StructType:
    fields = [x.split(":") for x in columns.split()]
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": name, "type": kind, "nullable": True, "metadata": {}} for name, kind in fields]})


STORED_LINE = ("week_folder:string line_id:string version:string week:string entity:string dc:string slot:integer "
               "recipe_size:integer sku_code:string supplier_code:string quantity:decimal(38,2) cost:decimal(38,2) ")
LOADS = _schema(STORED_LINE + "loaded_at:timestamp")
PERIODS = _schema(STORED_LINE + "valid_from:timestamp valid_to:timestamp")
SUMMARIES = _schema("week_folder:string week:string entity:string boxes:long customers:binary")
#: Size of a summary's sketch as a power of two; a count is then off by 0.8 % (one standard error).
SKETCH_SIZE = 14


def _week_folder() -> Column:
    return F.concat(F.lit("w"), F.coalesce("week", F.lit("")))


def _line_id() -> Column:
    return F.md5(F.to_json(F.struct(*LINE_KEY)))


def load_states(lines: DataFrame) -> DataFrame:
    """Quantity and cost of each forecast line at each of its load times; equal rows count once.

    Rows without a load time belong to no load. Of the columns that aren't used, only a hash
    is shuffled. It tells apart the few rows of a line and load, and where they have nulls.
    """
    line = ["week_folder", "_share", *LINE_KEY]
    others = [F.col(x) for x in lines.columns if x not in (*LINE_KEY, "loaded_at")]
    used = lines.where("loaded_at is not null").select(
        _week_folder().alias("week_folder"), *LINE_KEY, "loaded_at", "forecast_sku_quantity", "forecast_total_cost",
        F.xxhash64(*others, *(x.isNull() for x in others)).alias("_others"))
    return (
        gathered(used, ["week_folder"], LINE_KEY).distinct().groupBy(*line, "loaded_at").agg(
            F.sum("forecast_sku_quantity").cast("decimal(38,2)").alias("quantity"),
            F.sum("forecast_total_cost").cast("decimal(38,2)").alias("cost"))
        .withColumn("line_id", _line_id()).select(*LOADS.fieldNames())
    )


def periods(states: DataFrame) -> DataFrame:
    """From when to when each state of a line held; a load that changes nothing opens no period."""
    states = gathered(states, ["week_folder"], ["line_id"])
    line = Window.partitionBy("week_folder", "_share", "line_id").orderBy("loaded_at")
    state = F.struct("quantity", "cost")
    changed = states.withColumn("_before", F.lag(state).over(line)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return changed.withColumns({"valid_from": F.col("loaded_at"), "valid_to": F.lead("loaded_at").over(line)}).select(
        *PERIODS.fieldNames())


def add_forecast_loads(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Add the loads in ``lines`` to the history at ``out`` and return all periods.

    ``lines`` must hold whole loads, in any order of time. Only lines in them get new
    periods. The states of all loads are kept beside the periods, so that an older load
    can still be put in between, and a run that stopped can simply be repeated.
    """
    loads, history = f"{out}/loads", f"{out}/periods"
    first = not table_exists(spark, loads)
    upsert(spark, load_states(lines), loads, ["week_folder", "line_id", "loaded_at"], ["week_folder"], LOADS,
           rebalance=False)
    states = read_table(spark, loads, LOADS)
    if not first:
        touched = lines.where("loaded_at is not null").select(
            _week_folder().alias("week_folder"), _line_id().alias("line_id")).distinct()
        states = states.join(touched, ["week_folder", "line_id"], "left_semi")
    upsert(spark, periods(states), history, ["week_folder", "line_id"], ["week_folder"], PERIODS, rebalance=False)
    return read_table(spark, history, PERIODS).select(
        *LINE_KEY, F.col("quantity").cast("double"), F.col("cost").cast("double"), "valid_from", "valid_to")


def forecast_history_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each forecast line's quantity and cost with the time for which they held."""
    return add_forecast_loads(spark, load(spark, base, "forecast_lines"),
                              output_dir(spark, out_dir) + "/forecast_history")


def write_customer_summaries(order_boxes: DataFrame, path: str, new_orders: DataFrame | None = None) -> None:
    """Write boxes and a sketch of the customers per week and entity.

    With ``new_orders``, which ``order_boxes`` holds too, only their weeks are written again.
    """
    orders = order_boxes.where("week is not null")
    if new_orders is not None:
        # one row per week, so its size is bounded by the calendar
        orders = orders.join(F.broadcast(new_orders.select("week").distinct()), "week", "left_semi")
    found = orders.groupBy("week", "entity").agg(
        F.count("*").alias("boxes"), F.hll_sketch_agg("composite_order_id", SKETCH_SIZE).alias("customers"))
    write_table(found.withColumn("week_folder", _week_folder()).select(*SUMMARIES.fieldNames()), path,
                ["week_folder"], whole=new_orders is None)


def customers_by_range(summaries: DataFrame) -> DataFrame:
    """Boxes and approximate customers per entity and range of weeks, from weekly summaries."""
    first = summaries.select(F.col("entity").alias("_entity"), F.col("week").alias("first_week"))
    so_far = Window.partitionBy("entity", "first_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.join(first, F.col("entity").eqNullSafe(F.col("_entity")) & (F.col("first_week") <= F.col("week"))).select(
        "entity", "first_week", F.col("week").alias("last_week"), F.sum("boxes").over(so_far).alias("boxes"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("customers_approx"))


def customers_by_week_range(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Distinct customers of an entity over any range of weeks, from one stored summary per week."""
    path = output_dir(spark, out_dir) + "/customer_summaries"
    write_customer_summaries(load(spark, base, "order_boxes"), path)
    return customers_by_range(read_table(spark, path, SUMMARIES))


#: ``forecast_history_job`` over ``forecast_lines``.
FORECAST_HISTORY_SQL = """
with states as (
    select version, week, entity, dc, slot, recipe_size, sku_code, supplier_code, loaded_at,
           sum(forecast_sku_quantity) as quantity, sum(forecast_total_cost) as cost
    from (select distinct * from forecast_lines) where loaded_at is not null group by all
), numbered as (
    select *, row_number() over line as n, lag(quantity) over line as old_quantity, lag(cost) over line as old_cost
    from states
    window line as (partition by version, week, entity, dc, slot, recipe_size, sku_code, supplier_code order by loaded_at)
)
select version, week, entity, dc, slot, recipe_size, sku_code, supplier_code, quantity::double as quantity,
       cost::double as cost, make_timestamp(epoch_us(loaded_at)) as valid_from,
       make_timestamp(epoch_us(lead(loaded_at) over (
           partition by version, week, entity, dc, slot, recipe_size, sku_code, supplier_code
           order by loaded_at))) as valid_to
from numbered
where n = 1 or quantity is distinct from old_quantity or cost is distinct from old_cost
"""
