"""Ingestion: load raw files with their declared schema into clean, partitioned tables.

Rows that cannot be keyed go to a quarantine table partitioned by the file
they came from, so loading the same file again replaces its quarantined rows
instead of adding them twice. Clean rows are merged into their table
partition by partition (see ``kitmetrics.sinks``): reloading the same files,
or rerunning after a stop, leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitmetrics.sinks import latest_per_key, merge_distinct, read_table, upsert, write_table
from kitmetrics.sources.schemas import BOX_RECIPES, COST_UPLOADS, FORECAST_LINES

# A business week label: four digits, '-W', two digits.
WEEK_PATTERN = r"^[0-9]{4}-W[0-9]{2}$"
VALID_RECIPE_SIZES = (2, 3, 4)


def _all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _week_ok() -> Column:
    return F.coalesce(F.col("week").rlike(WEEK_PATTERN), F.lit(False))


def split_valid(raw: DataFrame, valid: Column, quarantine_path: str) -> DataFrame:
    """Write rows failing ``valid`` to the quarantine table; return the valid rows."""
    ok = F.coalesce(valid, F.lit(False))
    place = F.input_file_name()
    name = F.concat_ws("-", F.element_at(F.split(place, "/"), -1), F.hex(F.xxhash64(place)))
    tagged = raw.withColumn("source_file", name)
    write_table(tagged.where(~ok), quarantine_path, ["source_file"])
    return raw.where(ok)


def forecast_line_is_valid() -> Column:
    return (
        _week_ok()
        & _all_present(["week", "entity", "version", "slot", "sku_code"])
        & F.coalesce(F.col("recipe_size").isin(*VALID_RECIPE_SIZES), F.lit(False))
    )


VERSION_LABEL = "version_label"


def ingest_forecast_lines(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load forecast lines into ``table`` (partitioned by version and week).

    Invalid rows (bad week label, a missing key, a recipe size other than 2, 3
    or 4) are quarantined; fully equal rows are kept once; values are stored
    unchanged. Returns the clean table.
    """
    raw = spark.read.schema(FORECAST_LINES).parquet(source)
    valid = split_valid(raw, forecast_line_is_valid(), quarantine)
    # a folder name can't hold an empty version, so partitions go by a label that never is
    labelled = valid.withColumn(VERSION_LABEL, F.concat(F.lit("version "), "version"))
    merge_distinct(spark, labelled, table, [VERSION_LABEL, "week"],
                   StructType([*FORECAST_LINES.fields]).add(VERSION_LABEL, "string"))
    return read_table(spark, table, FORECAST_LINES)


ORDER_RECIPE_COLUMNS = BOX_RECIPES.fieldNames()


def ingest_order_recipes(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Upsert order-recipe lines into ``table`` by recipe line id (partitioned by week).

    Lines missing their id, box id, week or entity are quarantined. A load
    holding a line more than once keeps its latest load, and so does the table.
    """
    raw = spark.read.schema(BOX_RECIPES).parquet(source)
    valid = split_valid(
        raw, _all_present(["recipe_line_id", "order_line_items_id", "week", "entity"]), quarantine
    )
    batch = latest_per_key(valid, ["recipe_line_id"], "loaded_at")
    upsert(spark, batch, table, ["recipe_line_id"], ["week"], BOX_RECIPES, "loaded_at")
    return read_table(spark, table, BOX_RECIPES)


def ingest_cost_uploads(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Upsert cost postings into ``table`` by posting id (partitioned by week).

    Postings with a missing id, week, entity, slot, dc or value, or a bad week
    label, are quarantined. Credits (negative or zero values) and dc aliases
    are kept as stored.
    """
    raw = spark.read.schema(COST_UPLOADS).parquet(source)
    valid = split_valid(
        raw,
        _week_ok() & _all_present(["posting_id", "week", "entity", "slot", "dc", "cost_value"]),
        quarantine,
    )
    batch = latest_per_key(valid, ["posting_id"], "uploaded_at")
    upsert(spark, batch, table, ["posting_id"], ["week"], COST_UPLOADS, "uploaded_at")
    return read_table(spark, table, COST_UPLOADS)
