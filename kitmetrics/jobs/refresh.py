"""Incremental refresh: rebuild only the weeks and entities touched by late rows.

Rows loaded after the last refresh mark their (week, entity) as touched. The
review reports and the cost allocation are recomputed for them and written over
exactly those partitions. The touched weeks and entities, a list bounded by the
calendar, filter the reports as literal values, which Catalyst moves to the scans
wherever a report groups by them; reports that look across weeks still read what
they need. The new refresh time, the latest load time seen, is stored
only after every report is written, so a failed refresh is simply rerun.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitmetrics.jobs import review
from kitmetrics.session import output_dir
from kitmetrics.sinks import clear_partitions, partition_columns, read_table, table_exists, write_table
from kitmetrics.sources.tables import load

# Default last refresh time (UTC).
DEFAULT_LAST_REFRESH = datetime(2025, 9, 29, tzinfo=timezone.utc)
LOAD_TIME = {
    "forecast_lines": "loaded_at",
    "box_counts": "loaded_at",
    "box_recipes": "loaded_at",
    "cost_uploads": "uploaded_at",
}


def touched_weeks(tables: dict[str, DataFrame], since: datetime = DEFAULT_LAST_REFRESH) -> DataFrame:
    """Weeks and entities with rows loaded after ``since``, the tables holding them and their count.

    Load times are compared in microseconds, independent of the session time
    zone. Order-recipe lines count once per line id.
    """
    cutoff = round(since.timestamp() * 1_000_000)
    parts = []
    for name, df in tables.items():
        new = df.where(F.unix_micros(LOAD_TIME[name]) > cutoff)
        if name == "box_recipes":
            counts = new.groupBy("week", "entity").agg(
                F.count_distinct("recipe_line_id").alias("_n"))
        else:
            counts = new.groupBy("week", "entity").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.withColumn("_table", F.lit(name)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("week", "entity").agg(
        F.array_sort(F.collect_set("_table")).alias("tables"),
        F.sum("_n").cast("long").alias("new_rows"),
    )


def _restrict(df: DataFrame, touched: DataFrame, values: dict[str, list[str]]) -> DataFrame:
    keys = [c for c in values if c in df.columns]
    for key in keys:
        df = df.where(F.col(key).isin(*values[key]))
    return df.join(F.broadcast(touched.select(*keys).distinct()), keys, "left_semi")


def _rebuild(spark: SparkSession, df: DataFrame, path: str, touched: DataFrame,
             values: dict[str, list[str]]) -> None:
    """Write the touched part of a report; touched partitions without rows now end up empty."""
    clear_partitions(spark, path, touched.select(*partition_columns(df)).distinct(), df.schema)
    write_table(_restrict(df, touched, values), path)


def _last_refresh(spark: SparkSession, state: str) -> datetime:
    if not table_exists(spark, state):
        return DEFAULT_LAST_REFRESH
    row = spark.read.parquet(state).agg(F.max("refreshed_until_micros")).first()
    return datetime.fromtimestamp(row[0] / 1_000_000, tz=timezone.utc) if row and row[0] else DEFAULT_LAST_REFRESH


def refresh_reports(spark: SparkSession, base: str, out_dir: str | None = None,
                    since: datetime | None = None) -> DataFrame:
    """Rebuild the review reports of the touched weeks and entities; returns what was touched."""
    out = output_dir(spark, out_dir)
    state = f"{out}/_refresh_state"
    since = since or _last_refresh(spark, state)
    tables = {name: load(spark, base, name) for name in LOAD_TIME}
    touched = touched_weeks(tables, since)
    write_table(touched, f"{out}/_refresh_touched", [])
    touched = read_table(spark, f"{out}/_refresh_touched", touched.schema)
    keys = touched.select("week", "entity").distinct().collect()
    values = {key: sorted({row[key] for row in keys if row[key] is not None}) for key in ("week", "entity")}
    families = {
        "forecast_review": review.forecast_review_reports,
        "order_margin_review": partial(review.order_margin_reports, weeks=values["week"]),
        "box_count_review": review.box_count_reports,
        "menu_cogs_review": review.menu_cogs_reports,
    }
    writes = []
    for folder, build in families.items():
        for name, df in build(spark, base).items():
            if "week" in df.columns:
                writes.append(partial(_rebuild, spark, df, f"{out}/{folder}/{name}", touched, values))
    writes.append(lambda: review.cost_allocation_job(spark, base, out, values["week"]))
    review.run_concurrently(writes)
    latest = max(
        (df.agg(F.max(F.unix_micros(col))).first()[0] or 0) for df, col in
        ((tables[n], c) for n, c in LOAD_TIME.items())
    )
    until = max(datetime.fromtimestamp(latest / 1_000_000, tz=timezone.utc), since)
    stamp = spark.range(1).select(F.lit(round(until.timestamp() * 1_000_000)).alias("refreshed_until_micros"))
    stamp.write.mode("overwrite").parquet(state)
    return touched
