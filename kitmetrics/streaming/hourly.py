"""Orders per hour while they stream in, with late ones set aside.

An hour closes once an order has been read that was created a given time after its end.
All that a later micro-batch needs from the earlier ones is how far order times have come,
so nothing is kept for closed hours. Each micro-batch writes its own share of the totals
under its number, and a batch that is run again after a stop overwrites that share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitmetrics.functions.exprs import sum0_double
from kitmetrics.operators.ordered import MICROS_PER_HOUR
from kitmetrics.session import stream_source_path
from kitmetrics.sources.schemas import ORDER_BOXES

REVENUE = "order_item_revenue_excl_sales_tax"
SHARES = "hour_start timestamp, entity string, boxes long, revenue decimal(38, 2), latest timestamp, batch long"


def read_hours(spark: SparkSession, table: str) -> DataFrame:
    """(hour_start, entity, boxes, revenue) per hour and entity with orders."""
    return spark.read.schema(SHARES).parquet(f"{table}/hours").groupBy("hour_start", "entity").agg(
        F.sum("boxes").alias("boxes"), sum0_double("revenue").alias("revenue"))


def hourly_orders_stream(spark: SparkSession, source: str, table: str, checkpoint: str, late_hours: int = 24,
                         available_now: bool = True,
                         files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Boxes and revenue per UTC hour and entity, from the ``order_boxes`` files at ``source``.

    An order for an hour that ended ``late_hours`` or more before the latest order of the
    earlier micro-batches is late. It goes to ``<table>/late_orders`` with all its columns,
    not into ``<table>/hours``. With ``available_now`` the stream reads what has arrived, stops
    and returns the totals, open hours included; otherwise its query is returned.
    """
    hours, late_orders = f"{table}/hours", f"{table}/late_orders"
    spark.createDataFrame([], SHARES).write.mode("append").partitionBy("batch").parquet(hours)
    reader = spark.readStream.schema(ORDER_BOXES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add_batch(batch: DataFrame, number: int) -> None:
        latest = spark.read.schema(SHARES).parquet(hours).where(F.col("batch") < number).agg(
            F.max(F.unix_micros("latest"))).first()[0]
        hour = F.floor(F.unix_micros("created_at") / MICROS_PER_HOUR) * MICROS_PER_HOUR
        late = F.lit(False) if latest is None else hour + (1 + late_hours) * MICROS_PER_HOUR <= latest
        rows = batch.withColumns({"hour_start": F.timestamp_micros(hour), "late": late})
        shares = rows.where("not late").groupBy("hour_start", "entity").agg(
            F.count("*").alias("boxes"), F.sum(REVENUE).alias("revenue"), F.max("created_at").alias("latest"))
        shares.write.mode("overwrite").parquet(f"{hours}/batch={number}")
        rows.where("late").drop("hour_start", "late").write.mode("overwrite").parquet(
            f"{late_orders}/batch={number}")

    writer = reader.parquet(stream_source_path(source)).writeStream.foreachBatch(add_batch).option(
        "checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if not available_now:
        return query
    query.awaitTermination()
    return read_hours(spark, table)
