"""Running totals kept current while rows stream in.

Each stream reads a table's files as they arrive, keeps its totals in Spark's
state store and, per micro-batch, upserts the changed totals into a Parquet
table by key (``foreachBatch``). No watermark is set: a row that arrives weeks
late still updates its own week, so the state holds one entry per key (and,
where lines must count once, one per line id). For very large state use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).

The checkpoint folder records the files and state already processed, so a
stopped stream resumes where it left off and reruns add nothing twice; the
per-batch upsert replaces whole keys, so a replayed batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kitmetrics.functions.exprs import div0, margin_pct, sum0
from kitmetrics.plans.margin import COST, GROSS, NET
from kitmetrics.session import stream_source_path
from kitmetrics.sinks import read_table, upsert
from kitmetrics.sources.schemas import BOX_COUNTS, BOX_RECIPES, COST_UPLOADS


def _read_stream(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def _run_upserting(spark: SparkSession, totals: DataFrame, finish, table: str,
                   key: Sequence[str], checkpoint: str, schema: StructType,
                   available_now: bool) -> DataFrame | StreamingQuery:
    """Start the stream, upserting each micro-batch's changed totals by ``key``.

    The table's folder is made first, so it can be read before the first batch.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy("week").parquet(table)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, finish(batch), table, key, ["week"], schema)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if not available_now:
        return query
    query.awaitTermination()
    return read_table(spark, table, schema)


BOX_COUNT_TOTALS = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in (("source", "string"), ("week", "string"), ("entity", "string"),
                     ("box_count", "long"), ("kit_count", "long"))
    ],
})


def box_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Running box and kit totals per counting source, week and entity.

    Rows carry no id, so every row counts, equal rows included. With
    ``available_now`` the stream processes what has arrived and stops, and the
    table is returned; otherwise it keeps running, and its query is returned.
    """
    rows = _read_stream(spark, source, BOX_COUNTS, files_per_batch)
    totals = rows.groupBy("source", "week", "entity").agg(
        F.sum("box_count").alias("box_count"), F.sum("kit_count").alias("kit_count")
    )
    return _run_upserting(spark, totals, lambda b: b, table, ["source", "week", "entity"], checkpoint,
                          BOX_COUNT_TOTALS, available_now)


ORDER_KPIS = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in (("week", "string"), ("entity", "string"), ("boxes", "long"),
                     ("kits", "long"), ("gross", "double"), ("net", "double"),
                     ("cost", "double"), ("aov", "double"), ("asp", "double"),
                     ("gross_margin_pct", "double"), ("net_margin_pct", "double"))
    ],
})


def _kpis_from_totals(batch: DataFrame) -> DataFrame:
    return batch.select(
        "week", "entity", "boxes", "kits",
        F.col("_gross").cast("double").alias("gross"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        div0("_gross", "boxes").alias("aov"),
        div0("_gross", "kits").alias("asp"),
        margin_pct("_cost", "_gross").alias("gross_margin_pct"),
        margin_pct("_cost", "_net").alias("net_margin_pct"),
    )


def order_margin_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Weekly order KPIs kept current as order-recipe lines arrive.

    A recipe line counts once however often, and however late, a copy
    arrives (streaming deduplication on the line id); totals stay exact
    decimals in the state and the KPI ratios are computed per micro-batch.
    """
    lines = _read_stream(spark, source, BOX_RECIPES, files_per_batch).dropDuplicates(
        ["recipe_line_id"]
    )
    totals = lines.groupBy("week", "entity").agg(
        sum0("box_count").cast("long").alias("boxes"),
        sum0("kit_count").cast("long").alias("kits"),
        sum0(GROSS).alias("_gross"),
        sum0(NET).alias("_net"),
        sum0(COST).alias("_cost"),
    )
    return _run_upserting(spark, totals, _kpis_from_totals, table, ["week", "entity"], checkpoint,
                          ORDER_KPIS, available_now)


POSTING_TOTALS = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in (("entity", "string"), ("week", "string"), ("cost_type", "string"),
                     ("cost_center", "string"), ("postings", "long"), ("cost_value", "double"))
    ],
})


def cost_uploads_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Running posting counts and values per entity, week, cost type and centre.

    A posting id seen again is not added twice.
    """
    postings = _read_stream(spark, source, COST_UPLOADS, files_per_batch).dropDuplicates(
        ["posting_id"]
    )
    totals = postings.groupBy("entity", "week", "cost_type", "cost_center").agg(
        F.count(F.lit(1)).cast("long").alias("postings"),
        F.sum("cost_value").alias("_value"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("entity", "week", "cost_type", "cost_center", "postings",
                            F.col("_value").cast("double").alias("cost_value"))

    return _run_upserting(spark, totals, finish, table, ["entity", "week", "cost_type", "cost_center"],
                          checkpoint, POSTING_TOTALS, available_now)
