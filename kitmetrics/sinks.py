"""Writing report tables and upserting into them.

Tables are Parquet folders. Report tables are partitioned by week (and entity
where the report has one). A full rebuild replaces the whole table; a rebuild of
some partitions replaces exactly those, by dynamic partition overwrite.

Merges and upserts read the partitions that they replace. The merged rows are
first written beside the table, in ``<table>_staged``, and then over the
partitions. If a run stops in between, the next one writes the staged rows again
before it does anything else, so no row is lost. Rows of a stop while staging are
left out: the table was not touched yet. A partition that loses its last
row keeps one row marked as removed, which ``read_table`` leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REMOVED = "_removed"
#: Tasks, at most, that the rows of one partition value go to when equal rows are dropped.
SHARES = 16


def partition_columns(df: DataFrame) -> list[str]:
    """week, then entity, when the frame has them."""
    return [c for c in ("week", "entity") if c in df.columns]


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with data files or partitions in it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(
        not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(folder))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                whole: bool = False, rebalance: bool = True) -> None:
    """Write ``df`` at ``path``, over the partitions it holds or, if ``whole``, over the table.

    Rows are gathered by partition value, so that each partition gets few files,
    and Spark splits what is larger than its advised partition size. Without
    ``rebalance``, ``df`` must come so gathered.
    """
    parts = list(partition_by if partition_by is not None else partition_columns(df))
    if parts:
        ((df.hint("rebalance", *parts) if rebalance else df).write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if whole else "dynamic")
         .partitionBy(*parts).parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)


def _marked(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add(REMOVED, "boolean")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its own schema and column order."""
    rows = spark.read.schema(_marked(schema)).parquet(path)
    return rows.where(F.col(REMOVED).isNull()).select(*schema.fieldNames())


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_by``, ties broken by the other columns."""
    others = [c for c in df.columns if c not in key and c != order_by]
    picked = df.groupBy(*key).agg(F.max(F.struct(order_by, *others)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in [order_by, *others]]).select(
        *df.columns
    )


def finish_replacement(spark: SparkSession, path: str, partition_by: Sequence[str],
                       schema: StructType) -> None:
    """Write the staged rows of a replacement over their partitions, if there are any."""
    staged = f"{path}_staged"
    # without this file the run stopped while it staged, and the table still has all its rows
    if not table_exists(spark, staged) or not _exists(spark, f"{staged}/_SUCCESS"):
        return
    rows = spark.read.schema(_marked(schema)).parquet(staged)
    if not rows.isEmpty():
        write_table(rows, path, partition_by)
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staged)


def _replace(spark: SparkSession, rows: DataFrame, touched: DataFrame, path: str,
             partition_by: Sequence[str], schema: StructType) -> None:
    """Make ``rows`` the content of the ``touched`` partitions."""
    emptied = touched.join(rows.select(*partition_by).distinct(), list(partition_by), "left_anti")
    marked = rows.withColumn(REMOVED, F.lit(None).cast("boolean")).unionByName(
        emptied.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    marked.write.mode("overwrite").parquet(f"{path}_staged")
    finish_replacement(spark, path, partition_by, schema)


def clear_partitions(spark: SparkSession, path: str, touched: DataFrame, schema: StructType) -> None:
    """Empty those partitions of the table at ``path`` that ``touched``, a short list, names."""
    if not table_exists(spark, path):
        return
    stored = read_table(spark, path, schema).select(*touched.columns).distinct()
    found = stored.join(F.broadcast(touched), touched.columns, "left_semi")
    keys = spark.createDataFrame(found.collect(), found.schema).withColumn(REMOVED, F.lit(True))
    write_table(spark.createDataFrame([], schema).unionByName(keys, allowMissingColumns=True),
                path, touched.columns)


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str],
           partition_by: Sequence[str], schema: StructType, order_by: str | None = None,
           rebalance: bool = True) -> None:
    """Replace the rows of ``batch``'s keys in the table at ``path`` and add new ones.

    ``batch`` must hold one row per key. With ``order_by`` the row with the greatest
    value stays, so loading an old file again brings no old values back; without it
    the batch's row does. Only the partitions holding a batch row, or an old row of a
    batch key, are read and rewritten. ``rebalance`` is for a new table, as in ``write_table``.
    """
    finish_replacement(spark, path, partition_by, schema)
    batch = batch.select(*schema.fieldNames())
    if not table_exists(spark, path):
        write_table(batch, path, partition_by, rebalance=rebalance)
        return
    existing = read_table(spark, path, schema)
    keys = batch.select(*key)
    touched = (
        batch.select(*partition_by)
        .unionByName(existing.join(keys, list(key), "left_semi").select(*partition_by))
        .distinct()
    )
    affected = existing.join(touched, list(partition_by), "left_semi")
    if order_by:
        merged = latest_per_key(affected.unionByName(batch), key, order_by)
    else:
        merged = affected.join(keys, list(key), "left_anti").unionByName(batch)
    _replace(spark, merged, touched, path, partition_by, schema)


def gathered(df: DataFrame, partition_by: Sequence[str], key: Sequence[str]) -> DataFrame:
    """``df`` with rows of a partition value in few tasks, and those of a ``key`` in one.

    Steps that group by ``partition_by``, the new column ``_share`` and ``key`` shuffle nothing.
    """
    share = F.pmod(F.xxhash64(*key), F.lit(SHARES))
    return df.withColumn("_share", share).repartition(*partition_by, "_share")


def merge_distinct(spark: SparkSession, batch: DataFrame, path: str,
                   partition_by: Sequence[str], schema: StructType) -> None:
    """Add ``batch`` to the table at ``path`` keeping each fully equal row once."""
    finish_replacement(spark, path, partition_by, schema)
    batch = batch.select(*schema.fieldNames())
    if not table_exists(spark, path):
        distinct = gathered(batch, partition_by, batch.columns).distinct().drop("_share")
        write_table(distinct, path, partition_by, rebalance=False)
        return
    touched = batch.select(*partition_by).distinct()
    existing = read_table(spark, path, schema).join(touched, list(partition_by), "left_semi")
    _replace(spark, existing.unionByName(batch).distinct(), touched, path, partition_by, schema)


def rows_per_week(spark: SparkSession, report: str, path: str, schema: StructType) -> DataFrame:
    """(report, week, row_count) of a written report table; nothing when it has no week."""
    if "week" not in schema.fieldNames():
        return spark.createDataFrame([], "report string, week string, row_count bigint")
    counts = read_table(spark, path, schema).groupBy("week").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    return counts.select(F.lit(report).alias("report"), "week", "row_count")
