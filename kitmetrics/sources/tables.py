"""Table loading.

A table is read from ``<base>/<name>.parquet`` (a file or a folder of part
files) with its declared schema, so that Parquet column pruning and filter
pushdown apply and the output types of every report are known up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitmetrics.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_many(spark: SparkSession, base: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several input tables; returns them in the order asked for."""
    return tuple(load(spark, base, n) for n in names)
