"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import decimal
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from kitmetrics.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kitmetrics-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return decimal.Decimal(str(value))
    if name in ("long", "integer"):
        return int(value)
    if name == "double":
        return float(value)
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A small input table with the declared schema; unnamed columns are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Rows as plain tuples (optionally a subset of columns), sorted for comparison."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple(
        (x is None, str(x)) for x in t))
