"""Sums and latest values along an order, without one task holding a whole key.

A key such as an entity has few values and very many rows. So its rows are cut into
buckets along the order. Each bucket is sorted by itself, and what a bucket needs from
the earlier ones is carried over in a table with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
BEFORE = "_before"


def _earlier(keys: Sequence[str], *order: str | Column) -> Window:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def sums_before(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                measures: Sequence[str]) -> DataFrame:
    """``rows`` with ``<measure>_before``: its sum over the key's rows that come earlier in ``order``.

    ``bucket`` must not fall along ``order``. Keys and bucket must not be NULL.
    """
    totals = rows.groupBy(*keys, bucket).agg(*(F.sum(m).alias(m) for m in measures))
    carried = totals.select(*keys, bucket, *(
        F.coalesce(F.sum(m).over(_earlier(keys, bucket)), F.lit(0)).alias(f"_{m}") for m in measures))
    inside = rows.select("*", *(
        F.coalesce(F.sum(m).over(_earlier([*keys, bucket], *order)), F.lit(0)).alias(m + BEFORE)
        for m in measures))
    return inside.join(carried, [*keys, bucket]).withColumns(
        {m + BEFORE: F.col(m + BEFORE) + F.col(f"_{m}") for m in measures}).drop(*(f"_{m}" for m in measures))


def latest_before(rows: DataFrame, row_time: str, states: DataFrame, state_time: str,
                  keys: Sequence[str], bucket_hours: int = 24) -> DataFrame:
    """``rows`` with ``state``: the key's latest row of ``states`` at or before ``row_time``, or NULL.

    ``states`` has at most one row per key and time. Keys and times must not be NULL.
    """
    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (bucket_hours * MICROS_PER_HOUR))

    known = states.select(*keys, F.col(state_time).alias("_time"), bucket(state_time).alias("_bucket"),
                          F.struct(*states.columns).alias("_state"))
    asking = rows.select(*keys, F.col(row_time).alias("_time"), bucket(row_time).alias("_bucket"),
                         F.struct(*rows.columns).alias("_row"))
    events = known.unionByName(asking, allowMissingColumns=True)

    last_of_bucket = events.groupBy(*keys, "_bucket").agg(F.max_by(
        "_state", F.when(F.col("_state").isNotNull(), F.col("_time"))).alias("_last"))
    carried = last_of_bucket.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(
        _earlier(keys, "_bucket")).alias("_carried"))
    # a state counts for rows of the same moment, so it comes first
    upto = Window.partitionBy(*keys, "_bucket").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_found", F.last("_state", ignorenulls=True).over(upto)).where(
        F.col("_row").isNotNull())
    return found.join(carried, [*keys, "_bucket"]).select(
        "_row.*", F.coalesce("_found", "_carried").alias("state"))
