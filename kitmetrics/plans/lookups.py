"""Lookups behind the report selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Business weeks offered for selection.
FIRST_WEEK, LAST_WEEK = "2025-W01", "2026-W52"


def week_list(week_calendar: DataFrame, week_from: str = FIRST_WEEK,
              week_to: str = LAST_WEEK) -> DataFrame:
    """Distinct calendar weeks in the range (inclusive, compared as text), ascending."""
    return (
        week_calendar.where(F.col("week").between(week_from, week_to))
        .select("week").distinct().orderBy("week")
    )


def active_inventory_items(inventory_items: DataFrame, status_id: int = 10) -> DataFrame:
    """Ids and codes of inventory items with the active status that are not deleted."""
    return inventory_items.where(
        (F.col("status_id") == status_id) & (F.col("line_del") == 0)
    ).select("item_id", "item_code")


WEEK_LIST_SQL = """
select distinct week from week_calendar where week between '2025-W01' and '2026-W52' order by week
"""
