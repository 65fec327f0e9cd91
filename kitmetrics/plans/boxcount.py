"""Box and kit counts: three counting systems reconciled against the baseline (EDW)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import COUNT_SOURCES, MAIN_ENTITIES, domain_position, gap, signed_label

BOX_COUNT_COLUMNS = [
    "source", "week", "entity", "recipe_family", "box_plan", "number_of_recipes", "box_size",
    "dc", "kit_count", "box_count",
]
KIT_COUNT_COLUMNS = [
    "week", "entity", "slot", "recipe_family", "box_plan", "number_of_recipes", "box_size",
    "dc", "kit_count",
]
BASELINE = COUNT_SOURCES[0]


def box_count_lines(box_counts: DataFrame) -> DataFrame:
    """All box-count rows of the counting systems, as stored."""
    return box_counts.select(*BOX_COUNT_COLUMNS)


def kit_count_lines(slot_orders: DataFrame) -> DataFrame:
    """All ordered-kit rows, as stored."""
    return slot_orders.select(*KIT_COUNT_COLUMNS)


def box_count_reconciliation(box_counts: DataFrame) -> DataFrame:
    """Boxes per counting system per week and entity, and each system's gap to the baseline.

    An absent system counts 0. Entities keep their stored label; AU, AO, NZ
    sort first in that order, any other entity last.
    """
    per_source = [
        F.coalesce(F.sum(F.when(F.col("source") == s, F.col("box_count"))),
                   F.lit(0).cast("long")).alias(s.lower())
        for s in COUNT_SOURCES
    ]
    wide = box_counts.groupBy("week", "entity").agg(*per_source)
    base = F.col(BASELINE.lower())
    return wide.select(
        "week", "entity", domain_position("entity", MAIN_ENTITIES).alias("sort_no"),
        *[F.col(s.lower()) for s in COUNT_SOURCES],
        *[(F.col(s.lower()) - base).alias(f"{s.lower()}_minus_{BASELINE.lower()}")
          for s in COUNT_SOURCES[1:]],
    ).orderBy("week", F.col("sort_no").asc_nulls_last(), "entity")


def _trend_cells(chart: bool):
    cells = []
    for e in MAIN_ENTITIES:
        for s in COUNT_SOURCES:
            total = F.sum(
                F.when((F.col("entity") == e) & (F.col("source") == s), F.col("box_count"))
            )
            value = gap(total) if chart else F.coalesce(total, F.lit(0).cast("long"))
            cells.append(value.cast("long").alias(f"{e.lower()}_{s.lower()}"))
    return cells


def box_count_trend(box_counts: DataFrame) -> DataFrame:
    """Weekly boxes with one column per main entity and counting system (0 when none)."""
    return box_counts.groupBy("week").agg(*_trend_cells(chart=False)).orderBy("week")


def box_count_trend_chart(box_counts: DataFrame) -> DataFrame:
    """As ``box_count_trend`` for a line chart: 0, negative or missing values are NULL gaps."""
    return box_counts.groupBy("week").agg(*_trend_cells(chart=True)).orderBy("week")


def box_count_source_gaps(box_counts: DataFrame) -> DataFrame:
    """Weeks and entities where a counting system differs from the baseline, largest gap first."""
    rec = box_count_reconciliation(box_counts)
    others = COUNT_SOURCES[1:]
    items = F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s.lower()).alias("source_boxes")) for s in others
    ])
    rows = rec.select("week", "entity", F.col(BASELINE.lower()).alias("edw"),
                      F.explode(items).alias("_s")).select(
        "week", "entity", "_s.source", "edw", "_s.source_boxes"
    )
    rows = rows.withColumn("gap", F.col("source_boxes") - F.col("edw")).where(F.col("gap") != 0)
    return rows.select(
        "week", "entity", "source", "edw", "source_boxes", "gap",
        F.try_divide(100.0 * F.col("gap").cast("double"), F.col("edw").cast("double")).alias("gap_pct"),
    ).orderBy(F.abs("gap").desc(), "week", "entity", "source")


def box_count_moving_average(box_counts: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean of baseline boxes over this and up to ``weeks - 1`` earlier counted weeks.

    The window runs over weekly totals of one entity (one row per week).
    """
    weekly = box_counts.where(F.col("source") == BASELINE).groupBy("entity", "week").agg(
        F.sum("box_count").cast("long").alias("boxes")
    )
    w = Window.partitionBy("entity").orderBy("week").rowsBetween(-(weeks - 1), 0)
    return weekly.withColumn("avg_4w", F.avg("boxes").over(w))


def box_count_labels(box_counts: DataFrame) -> DataFrame:
    """Box counts as text; systems other than the baseline with their signed difference from it."""
    counts = box_count_reconciliation(box_counts)
    base = BASELINE.lower()
    return counts.select(
        "week", "entity", F.format_number(base, 0).alias(base),
        *[F.concat(F.format_number(s, 0), F.lit(" ("), signed_label(f"{s}_minus_{base}"), F.lit(")")).alias(s)
          for s in (x.lower() for x in COUNT_SOURCES[1:])])


BOX_COUNT_RECONCILIATION_SQL = """
select week, entity,
  case entity when 'AU' then 1 when 'AO' then 2 when 'NZ' then 3 end::int as sort_no,
  coalesce(sum(box_count) filter (where source = 'EDW'), 0)::bigint as edw,
  coalesce(sum(box_count) filter (where source = 'FACT'), 0)::bigint as fact,
  coalesce(sum(box_count) filter (where source = 'ANZ'), 0)::bigint as anz,
  (coalesce(sum(box_count) filter (where source = 'FACT'), 0)
   - coalesce(sum(box_count) filter (where source = 'EDW'), 0))::bigint as fact_minus_edw,
  (coalesce(sum(box_count) filter (where source = 'ANZ'), 0)
   - coalesce(sum(box_count) filter (where source = 'EDW'), 0))::bigint as anz_minus_edw
from box_counts group by all
"""

BOX_COUNT_MOVING_AVERAGE_SQL = """
with w as (select entity, week, sum(box_count)::bigint boxes from box_counts
           where source = 'EDW' group by all)
select entity, week, boxes,
  avg(boxes) over (partition by entity order by week rows between 3 preceding and current row)
    as avg_4w
from w
"""

BOX_COUNT_TREND_SQL = """
select week,
  coalesce(sum(box_count) filter (where entity = 'AU' and source = 'EDW'), 0)::bigint au_edw,
  coalesce(sum(box_count) filter (where entity = 'AU' and source = 'FACT'), 0)::bigint au_fact,
  coalesce(sum(box_count) filter (where entity = 'AU' and source = 'ANZ'), 0)::bigint au_anz,
  coalesce(sum(box_count) filter (where entity = 'AO' and source = 'EDW'), 0)::bigint ao_edw,
  coalesce(sum(box_count) filter (where entity = 'AO' and source = 'FACT'), 0)::bigint ao_fact,
  coalesce(sum(box_count) filter (where entity = 'AO' and source = 'ANZ'), 0)::bigint ao_anz,
  coalesce(sum(box_count) filter (where entity = 'NZ' and source = 'EDW'), 0)::bigint nz_edw,
  coalesce(sum(box_count) filter (where entity = 'NZ' and source = 'FACT'), 0)::bigint nz_fact,
  coalesce(sum(box_count) filter (where entity = 'NZ' and source = 'ANZ'), 0)::bigint nz_anz
from box_counts group by week order by week
"""
