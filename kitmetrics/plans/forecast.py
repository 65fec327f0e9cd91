"""Forecast cost and forecast data-quality reports.

Inputs are ``forecast_lines`` (one forecast line per version, week, entity,
dc, slot, size, SKU and supplier) and ``forecast_issues`` (supplier-split and
replaced-price findings). Every report is grouped by week and entity as well,
so one job covers the whole history; values are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import (
    BASE_VERSION,
    MAIN_ENTITIES,
    OTHER_VERSION,
    compact_money,
    div_or_null,
    gap,
    round_half_even_long,
    sum0_double,
    sum_double,
    truncate_long,
)
from kitmetrics.operators.shaping import domain_totals, explode_domain

EXTRACT_COLUMNS = [
    "slot", "recipe_title", "recipe_size", "recipe_id", "sku_code", "sku_name",
    "sku_picks_per_recipe", "sku_unit_cost", "supplier_name", "supplier_code",
    "supplier_split", "recipe_forecast_quantity", "forecast_sku_quantity",
    "forecast_total_cost", "forecast_kitcount", "dc", "version", "entity", "week",
]

PRICE_ERROR_COLUMNS = [
    "version", "week", "entity", "dc", "sku_code", "sku_name", "supplier_code",
    "supplier_name", "dc_price", "nation_price", "period_avg_price", "applied_price",
    "line_count", "forecast_sku_quantity", "total_costs",
]


def forecast_line_extract(
    forecast_lines: DataFrame, version: str = "v3", week: str = "2025-W20", entity: str = "AU"
) -> DataFrame:
    """Forecast lines of one version, week and entity (exact match), as stored."""
    return forecast_lines.where(
        (F.col("version") == version) & (F.col("week") == week) & (F.col("entity") == entity)
    ).select(*EXTRACT_COLUMNS)


def forecast_cost_totals(forecast_lines: DataFrame) -> DataFrame:
    """Total forecast cost per version, entity and week over the whole history."""
    return forecast_lines.groupBy("version", "entity", "week").agg(
        sum_double("forecast_total_cost").alias("forecast_total_cost")
    )


def _by_main_entity(df: DataFrame, keys: list[str], measure: str, value_name: str) -> DataFrame:
    """Exactly one row per key and main entity: sum, 0 when absent, truncated."""
    wide = domain_totals(df, keys, "entity", MAIN_ENTITIES, measure)
    return explode_domain(
        wide, keys, "entity", MAIN_ENTITIES, value_name,
        value_of=lambda c: F.coalesce(truncate_long(c), F.lit(0).cast("long")),
    ).withColumn("sort_no", F.col("sort_no").cast("int"))


def forecast_cost_by_entity(forecast_lines: DataFrame) -> DataFrame:
    """Forecast cost per version and week for AU, AO and NZ; missing entities are 0.

    Other entities are ignored; values are truncated to whole dollars.
    """
    return _by_main_entity(
        forecast_lines, ["version", "week"], "forecast_total_cost", "total_cost"
    )


def forecast_cost_trend(forecast_lines: DataFrame) -> DataFrame:
    """Weekly forecast cost per version with a column per main entity.

    Values are truncated to whole dollars; 0 or negative values become NULL so
    that a trend chart shows a gap there. Ordered by week.
    """
    wide = domain_totals(
        forecast_lines, ["version", "week"], "entity", MAIN_ENTITIES, "forecast_total_cost"
    )
    return wide.select(
        "version", "week",
        *[gap(F.coalesce(truncate_long(e.lower()), F.lit(0).cast("long"))).alias(e.lower())
          for e in MAIN_ENTITIES],
    ).orderBy("week", "version")


def split_error_trend(forecast_issues: DataFrame) -> DataFrame:
    """Weekly supplier-split error counts per version with a column per main entity.

    An entity without errors over all weeks of a version is NULL in every row
    of that version, and any remaining 0 or negative value is NULL too.
    """
    splits = forecast_issues.where(F.col("issue_type") == "split")
    wide = domain_totals(splits, ["version", "week"], "entity", MAIN_ENTITIES, "count_error")
    per_version = Window.partitionBy("version")
    cols = []
    for e in (x.lower() for x in MAIN_ENTITIES):
        value = F.coalesce(F.col(e), F.lit(0).cast("long"))
        shown = F.sum(value).over(per_version) > 0
        cols.append(F.when(shown, gap(value)).cast("long").alias(e))
    return wide.select("version", "week", *cols)


def price_error_lines(forecast_issues: DataFrame) -> DataFrame:
    """Replaced-price findings, all versions, weeks and entities, sorted for review."""
    order = ["version", "week", "entity", "sku_code", "sku_name", "supplier_code",
             "supplier_name", "dc"]
    return (
        forecast_issues.where(F.col("issue_type") == "price")
        .select(*PRICE_ERROR_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
    )


def price_error_by_entity(forecast_issues: DataFrame) -> DataFrame:
    """Replaced-price cost per version and week for AU, AO, NZ (0 when absent).

    Only versions and weeks that have price findings get rows.
    """
    prices = forecast_issues.where(F.col("issue_type") == "price")
    return _by_main_entity(prices, ["version", "week"], "total_costs", "total_costs")


def price_error_trend(forecast_issues: DataFrame) -> DataFrame:
    """Weekly replaced-price cost per version and main entity, rounded half-even."""
    prices = forecast_issues.where(
        (F.col("issue_type") == "price") & F.col("entity").isin(*MAIN_ENTITIES)
    )
    return prices.groupBy("version", "entity", "week").agg(
        round_half_even_long(F.coalesce(F.sum("total_costs"), F.lit(0))).alias("total_costs")
    )


def price_error_share(forecast_lines: DataFrame, forecast_issues: DataFrame) -> DataFrame:
    """Share of forecast cost carried by replaced-price lines per version, entity and week."""
    totals = forecast_lines.groupBy("version", "entity", "week").agg(
        F.sum("forecast_total_cost").alias("_cost")
    )
    replaced = (
        forecast_issues.where(F.col("issue_type") == "price")
        .groupBy("version", "entity", "week")
        .agg(F.sum("total_costs").alias("_replaced"))
    )
    joined = totals.join(replaced, ["version", "entity", "week"], "left")
    return joined.select(
        "version", "entity", "week",
        F.col("_cost").cast("double").alias("forecast_cost"),
        F.coalesce(F.col("_replaced").cast("double"), F.lit(0.0)).alias("replaced_cost"),
        div_or_null(F.coalesce(F.col("_replaced"), F.lit(0)), "_cost").alias("share"),
    )


def compact_money_labels(forecast_lines: DataFrame) -> DataFrame:
    """Forecast cost totals with the compact money label shown on review cards."""
    return forecast_cost_totals(forecast_lines).withColumn(
        "label", compact_money("forecast_total_cost")
    )


def sku_cost_share_top(forecast_lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` SKUs by forecast cost per version, week and entity, with their share.

    Ranking is by cost descending, ties by SKU code. The window runs over SKU
    totals (one row per SKU of a version, week and entity), not over lines.
    """
    keys = ["version", "week", "entity"]
    per_sku = (
        forecast_lines.groupBy(*keys, "sku_code")
        .agg(F.sum("forecast_total_cost").alias("_cost"))
        .where(F.col("_cost").isNotNull())
    )
    group = Window.partitionBy(*keys)
    ranked = per_sku.select(
        *keys, "sku_code", "_cost",
        F.sum("_cost").over(group).alias("_total"),
        F.row_number().over(group.orderBy(F.desc("_cost"), F.asc("sku_code"))).alias("rank"),
    ).where(F.col("rank") <= top)
    return ranked.select(
        *keys, F.col("rank").cast("int"), "sku_code",
        F.col("_cost").cast("double").alias("cost"),
        div_or_null("_cost", "_total").alias("share"),
    )


def sku_unit_cost_week_change(forecast_lines: DataFrame) -> DataFrame:
    """Week-over-week change of each SKU's forecast unit cost per version and entity."""
    keys = ["version", "entity", "sku_code"]
    both = F.col("forecast_total_cost").isNotNull() & F.col("forecast_sku_quantity").isNotNull()
    weekly = forecast_lines.groupBy(*keys, "week").agg(
        div_or_null(
            F.sum(F.when(both, F.col("forecast_total_cost"))),
            F.sum(F.when(both, F.col("forecast_sku_quantity"))),
        ).alias("unit_cost")
    )
    w = Window.partitionBy(*keys).orderBy("week")
    with_prev = weekly.select(
        *keys, "week", "unit_cost",
        F.lag("week").over(w).alias("prev_week"),
        F.lag("unit_cost").over(w).alias("prev_unit_cost"),
    )
    return with_prev.withColumn(
        "change_pct",
        100.0 * div_or_null(F.col("unit_cost") - F.col("prev_unit_cost"), "prev_unit_cost"),
    )


def late_rows_by_week(forecast_lines: DataFrame, week_calendar: DataFrame) -> DataFrame:
    """Forecast lines per week, and how many were loaded 14 days or more after the week began.

    A week begins on its earliest calendar day (00:00 UTC). The comparison is
    done in epoch seconds, so it does not depend on the session time zone.
    """
    starts = week_calendar.groupBy("week").agg(F.min("day").alias("_start"))
    late_after = (F.unix_date(F.col("_start")).cast("long") + 14) * 86400
    lines = forecast_lines.select("week", "loaded_at").join(starts, "week", "left")
    return lines.groupBy("week").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(
            F.when(F.col("_start").isNull(), F.lit(None))
            .when(F.unix_seconds("loaded_at") >= late_after, F.lit(1))
            .otherwise(F.lit(0))
        ).cast("long").alias("late_rows"),
    )


def forecast_cost_bridge(forecast_lines: DataFrame) -> DataFrame:
    """What changes a week's forecast cost from v2 to v3: SKUs added and removed, quantity, price.

    ``other_effect`` holds SKUs in both versions of which one has no quantity.
    """
    lines = forecast_lines.where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION)
        & F.col("forecast_sku_quantity").isNotNull() & F.col("forecast_total_cost").isNotNull())
    cells = []
    for v in (BASE_VERSION, OTHER_VERSION):
        of = F.col("version") == v
        cells += [F.count_if(of).alias(f"n_{v}"),
                  F.sum(F.when(of, F.col("forecast_sku_quantity"))).cast("double").alias(f"q_{v}"),
                  sum0_double(F.when(of, F.col("forecast_total_cost"))).alias(f"c_{v}")]
    skus = lines.groupBy("week", "entity", "sku_code").agg(*cells)
    (n2, q2, c2), (n3, q3, c3) = ([F.col(f"{x}_{v}") for x in "nqc"] for v in (BASE_VERSION, OTHER_VERSION))
    both = (n2 > 0) & (n3 > 0)
    priced = both & (q2 != 0) & (q3 != 0)
    old_price = div_or_null(c2, q2)
    effects = {
        "added": F.when(n2 == 0, c3),
        "removed": F.when(n3 == 0, -c2),
        "quantity_effect": F.when(priced, (q3 - q2) * old_price),
        "price_effect": F.when(priced, c3 - q3 * old_price),
        "other_effect": F.when(both & ~priced, c3 - c2),
    }
    return skus.groupBy("week", "entity").agg(
        F.sum(c2).alias("cost_v2"), *[sum0_double(x).alias(name) for name, x in effects.items()],
        F.sum(c3).alias("cost_v3"))


FORECAST_COST_TOTALS_SQL = """
select version, entity, week, sum(forecast_total_cost)::double as forecast_total_cost
from forecast_lines group by all
"""

FORECAST_COST_BY_ENTITY_SQL = """
with vw as (select distinct version, week from forecast_lines),
d(entity, sort_no) as (values ('AU', 1), ('AO', 2), ('NZ', 3)),
s as (select version, week, entity, sum(forecast_total_cost) c from forecast_lines group by all)
select vw.version, vw.week, d.entity, d.sort_no::int as sort_no,
       coalesce(trunc(s.c), 0)::bigint as total_cost
from vw cross join d left join s using (version, week, entity)
"""

FORECAST_COST_TREND_SQL = """
with s as (select version, week, entity, sum(forecast_total_cost) c from forecast_lines group by all),
vw as (select distinct version, week from forecast_lines)
select vw.version, vw.week,
  (select case when coalesce(trunc(sum(c)), 0) > 0 then trunc(sum(c))::bigint end from s
    where s.version = vw.version and s.week = vw.week and s.entity = 'AU') as au,
  (select case when coalesce(trunc(sum(c)), 0) > 0 then trunc(sum(c))::bigint end from s
    where s.version = vw.version and s.week = vw.week and s.entity = 'AO') as ao,
  (select case when coalesce(trunc(sum(c)), 0) > 0 then trunc(sum(c))::bigint end from s
    where s.version = vw.version and s.week = vw.week and s.entity = 'NZ') as nz
from vw order by vw.week
"""

PRICE_ERROR_LINES_SQL = """
select version, week, entity, dc, sku_code, sku_name, supplier_code, supplier_name, dc_price,
  nation_price, period_avg_price, applied_price, line_count, forecast_sku_quantity, total_costs
from forecast_issues where issue_type = 'price'
order by version, week, entity, sku_code, sku_name, supplier_code, supplier_name, dc nulls last
"""

PRICE_ERROR_TREND_SQL = """
select version, entity, week, round_even(coalesce(sum(total_costs), 0), 0)::bigint as total_costs
from forecast_issues
where issue_type = 'price' and entity in ('AU', 'AO', 'NZ')
group by all
"""

SKU_COST_SHARE_TOP_SQL = """
with c as (
  select version, week, entity, sku_code, sum(forecast_total_cost) cost
  from forecast_lines group by all having sum(forecast_total_cost) is not null),
r as (
  select *, sum(cost) over (partition by version, week, entity) total,
    row_number() over (partition by version, week, entity order by cost desc, sku_code) rk
  from c)
select version, week, entity, rk::int as rank, sku_code, cost::double as cost,
  case when total = 0 then null else cost::double / total::double end as share
from r where rk <= 10
"""

SPLIT_ERROR_TREND_SQL = """
with s as (select * from forecast_issues where issue_type = 'split'),
w as (select version, week,
        coalesce(sum(count_error) filter (where entity = 'AU'), 0) au,
        coalesce(sum(count_error) filter (where entity = 'AO'), 0) ao,
        coalesce(sum(count_error) filter (where entity = 'NZ'), 0) nz
      from s group by all),
t as (select *, sum(au) over (partition by version) tau, sum(ao) over (partition by version) tao,
        sum(nz) over (partition by version) tnz from w)
select version, week,
  case when tau > 0 and au > 0 then au end::bigint as au,
  case when tao > 0 and ao > 0 then ao end::bigint as ao,
  case when tnz > 0 and nz > 0 then nz end::bigint as nz
from t
"""

PRICE_ERROR_BY_ENTITY_SQL = """
with p as (select * from forecast_issues where issue_type = 'price'),
vw as (select distinct version, week from p),
d(entity, sort_no) as (values ('AU', 1), ('AO', 2), ('NZ', 3)),
s as (select version, week, entity, sum(total_costs) c from p group by all)
select vw.version, vw.week, d.entity, d.sort_no::int as sort_no,
  coalesce(trunc(s.c), 0)::bigint as total_costs
from vw cross join d left join s using (version, week, entity)
"""

LATE_ROWS_BY_WEEK_SQL = """
with c as (select week, min(day) start from week_calendar group by week)
select f.week, count(*)::bigint as row_count,
  case when any_value(c.start) is null then null
       else sum(case when epoch(f.loaded_at) >= epoch(c.start::timestamp) + 14 * 86400
                     then 1 else 0 end) end::bigint as late_rows
from forecast_lines f left join c using (week) group by f.week
"""

FORECAST_COST_BRIDGE_SQL = """
with s as (
  select week, entity, sku_code,
    count(*) filter (version = 'v2') as n2, count(*) filter (version = 'v3') as n3,
    coalesce(sum(forecast_sku_quantity) filter (version = 'v2'), 0)::double as q2,
    coalesce(sum(forecast_sku_quantity) filter (version = 'v3'), 0)::double as q3,
    coalesce(sum(forecast_total_cost) filter (version = 'v2'), 0)::double as c2,
    coalesce(sum(forecast_total_cost) filter (version = 'v3'), 0)::double as c3
  from forecast_lines
  where version in ('v2', 'v3') and forecast_sku_quantity is not null and forecast_total_cost is not null
  group by all),
k as (select *, case when n2 = 0 then 'added' when n3 = 0 then 'removed'
                     when q2 <> 0 and q3 <> 0 then 'priced' else 'other' end as kind from s)
select week, entity, sum(c2) as cost_v2,
  coalesce(sum(c3) filter (kind = 'added'), 0) as added,
  coalesce(-sum(c2) filter (kind = 'removed'), 0) as removed,
  coalesce(sum((q3 - q2) * c2 / q2) filter (kind = 'priced'), 0) as quantity_effect,
  coalesce(sum(q3 * (c3 / q3 - c2 / q2)) filter (kind = 'priced'), 0) as price_effect,
  coalesce(sum(c3 - c2) filter (kind = 'other'), 0) as other_effect, sum(c3) as cost_v3
from k group by all
"""
