"""Cost per kit: slot, tag and type views, v2/v3 comparison matrices and SKU drill-downs.

``forecast_kitcount`` repeats a slot-size-dc kit count on each of its lines,
so kit counts are first averaged per dc and then summed over dcs. Cost-per-kit
contributions are additive and are summed as decimals, so that equal sums
compare equal when rows are deduplicated.

All aggregation happens before any join: the tag map and the kit counts are
joined to aggregated rows, never to forecast lines, which keeps the joins
small however large the forecast gets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import (
    BASE_VERSION,
    OTHER_VERSION,
    as_double,
    div0,
    div_or_null,
    money_label,
    relative_change,
    signed_percent_label,
    size_label,
)
from kitmetrics.operators.shaping import select_values, share_of_group, version_size_matrix
from kitmetrics.plans.production import production_kits

SLOT_KEYS = ["version", "week", "entity", "slot", "recipe_size"]
NOT_MAPPED = "not mapped"


GRAIN_KEYS = SLOT_KEYS + ["dc", "recipe_title", "primary_tag", "product_type"]


def slot_grain(forecast_lines: DataFrame) -> DataFrame:
    """Forecast lines combined per slot, size, dc, title, tag and type.

    Carries the cost-per-kit sums and the sum and count of the repeated kit
    count, from which both the kit counts and the cost-per-kit views are
    derived. Reports that need both read the lines once: the two branches
    share this aggregate's exchange.
    """
    return forecast_lines.groupBy(*GRAIN_KEYS).agg(
        F.sum("cpk").alias("cpk"),
        F.sum("cpk_primary_tag").alias("cpk_primary_tag"),
        F.sum("cpk_product_type").alias("cpk_product_type"),
        F.sum("forecast_kitcount").alias("_k_sum"),
        F.count("forecast_kitcount").alias("_k_n"),
    )


def _kit_counts_from_grain(grain: DataFrame) -> DataFrame:
    per_dc = grain.groupBy(*SLOT_KEYS, "dc").agg(
        F.try_divide(F.sum("_k_sum").cast("double"), F.sum("_k_n").cast("double")).alias("_avg")
    )
    return per_dc.groupBy(*SLOT_KEYS).agg(F.sum("_avg").cast("double").alias("kitcount"))


def slot_kit_counts(forecast_lines: DataFrame) -> DataFrame:
    """Forecast kits per version, week, entity, slot and size.

    The repeated per-dc count is averaged per dc (NULL dc is its own dc), then
    the averages are summed over dcs.
    """
    return _kit_counts_from_grain(slot_grain(forecast_lines))


def tag_map(slot_tags: DataFrame) -> DataFrame:
    """Distinct (entity, week, slot, tag, type) of mapped slots.

    Rows with a NULL or 'not mapped' tag are dropped. A slot with two types
    keeps both rows, so joins on (entity, week, slot) count it twice.
    """
    return (
        slot_tags.where(F.col("primary_tag").isNotNull() & (F.col("primary_tag") != NOT_MAPPED))
        .select("entity", "week", "slot", "primary_tag", "product_type")
        .distinct()
    )


def _cpk_by_slot_exact(forecast_lines: DataFrame) -> DataFrame:
    """cpk_by_slot with the decimal cpk sum and the numeric size kept.

    One scan: the lines are combined to the slot grain, clustered by slot and
    size, and the kit count is attached with windows instead of a self-join.
    Within a slot and size, each dc's average comes from a window over the
    dc, and the slot's kit count sums one average per dc. Those windows hold
    the grain rows of one slot and size: a few per title, tag, type and dc.
    """
    grain = slot_grain(forecast_lines).repartition(*SLOT_KEYS)
    by_dc = Window.partitionBy(*SLOT_KEYS, "dc")
    dc_avg = F.try_divide(F.sum("_k_sum").over(by_dc).cast("double"),
                          F.sum("_k_n").over(by_dc).cast("double"))
    first_of_dc = F.row_number().over(by_dc.orderBy("recipe_title", "primary_tag", "product_type")) == 1
    with_dc = grain.select(*GRAIN_KEYS, "cpk", F.when(first_of_dc, dc_avg).alias("_dc_avg"))
    keys = ["week", "entity", "version", "slot", "recipe_title", "recipe_size",
            "primary_tag", "product_type"]
    by_slot = Window.partitionBy(*SLOT_KEYS)
    rows = with_dc.select(
        *GRAIN_KEYS, "cpk", F.sum("_dc_avg").over(by_slot).alias("kitcount"))
    cpk = rows.groupBy(*keys).agg(F.sum("cpk").alias("cpk"), F.first("kitcount").alias("kitcount"))
    return cpk.select(
        "week", "entity", "version", "slot", "recipe_title", "recipe_size",
        size_label("recipe_size").alias("size_label"), "primary_tag", "product_type",
        "cpk", F.col("kitcount").cast("double").alias("kitcount"),
    )


def cpk_by_slot(forecast_lines: DataFrame) -> DataFrame:
    """Cost per kit per slot, title, size, version, tag and type, with the slot's kits."""
    return _cpk_by_slot_exact(forecast_lines).select(
        "week", "entity", "version", "slot", "recipe_title", "size_label", "primary_tag",
        "product_type", as_double("cpk").alias("cpk"), "kitcount",
    )


def _kits_by_map(grain: DataFrame, slot_tags: DataFrame, dim: str) -> DataFrame:
    """Slot kit counts summed per mapped ``dim`` (tag or type), size, version, entity, week."""
    mapped = _kit_counts_from_grain(grain).join(
        tag_map(slot_tags), ["entity", "week", "slot"], "inner"
    )
    return mapped.groupBy(dim, "recipe_size", "version", "entity", "week").agg(
        F.sum("kitcount").alias("kitcount")
    )


def cpk_by_tag(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """Cost per kit per primary tag, type, size and version, with the tag's kits.

    The tag's kit count comes from the slot tag map; every type row of a tag
    shows the whole tag's kits.
    """
    keys = ["week", "entity", "version", "primary_tag", "product_type", "recipe_size"]
    grain = slot_grain(forecast_lines)
    cpk = grain.groupBy(*keys).agg(F.sum("cpk_primary_tag").alias("_cpk"))
    kits = _kits_by_map(grain, slot_tags, "primary_tag")
    return cpk.join(
        kits, ["primary_tag", "recipe_size", "version", "entity", "week"], "left"
    ).select(
        "week", "entity", "version", "primary_tag", "product_type",
        size_label("recipe_size").alias("size_label"), as_double("_cpk").alias("cpk"),
        "kitcount",
    )


def cpk_by_type(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """Cost per kit per product type, size and version, with the type's kits from the tag map."""
    keys = ["week", "entity", "version", "product_type", "recipe_size"]
    grain = slot_grain(forecast_lines)
    cpk = grain.groupBy(*keys).agg(F.sum("cpk_product_type").alias("_cpk"))
    kits = _kits_by_map(grain, slot_tags, "product_type")
    return cpk.join(kits, ["product_type", "recipe_size", "version", "entity", "week"], "left").select(
        "week", "entity", "version", "product_type",
        size_label("recipe_size").alias("size_label"), as_double("_cpk").alias("cpk"), "kitcount",
    )


def _with_mix(df: DataFrame) -> DataFrame:
    """Add each row's share of the kits of its week, entity and version."""
    return df.withColumn("mix", share_of_group("kitcount", ["week", "entity", "version"]))


def cpk_slot_matrix(
    forecast_lines: DataFrame,
    slots: Iterable[int] | None = None,
    tags: Iterable[str] | None = None,
    types: Iterable[str] | None = None,
) -> DataFrame:
    """v2 against v3 per slot: cost per kit, kits and kit mix by size, with relative change.

    Rows with a NULL tag or type are left out (also when nothing is selected);
    a slot's titles are merged into one sorted label, equal rows are kept
    once, and mix is relative to the rows that remain.
    """
    rows = _cpk_by_slot_exact(forecast_lines).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION)
    )
    rows = select_values(rows, "primary_tag", tags)
    rows = select_values(rows, "product_type", types)
    if slots:
        rows = rows.where(F.col("slot").isin(list(slots)))
    slot_window = Window.partitionBy("week", "entity", "slot")
    merged = rows.withColumn(
        "recipe_title",
        F.array_join(F.array_sort(F.collect_set("recipe_title").over(slot_window)), " | "),
    ).distinct()
    return version_size_matrix(
        _with_mix(merged),
        ["week", "entity", "slot", "product_type", "recipe_title", "primary_tag"],
    )


def _lower_version_rows(df: DataFrame, not_null: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).withColumn("version", F.lower("version")).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION)
    )


def _order_by_comparison_kits(df: DataFrame) -> DataFrame:
    total = F.col("kits_2p_v3") + F.col("kits_3p_v3") + F.col("kits_4p_v3")
    return df.orderBy(total.desc())


def cpk_tag_matrix(
    forecast_lines: DataFrame,
    slot_tags: DataFrame,
    tags: Iterable[str] | None = None,
    types: Iterable[str] | None = None,
) -> DataFrame:
    """v2 against v3 per primary tag and type; largest v3 kits first.

    Version is lower-cased first, so 'V3' rows join 'v3'.
    """
    rows = _lower_version_rows(cpk_by_tag(forecast_lines, slot_tags),
                               ["primary_tag", "product_type"])
    rows = select_values(rows, "primary_tag", tags)
    rows = select_values(rows, "product_type", types)
    return _order_by_comparison_kits(
        version_size_matrix(_with_mix(rows), ["week", "entity", "primary_tag", "product_type"])
    )


def cpk_type_matrix(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """v2 against v3 per product type; largest v3 kits first."""
    rows = _lower_version_rows(cpk_by_type(forecast_lines, slot_tags), ["product_type"])
    return _order_by_comparison_kits(
        version_size_matrix(_with_mix(rows), ["week", "entity", "product_type"])
    )


def slot_size_mix(forecast_lines: DataFrame) -> DataFrame:
    """Each cpk_by_slot row's share of its slot's kits in its version."""
    rows = cpk_by_slot(forecast_lines)
    return rows.select(
        "week", "entity", "version", "slot", "recipe_title", "size_label", "primary_tag",
        "product_type",
        share_of_group("kitcount", ["week", "entity", "version", "slot"]).alias("mix"),
    )


def filter_options(forecast_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL slots, tags, types and size labels per week and entity."""
    base = forecast_lines.select(
        "week", "entity", "slot", "primary_tag", "product_type", "recipe_size"
    ).distinct()
    pairs = F.array(
        F.struct(F.lit("slot").alias("dimension"), F.col("slot").cast("string").alias("value")),
        F.struct(F.lit("primary_tag").alias("dimension"), F.col("primary_tag").alias("value")),
        F.struct(F.lit("product_type").alias("dimension"), F.col("product_type").alias("value")),
        F.struct(F.lit("size_label").alias("dimension"), size_label("recipe_size").alias("value")),
    )
    return (
        base.select("week", "entity", F.explode(pairs).alias("_p"))
        .select("week", "entity", "_p.dimension", "_p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


# SKU drill-downs -----------------------------------------------------------

_SKU_KEYS = ["week", "entity", "slot", "version", "sku_code", "sku_name", "recipe_size"]


def _line_unit_cost():
    qty = F.col("forecast_sku_quantity")
    return F.when(qty != 0, F.col("forecast_total_cost").cast("double") / qty.cast("double"))


def _slot_skus_exact(forecast_lines: DataFrame) -> DataFrame:
    """Per slot, SKU, size and version: decimal quantity and cost, summed line unit costs."""
    return forecast_lines.groupBy(*_SKU_KEYS).agg(
        F.sum("forecast_sku_quantity").alias("quantity"),
        F.sum("forecast_total_cost").alias("cost"),
        F.sum(_line_unit_cost()).alias("sku_unit_cost"),
    )


def _sku_output(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "version", "sku_code", "sku_name", size_label("recipe_size").alias("size_label"),
        as_double("quantity").alias("quantity"), as_double("cost").alias("cost"),
        "sku_unit_cost",
    )


def slot_skus(forecast_lines: DataFrame) -> DataFrame:
    """Forecast quantity, cost and unit cost per SKU, size and version within each slot.

    The unit cost is the sum of each line's cost / quantity (lines with a 0 or
    NULL part add nothing), not a ratio of sums.
    """
    return _sku_output(_slot_skus_exact(forecast_lines), ["week", "entity", "slot"])


def _tag_skus_exact(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """slot_skus sums joined to the tag map and regrouped by tag.

    Each line counts once per map row of its slot; because every measure is a
    sum, the join can take the per-slot sums instead of the lines.
    """
    mapped = _slot_skus_exact(forecast_lines).join(
        tag_map(slot_tags).select("entity", "week", "slot", "primary_tag"),
        ["entity", "week", "slot"], "inner",
    )
    return mapped.groupBy(
        "week", "entity", "primary_tag", "version", "sku_code", "sku_name", "recipe_size"
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("cost").alias("cost"),
        F.sum("sku_unit_cost").alias("sku_unit_cost"),
    )


def tag_skus(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """Forecast quantity, cost and unit cost per SKU, size and version over a tag's slots."""
    return _sku_output(_tag_skus_exact(forecast_lines, slot_tags),
                       ["week", "entity", "primary_tag"])


def _version_compare(df: DataFrame, keys: list[str], unit_cost) -> DataFrame:
    """quantity, unit cost and cost for v2 and v3 side by side, with relative change."""
    aggs = []
    for v in (BASE_VERSION, OTHER_VERSION):
        is_v = F.col("version") == v
        aggs += [
            F.coalesce(F.sum(F.when(is_v, F.col("quantity"))).cast("double"), F.lit(0.0))
            .alias(f"quantity_{v}"),
            F.coalesce(F.sum(F.when(is_v, F.col("cost"))).cast("double"), F.lit(0.0))
            .alias(f"cost_{v}"),
            unit_cost(is_v).alias(f"_unit_{v}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    b, o = BASE_VERSION, OTHER_VERSION
    for m in ("quantity", "unit_cost", "cost"):
        if m == "unit_cost":
            vb, vo = F.col(f"_unit_{b}"), F.col(f"_unit_{o}")
        else:
            vb, vo = F.col(f"{m}_{b}"), F.col(f"{m}_{o}")
        out += [vb.alias(f"{m}_{b}"), vo.alias(f"{m}_{o}"),
                relative_change(vo, vb).alias(f"{m}_variance")]
    return wide.select(*out)


def slot_sku_variance_group(forecast_lines: DataFrame) -> DataFrame:
    """v2 against v3 per SKU category (first 3 characters of the code) within each slot.

    Unit cost here is a true ratio: cost / quantity of the category, 0 when the
    quantity is 0.
    """
    rows = _slot_skus_exact(forecast_lines).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION)
    ).withColumn("sku_group", F.substring("sku_code", 1, 3))

    def unit(is_v):
        return div0(F.coalesce(F.sum(F.when(is_v, F.col("cost"))), F.lit(0)),
                    F.coalesce(F.sum(F.when(is_v, F.col("quantity"))), F.lit(0)))

    return _version_compare(rows, ["week", "entity", "slot", "sku_group"], unit)


def _sum_of_size_ratios(is_v):
    ratio = F.when(F.col("quantity") != 0, F.col("cost").cast("double") / F.col("quantity").cast("double"))
    return F.coalesce(F.sum(F.when(is_v, ratio)), F.lit(0.0))


def slot_sku_variance_sku(forecast_lines: DataFrame) -> DataFrame:
    """v2 against v3 per SKU within each slot.

    Unit cost is the sum over sizes of each size's cost / quantity: a sum of
    per-size ratios, as the SKU drill-down shows it, not a ratio of sums.
    """
    rows = _slot_skus_exact(forecast_lines).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION) & F.col("sku_name").isNotNull()
    )
    return _version_compare(rows, ["week", "entity", "slot", "sku_code", "sku_name"],
                            _sum_of_size_ratios)


def tag_sku_variance_sku(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """v2 against v3 per SKU over all slots of a primary tag.

    Unit cost sums the tag's per-size unit costs as they are (each already a
    sum of line ratios).
    """
    rows = _tag_skus_exact(forecast_lines, slot_tags).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION) & F.col("sku_name").isNotNull()
    )

    def unit(is_v):
        return F.coalesce(F.sum(F.when(is_v, F.col("sku_unit_cost"))), F.lit(0.0))

    return _version_compare(rows, ["week", "entity", "primary_tag", "sku_code", "sku_name"], unit)


def tag_sku_variance_group(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """v2 against v3 per SKU category over all slots of a primary tag (unit cost = cost / quantity)."""
    rows = _tag_skus_exact(forecast_lines, slot_tags).where(
        F.col("version").isin(BASE_VERSION, OTHER_VERSION)
    ).withColumn("sku_group", F.substring("sku_code", 1, 3))

    def unit(is_v):
        return div0(F.coalesce(F.sum(F.when(is_v, F.col("cost"))), F.lit(0)),
                    F.coalesce(F.sum(F.when(is_v, F.col("quantity"))), F.lit(0)))

    return _version_compare(rows, ["week", "entity", "primary_tag", "sku_group"], unit)


def sku_variance_totals(forecast_lines: DataFrame) -> DataFrame:
    """Slot totals of the v2/v3 SKU comparison with percentage changes (0 when v2 is 0)."""
    return _variance_totals(_slot_skus_exact(forecast_lines), "slot")


def tag_sku_variance_totals(forecast_lines: DataFrame, slot_tags: DataFrame) -> DataFrame:
    """As ``sku_variance_totals`` per primary tag, over all slots that the tag map gives it."""
    return _variance_totals(_tag_skus_exact(forecast_lines, slot_tags), "primary_tag")


def _variance_totals(skus: DataFrame, key: str) -> DataFrame:
    rows = skus.where(F.col("version").isin(BASE_VERSION, OTHER_VERSION))
    aggs = []
    for v in (BASE_VERSION, OTHER_VERSION):
        is_v = F.col("version") == v
        aggs += [
            F.coalesce(F.sum(F.when(is_v, F.col("quantity"))), F.lit(0)).alias(f"_q_{v}"),
            F.coalesce(F.sum(F.when(is_v, F.col("cost"))), F.lit(0)).alias(f"_c_{v}"),
        ]
    wide = rows.groupBy("week", "entity", key).agg(*aggs)
    b, o = BASE_VERSION, OTHER_VERSION
    cols = {}
    for v in (b, o):
        cols[f"quantity_{v}"] = as_double(f"_q_{v}")
        cols[f"cost_{v}"] = as_double(f"_c_{v}")
        cols[f"unit_cost_{v}"] = div0(f"_c_{v}", f"_q_{v}")

    def pct(new, base):
        return F.when(base == 0, F.lit(0.0)).otherwise(100.0 * (new - base) / base)

    out = [F.col("week"), F.col("entity"), F.col(key)]
    for m in ("quantity", "unit_cost", "cost"):
        out += [cols[f"{m}_{b}"].alias(f"{m}_{b}"), cols[f"{m}_{o}"].alias(f"{m}_{o}"),
                pct(cols[f"{m}_{o}"], cols[f"{m}_{b}"]).alias(f"{m}_change_pct")]
    return wide.select(*out)


def slot_ingredients(forecast_lines: DataFrame) -> DataFrame:
    """Ingredient lines of each slot's forecast, as stored."""
    return forecast_lines.select(
        "version", "week", "entity", "slot", "recipe_size", "dc", "sku_code", "sku_name",
        "sku_category", "sku_picks_per_recipe", "supplier_code", "supplier_name",
        "supplier_split", "forecast_sku_quantity", "forecast_total_cost",
    )


def supplier_weighted_cost(forecast_lines: DataFrame) -> DataFrame:
    """Supplier-split weighted quantity, cost and unit cost per SKU within each slot."""
    keys = ["version", "week", "entity", "slot", "sku_name", "sku_category", "sku_code"]
    rows = forecast_lines.where(F.col("sku_name").isNotNull() & F.col("sku_category").isNotNull())
    split = F.col("supplier_split")
    agg = rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col("forecast_sku_quantity") * split), F.lit(0)).alias("_q"),
        F.coalesce(F.sum(F.col("forecast_total_cost") * split), F.lit(0)).alias("_c"),
    )
    return agg.select(
        *keys, as_double("_q").alias("weighted_quantity"), as_double("_c").alias("weighted_cost"),
        div_or_null("_c", "_q").alias("unit_cost"),
    )


def forecast_vs_ordered_kits(forecast_lines: DataFrame, slot_orders: DataFrame) -> DataFrame:
    """Comparison-version forecast kits against packed kits from orders per slot and size."""
    keys = ["week", "entity", "slot", "recipe_size"]
    forecast = slot_kit_counts(forecast_lines).where(F.col("version") == OTHER_VERSION).select(
        *keys, F.col("kitcount").alias("forecast_kits")
    )
    ordered = production_kits(slot_orders).groupBy(*keys).agg(
        F.sum("kit_count").alias("ordered_kits")
    )
    both = forecast.join(ordered, keys, "full_outer")
    return both.select(
        *keys, "forecast_kits", "ordered_kits",
        (F.col("ordered_kits").cast("double") - F.col("forecast_kits")).alias("difference"),
        div_or_null("ordered_kits", "forecast_kits").alias("ratio"),
    )


def cost_per_kit_trend(forecast_lines: DataFrame) -> DataFrame:
    """Weekly forecast cost per kit per version and entity."""
    keys = ["version", "entity", "week"]
    cost = forecast_lines.groupBy(*keys).agg(F.sum("forecast_total_cost").alias("_cost"))
    kits = slot_kit_counts(forecast_lines).groupBy(*keys).agg(F.sum("kitcount").alias("kits"))
    joined = cost.join(kits, keys, "left")
    return joined.select(
        *keys, as_double("_cost").alias("cost"), "kits", div_or_null("_cost", "kits").alias("cpk")
    )


def sku_variance_labels(forecast_lines: DataFrame) -> DataFrame:
    """``sku_variance_totals`` as text: numbers, money and signed percentages."""
    versions = (BASE_VERSION, OTHER_VERSION)
    out = ["week", "entity", "slot"]
    for measure, label in (("quantity", lambda c: F.format_number(c, 0)),
                           ("unit_cost", lambda c: money_label(c, 2)), ("cost", money_label)):
        out += [label(f"{measure}_{v}").alias(f"{measure}_{v}") for v in versions]
        out.append(signed_percent_label(f"{measure}_change_pct").alias(f"{measure}_change"))
    return sku_variance_totals(forecast_lines).select(*out)


def _weighted(column: str) -> F.Column:
    return F.col(column) * F.col("supplier_split")


def supplier_weighted_lines(forecast_lines: DataFrame) -> DataFrame:
    """Every forecast line with its own supplier-split weighted quantity and cost."""
    return forecast_lines.select(
        "version", "week", "entity", "slot", "dc", "recipe_size", "sku_code", "sku_name", "sku_category",
        "supplier_code", "supplier_name", "supplier_split",
        _weighted("forecast_sku_quantity").cast("double").alias("weighted_quantity"),
        _weighted("forecast_total_cost").cast("double").alias("weighted_cost"))


#: Tasks that add up one grouping, for each task that reads forecast lines.
SUM_TASKS = 8
#: Up to so many tasks, Spark's shuffle writes rows without holding them.
MOST_SUM_TASKS = 200


def supplier_cost_by_dc_size(forecast_lines: DataFrame) -> DataFrame:
    """Supplier-split weighted quantity, cost and unit cost per SKU in a slot: by dc, by size, by both.

    Most sums are of a few lines only, so adding up before the shuffle saves little and holds
    a whole file's groups in memory. Lines are dealt out first instead, and each grouping has
    tasks of its own, which hold no other grouping's sums.
    """
    keys = ["version", "week", "entity", "slot", "sku_name", "sku_category"]
    lines = forecast_lines.where(F.col("sku_name").isNotNull() & F.col("sku_category").isNotNull()).select(
        *keys, "dc", "recipe_size", _weighted("forecast_sku_quantity").alias("_q"),
        _weighted("forecast_total_cost").alias("_c"))
    tasks = min(MOST_SUM_TASKS, max(1, SUM_TASKS * forecast_lines.rdd.getNumPartitions()))

    def added_up(grouping: str, lines: DataFrame, *by: str) -> DataFrame:
        sums = lines.repartition(tasks, *keys, *by).groupBy(*keys, *by).agg(
            F.coalesce(F.sum("_q"), F.lit(0)).alias("_q"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"))
        dc, size = (F.col(x) if x in by else F.lit(None).cast(lines.schema[x].dataType)
                    for x in ("dc", "recipe_size"))
        return sums.select(
            F.lit(grouping).alias("grouping"), *keys[:4], dc.alias("dc"), size.alias("recipe_size"), *keys[4:],
            as_double("_q").alias("weighted_quantity"), as_double("_c").alias("weighted_cost"),
            div_or_null("_c", "_q").alias("unit_cost"))

    placed = lines.where("dc is not null")
    return added_up("dc", placed, "dc").unionByName(added_up("size", lines, "recipe_size")).unionByName(
        added_up("dc_size", placed, "dc", "recipe_size"))


SLOT_KIT_COUNTS_SQL = """
with d as (select version, week, entity, slot, recipe_size, dc, avg(forecast_kitcount) a
           from forecast_lines group by all)
select version, week, entity, slot, recipe_size, sum(a)::double as kitcount from d group by all
"""

CPK_BY_SLOT_SQL = """
with d as (select version, week, entity, slot, recipe_size, dc, avg(forecast_kitcount) a
           from forecast_lines group by all),
k as (select version, week, entity, slot, recipe_size, sum(a) kitcount from d group by all),
c as (select week, entity, version, slot, recipe_title, recipe_size, primary_tag, product_type,
             sum(cpk) cpk from forecast_lines group by all)
select c.week, c.entity, c.version, c.slot, c.recipe_title, c.recipe_size::varchar || 'P' as size_label,
  c.primary_tag, c.product_type, c.cpk::double as cpk, k.kitcount::double as kitcount
from c left join k using (version, week, entity, slot, recipe_size)
"""

CPK_BY_TAG_SQL = """
with d as (select version, week, entity, slot, recipe_size, dc, avg(forecast_kitcount) a
           from forecast_lines group by all),
k as (select version, week, entity, slot, recipe_size, sum(a) kitcount from d group by all),
m as (select distinct entity, week, slot, primary_tag, product_type from slot_tags
      where primary_tag is not null and primary_tag <> 'not mapped'),
kt as (select m.primary_tag, k.recipe_size, k.version, k.entity, k.week, sum(k.kitcount) kitcount
       from k left join m using (entity, week, slot) group by all),
c as (select week, entity, version, primary_tag, product_type, recipe_size, sum(cpk_primary_tag) cpk
      from forecast_lines group by all)
select c.week, c.entity, c.version, c.primary_tag, c.product_type,
  c.recipe_size::varchar || 'P' as size_label, c.cpk::double as cpk, kt.kitcount::double as kitcount
from c left join kt using (primary_tag, recipe_size, version, entity, week)
"""

SLOT_SKUS_SQL = """
select week, entity, slot, version, sku_code, sku_name, recipe_size::varchar || 'P' as size_label,
  sum(forecast_sku_quantity)::double as quantity, sum(forecast_total_cost)::double as cost,
  sum(case when forecast_sku_quantity <> 0
           then forecast_total_cost::double / forecast_sku_quantity::double end) as sku_unit_cost
from forecast_lines group by week, entity, slot, version, sku_code, sku_name, recipe_size
"""

SUPPLIER_WEIGHTED_COST_SQL = """
select version, week, entity, slot, sku_name, sku_category, sku_code,
  coalesce(sum(forecast_sku_quantity * supplier_split), 0)::double as weighted_quantity,
  coalesce(sum(forecast_total_cost * supplier_split), 0)::double as weighted_cost,
  case when coalesce(sum(forecast_sku_quantity * supplier_split), 0) = 0 then null
       else coalesce(sum(forecast_total_cost * supplier_split), 0)::double
            / sum(forecast_sku_quantity * supplier_split)::double end as unit_cost
from forecast_lines where sku_name is not null and sku_category is not null group by all
"""

SUPPLIER_COST_BY_DC_SIZE_SQL = """
select case when grouping(dc) = 1 then 'size' when grouping(recipe_size) = 1 then 'dc' else 'dc_size' end
    as grouping,
  version, week, entity, slot, dc, recipe_size, sku_name, sku_category,
  coalesce(sum(forecast_sku_quantity * supplier_split), 0)::double as weighted_quantity,
  coalesce(sum(forecast_total_cost * supplier_split), 0)::double as weighted_cost,
  case when coalesce(sum(forecast_sku_quantity * supplier_split), 0) <> 0
       then coalesce(sum(forecast_total_cost * supplier_split), 0)::double
            / sum(forecast_sku_quantity * supplier_split)::double end as unit_cost
from forecast_lines where sku_name is not null and sku_category is not null
group by version, week, entity, slot, sku_name, sku_category,
  grouping sets ((dc), (recipe_size), (dc, recipe_size))
having grouping(dc) = 1 or dc is not null
"""
