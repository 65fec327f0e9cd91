"""Frame-level building blocks shared by the reports.

Each helper returns a lazy DataFrame built from built-in operators only. The
cross-tabs are conditional aggregates (one shuffle, one pass) rather than
``pivot`` (which needs a second pass to find its values), and the declared
category domains are expanded from the aggregated rows with ``explode`` rather
than a cross join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.functions.exprs import col_, relative_change


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose repeated keys are identical copies.

    The shuffle is hash-partitioned on the key; copies of one line are few, so
    no partition holds more than a line's repeats.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def select_values(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Multi-select filter. An empty or missing selection keeps every non-NULL value."""
    values = list(values or [])
    return df.where(F.col(column).isin(values)) if values else df.where(F.col(column).isNotNull())


def domain_totals(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    domain: Sequence[str],
    measure: str | Column,
) -> DataFrame:
    """Sum ``measure`` per key for each value of a declared category domain.

    Returns one column per domain value, named by the lower-cased value; the
    sum is NULL when the key has no row of that value (or only NULL measures).
    One aggregation, partial before the shuffle.
    """
    m = col_(measure)
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(F.col(category) == v, m)).alias(v.lower()) for v in domain]
    )


def explode_domain(
    wide: DataFrame,
    keys: Sequence[str],
    category: str,
    domain: Sequence[str],
    value_name: str,
    value_of=lambda c: c,
    order_name: str | None = "sort_no",
) -> DataFrame:
    """Turn the per-value columns of ``domain_totals`` into one row per domain value.

    ``value_of`` maps the wide column to the output value (fill, truncate, ...).
    The domain is a literal array, so every key gets exactly one row per value
    without a join.
    """
    items = []
    for i, v in enumerate(domain, start=1):
        fields = [F.lit(v).alias(category)]
        if order_name:
            fields.append(F.lit(i).alias(order_name))
        fields.append(value_of(F.col(v.lower())).alias(value_name))
        items.append(F.struct(*fields))
    out = [F.col(f"_d.{category}").alias(category)]
    if order_name:
        out.append(F.col(f"_d.{order_name}").alias(order_name))
    out.append(F.col(f"_d.{value_name}").alias(value_name))
    return wide.select(*keys, F.explode(F.array(*items)).alias("_d")).select(*keys, *out)


def conditional_sums(
    conditions: Mapping[str, Column], measures: Mapping[str, Column], fill: object = 0
) -> list[Column]:
    """One aggregate column per (measure, condition): ``sum(when(cond, m))``.

    Column names are ``<measure>_<condition>``; ``fill`` replaces an empty
    cell (``None`` keeps NULL).
    """
    cols = []
    for mname, m in measures.items():
        for cname, cond in conditions.items():
            agg = F.sum(F.when(cond, m))
            if fill is not None:
                agg = F.coalesce(agg, F.lit(fill))
            cols.append(agg.alias(f"{mname}_{cname}"))
    return cols


def version_size_matrix(
    df: DataFrame,
    row_keys: Sequence[str],
    version_col: str = "version",
    size_col: str = "size_label",
    versions: tuple[str, str] = ("v2", "v3"),
    sizes: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Cost per kit, kits and mix by size for two versions, with relative change.

    ``df`` carries ``cpk``, ``kitcount`` and ``mix``. For every size ``s`` and
    version ``v`` the sums are ``cpk_<s>p_<v>``, ``kits_<s>p_<v>`` and
    ``mix_<s>p_<v>`` (0 when empty); ``cpk_<s>p_variance`` and
    ``kits_<s>p_variance`` are ``(v3 - v2) / v2``, NULL when v2 is 0. One
    conditional aggregate: a single shuffle however many cells there are.
    """
    base, other = versions
    aggs: list[Column] = []
    for s in sizes:
        label = f"{s}P"
        for v in versions:
            cond = (F.col(size_col) == label) & (F.col(version_col) == v)
            for mname, src in (("cpk", "cpk"), ("kits", "kitcount"), ("mix", "mix")):
                aggs.append(
                    F.coalesce(F.sum(F.when(cond, F.col(src))), F.lit(0.0))
                    .cast("double")
                    .alias(f"{mname}_{s}p_{v}")
                )
    wide = df.groupBy(*row_keys).agg(*aggs)
    out: list[Column] = [F.col(k) for k in row_keys]
    for s in sizes:
        p = f"{s}p"
        for mname in ("cpk", "kits"):
            out += [
                F.col(f"{mname}_{p}_{base}"),
                F.col(f"{mname}_{p}_{other}"),
                relative_change(f"{mname}_{p}_{other}", f"{mname}_{p}_{base}").alias(
                    f"{mname}_{p}_variance"
                ),
            ]
        out += [F.col(f"mix_{p}_{base}"), F.col(f"mix_{p}_{other}")]
    return wide.select(*out)


def share_of_group(value: str | Column, partition: Sequence[str]) -> Column:
    """value / sum(value) over the partition; NULL when that sum is 0 or NULL.

    Meant for aggregated rows, where a partition holds one group's few rows.
    """
    v = col_(value).cast("double")
    total = F.sum(v).over(Window.partitionBy(*partition))
    return F.try_divide(v, total)


def merge_labels(values: Column, sep: str = " | ") -> Column:
    """Sorted distinct labels joined by ``sep`` (an aggregate)."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)


def blank_repeats(label: Column, order_window: Window) -> Column:
    """'' when the label equals the previous row's label in the window, else the label."""
    prev = F.lag(label).over(order_window)
    return F.when(prev.isNotNull() & label.eqNullSafe(prev), F.lit("")).otherwise(label)


def with_total_row(
    detail: DataFrame, keys: Sequence[str], sums: Mapping[str, Column], extra: Mapping[str, Column]
) -> DataFrame:
    """Append one total row per key group: ``sums`` aggregated, ``extra`` as literals.

    The totals are a separate aggregate over the same input, unioned by name;
    a ``rollup`` would also emit sub-totals that the detail does not want.
    """
    totals = detail.groupBy(*keys).agg(*[agg.alias(name) for name, agg in sums.items()])
    totals = totals.select(
        *keys, *[e.alias(n) for n, e in extra.items()], *[F.col(n) for n in sums]
    )
    return detail.unionByName(totals.select(*detail.columns))


def expand_by_rules(
    df: DataFrame, rules: Sequence[tuple[Column, object, str]], out_col: str, rule_col: str
) -> DataFrame:
    """Emit a row per matching rule: ``rules`` is (condition, output value, rule name).

    All rules are evaluated on one scan and matched rules are exploded, which
    is the same as a UNION ALL of one filter per rule but reads the input once.
    """
    items = [
        F.when(cond, F.struct(F.lit(value).alias(out_col), F.lit(name).alias(rule_col)))
        for cond, value, name in rules
    ]
    exploded = df.withColumn("_rule", F.explode(F.array_compact(F.array(*items))))
    return exploded.withColumn(out_col, F.col(f"_rule.{out_col}")).withColumn(
        rule_col, F.col(f"_rule.{rule_col}")
    ).drop("_rule")
