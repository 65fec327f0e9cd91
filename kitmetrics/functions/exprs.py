"""Column helpers shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business units shown in every report, in display order.
MAIN_ENTITIES = ("AU", "AO", "NZ")
# Forecast snapshot compared against (v2) and the comparison snapshot (v3).
BASE_VERSION, OTHER_VERSION = "v2", "v3"
# Box-counting systems: the baseline first.
COUNT_SOURCES = ("EDW", "FACT", "ANZ")
# Kit sizes shown as columns.
KIT_SIZES = (2, 3, 4)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return col_(c).cast("double")


def sum0(c: str | Column) -> Column:
    """Sum that is 0 (not NULL) when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def sum_double(c: str | Column) -> Column:
    """Exact (decimal) sum, cast to double once at the end."""
    return F.sum(col_(c)).cast("double")


def sum0_double(c: str | Column) -> Column:
    return F.coalesce(F.sum(col_(c)).cast("double"), F.lit(0.0))


def div0(a: str | Column, b: str | Column) -> Column:
    """a / b, 0 when b is 0, NULL when either side is NULL."""
    a, b = col_(a), col_(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(F.try_divide(a.cast("double"), b.cast("double")))


def div_or_null(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def relative_change(new: str | Column, base: str | Column) -> Column:
    """(new - base) / base as a fraction; NULL when base is 0."""
    new, base = col_(new), col_(base)
    return div_or_null(new - base, base)


def margin_pct(cost: str | Column, revenue: str | Column) -> Column:
    """100 * (1 - cost / revenue), 0 when revenue is 0."""
    cost, revenue = as_double(cost), as_double(revenue)
    return F.when(revenue == 0, F.lit(0.0)).otherwise(100.0 * (1.0 - cost / revenue))


def size_label(size: str | Column) -> Column:
    """Kit size label such as ``2P``; NULL for a NULL size."""
    return F.concat(col_(size).cast("string"), F.lit("P"))


def month_label(year: str | Column, month: str | Column) -> Column:
    """Month label such as ``2025-M07``."""
    return F.concat(
        col_(year).cast("string"), F.lit("-M"), F.lpad(col_(month).cast("string"), 2, "0")
    )


def gap(c: str | Column) -> Column:
    """Chart value: NULL unless positive, so that a line chart shows a gap."""
    c = col_(c)
    return F.when(c > 0, c)


def truncate_long(c: str | Column) -> Column:
    """Truncate toward zero to a whole number."""
    return col_(c).cast("long")


def round_half_even_long(c: str | Column) -> Column:
    """Round to a whole number, halves to the even neighbour."""
    return F.bround(col_(c), 0).cast("long")


def domain_position(c: str | Column, domain: tuple[str, ...]) -> Column:
    """1-based position of a value in a declared order; NULL when absent."""
    c = col_(c)
    expr = None
    for i, value in enumerate(domain, start=1):
        expr = F.when(c == value, F.lit(i)) if expr is None else expr.when(c == value, F.lit(i))
    return expr.cast("int")


def compact_money(v: str | Column) -> Column:
    """Compact money label: ``$1.25M``, ``$1.50K`` or ``$999``.

    Millions and thousands carry two decimals and no thousands separator;
    smaller values, negatives included, are whole numbers with ``,`` between
    thousands. Rounding is to nearest, ties to even.
    """
    v = as_double(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= 1_000_000, F.concat(F.lit("$"), _plain_fixed(v / 1_000_000, 2), F.lit("M")))
        .when(v >= 1_000, F.concat(F.lit("$"), _plain_fixed(v / 1_000, 2), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), F.format_number(F.bround(v, 0), 0)))
    )


def _plain_fixed(v: Column, places: int) -> Column:
    """Fixed-point text without thousands separators, half-even rounding."""
    return F.regexp_replace(F.format_number(F.bround(v, places), places), ",", "")


def money_label(v: str | Column, places: int = 0) -> Column:
    """``$12,345`` or ``$-1,234.50``; rounded to nearest, ties to even."""
    return F.concat(F.lit("$"), F.format_number(as_double(v), places))


def signed_label(v: str | Column) -> Column:
    """Whole number with its sign: ``+56``, ``-12,345``, ``+0``."""
    v = col_(v)
    return F.concat(F.when(v < 0, F.lit("")).otherwise(F.lit("+")), F.format_number(v, 0))


def signed_percent_label(v: str | Column) -> Column:
    """One decimal with its sign and no thousands separator: ``+1234.5%``, ``-0.0%``; zero is ``+0.0%``."""
    v = as_double(v)
    digits = F.regexp_replace(F.format_number(F.abs(v), 1), ",", "")
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("+")), digits, F.lit("%"))
