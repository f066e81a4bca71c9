"""Numeric column helpers: safe ratios, rounding rules and band assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def ratio(num, den) -> Column:
    """num / den as double, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when the denominator is 0 (the scikit-style zero-division rule)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def money_sum(c) -> Column:
    """Sum dollar amounts as whole cents in a long, so totals are exact and independent of order.

    Long sums stay in the fixed-width hash-aggregate buffer, which is cheaper
    than a decimal buffer at scale; amounts are rounded to cents first.
    """
    return F.sum(F.round(col(c).cast("double") * 100).cast("long")) / F.lit(100.0)


def round_normalised(c) -> Column:
    """Metric normalisation: NaN/inf/null -> null; |x| >= 100 -> 2 decimals half-even; else 6 significant digits."""
    x = col(c).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sig6 = F.format_string("%.6g", x).cast("double")
    return (F.when(~finite | x.isNull(), F.lit(None).cast("double"))
            .when(F.abs(x) >= 100, F.bround(x, 2))
            .otherwise(sig6))


def band(c, edges: Sequence[float], labels: Sequence[str], closed: str = "right") -> Column:
    """Assign a label by cut-off edges; right-closed uses <= edge, left-closed < edge. Null stays null."""
    x = col(c)
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = x <= edge if closed == "right" else x < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(x.isNotNull(), labels[-1])


def bool_text(c, true_text: str = "True", false_text: str = "False") -> Column:
    """Render a boolean as text explicitly (Spark's cast would give 'true'); null stays null."""
    x = col(c)
    return F.when(x, F.lit(true_text)).when(~x, F.lit(false_text))
