"""Statistical column expressions, evaluated JVM-side.

Spark has no ``erf`` or incomplete-gamma function, so the tail probabilities
below are written with higher-order array functions (``aggregate`` over a
``sequence``). They keep a small *relative* error even for p-values near
1e-300, which is what published driver tables need.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.config import Z95

_LOG_SQRT_PI = 0.5 * math.log(math.pi)
_SERIES_CUTOFF = 2.5
_TERMS = 90


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def wilson_bounds(successes, n, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of ``successes / n``; both bounds null when n is 0 or null."""
    k = _lit(successes).cast("double")
    nn = _lit(n).cast("double")
    r = k / nn
    z2 = z * z
    centre = r + z2 / (2 * nn)
    spread = z * F.sqrt(r * (1 - r) / nn + z2 / (4 * nn * nn))
    denom = 1 + z2 / nn
    ok = nn > 0
    return (F.when(ok, (centre - spread) / denom), F.when(ok, (centre + spread) / denom))


def _erfc_nonneg_log(ax: Column) -> Column:
    """log(erfc(ax)) for ax >= 0 (ax must not be null)."""
    two_x2 = 2 * ax * ax
    # erf(x) = 2/sqrt(pi) * exp(-x^2) * sum_n (2x^2)^n x / (1*3*...*(2n+1)); all terms positive.
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(ax.alias("t"), ax.alias("s")),
        lambda acc, n: F.struct(
            (acc["t"] * two_x2 / (2 * n + 1)).alias("t"),
            (acc["s"] + acc["t"] * two_x2 / (2 * n + 1)).alias("s")),
        lambda acc: acc["s"])
    erf_small = 2.0 / math.sqrt(math.pi) * F.exp(-ax * ax) * series
    small = F.log(1 - erf_small)
    # erfc(x) = exp(-x^2)/sqrt(pi) / (x + (1/2)/(x + 1/(x + (3/2)/(x + ...)))), evaluated backwards.
    cf = F.aggregate(
        F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1)),
        F.lit(0.0),
        lambda acc, k: (k / 2.0) / (ax + acc))
    large = -ax * ax - _LOG_SQRT_PI - F.log(ax + cf)
    return F.when(ax < _SERIES_CUTOFF, small).otherwise(large)


def erfc(x) -> Column:
    """Complementary error function with small relative error over the whole real line."""
    x = _lit(x).cast("double")
    ax = F.abs(x)
    pos = F.exp(_erfc_nonneg_log(ax))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(2 - pos)


def _int_range(lo: int, hi: Column) -> Column:
    """Array lo..hi, empty when hi < lo (Spark's sequence would count down)."""
    return F.when(hi >= lo, F.sequence(F.lit(lo), hi)).otherwise(
        F.array().cast("array<int>"))


def chi2_sf(stat, dof) -> Column:
    """Upper tail of the chi-square distribution, closed form per dof parity, summed in log space."""
    x = _lit(stat).cast("double")
    k = _lit(dof).cast("int")
    h = x / 2
    lh = F.log(h)
    # even dof: exp(-h) * sum_{j<dof/2} h^j / j!
    even = F.aggregate(
        _int_range(1, F.floor(k / 2).cast("int") - 1),
        F.struct(F.exp(-h).alias("s"), F.lit(0.0).alias("lg")),
        lambda acc, j: F.struct(
            (acc["s"] + F.exp(-h + j * lh - (acc["lg"] + F.log(j.cast("double"))))).alias("s"),
            (acc["lg"] + F.log(j.cast("double"))).alias("lg")),
        lambda acc: acc["s"])
    # odd dof: erfc(sqrt h) + exp(-h) * sum_{j=1..(dof-1)/2} h^(j-1/2) / Gamma(j+1/2)
    odd_tail = F.aggregate(
        _int_range(1, F.floor((k - 1) / 2).cast("int")),
        F.struct(F.lit(0.0).alias("s"), F.lit(_LOG_SQRT_PI).alias("lg")),
        lambda acc, j: F.struct(
            (acc["s"] + F.exp(-h + (j - 0.5) * lh - (acc["lg"] + F.log(j - 0.5)))).alias("s"),
            (acc["lg"] + F.log(j - 0.5)).alias("lg")),
        lambda acc: acc["s"])
    odd = erfc(F.sqrt(h)) + odd_tail
    p = F.when(k % 2 == 0, even).otherwise(odd)
    return (F.when(x.isNull() | k.isNull(), F.lit(None).cast("double"))
            .when((x <= 0) | (k <= 0), F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), p)))


def normal_two_sided(z) -> Column:
    """Two-sided normal tail erfc(|z|/sqrt 2), capped at 1."""
    zz = _lit(z).cast("double")
    return F.least(F.lit(1.0), erfc(zz / math.sqrt(2.0)))
