"""Statistics helpers as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Limit x to [lo, hi]; a null x stays null (``least``/``greatest`` skip nulls)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def pct(part: Column, whole: Column) -> Column:
    """100 part / whole as a double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both sides are present; null without variance.

    ``corr`` raises under ANSI mode when a side is constant, so the quotient
    is guarded with ``try_divide``.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    sx = F.stddev_pop(xx)
    sy = F.stddev_pop(yy)
    r = F.try_divide(F.covar_pop(xx, yy), sx * sy)
    return F.when((sx > 0) & (sy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF (Acklam's rational approximation, |rel err| < 1.2e-9)."""
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00)
    p_low = 0.02425

    def tail(q: Column) -> Column:
        num = ((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]
        den = (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1.0
        return num / den

    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    q = p - 0.5
    r = q * q
    central = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
        ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1.0
    )
    return F.when(p < p_low, tail(q_lo)).when(p > 1 - p_low, -tail(q_hi)).otherwise(central)


def with_upper_tail(df: DataFrame, z: str, out: str) -> DataFrame:
    """Add ``out`` = P(Z > z) for a standard normal Z and column ``z``, computing each intermediate once per row.

    Uses the Chebyshev fit of erfc from Numerical Recipes (fractional error
    below 1.2e-7 everywhere).
    """
    ax = f"_{out}_ax"
    t = f"_{out}_t"
    staged = df.withColumn(ax, F.abs(F.col(z)) / F.lit(math.sqrt(2.0))).withColumn(
        t, F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * F.col(ax)))
    a, tt = F.col(ax), F.col(t)
    poly = (
        -a * a - 1.26551223
        + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 + tt * (-0.18628806 + tt * (0.27886807
        + tt * (-1.13520398 + tt * (1.48851587 + tt * (-0.82215223 + tt * 0.17087277))))))))
    )
    staged = staged.withColumn(f"_{out}_e", tt * F.exp(poly))
    e = F.col(f"_{out}_e")
    return staged.withColumn(out, F.lit(0.5) * F.when(F.col(z) >= 0, e).otherwise(F.lit(2.0) - e)) \
        .drop(ax, t, f"_{out}_e")


def polynomial(coeffs: tuple[float, ...], x: Column) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc
