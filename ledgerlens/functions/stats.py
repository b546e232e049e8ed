"""Statistical column expressions: safe ratios, z-scores, Wilson bounds, normal tails.

Everything here builds JVM-side ``Column`` expressions, so the tests run inside
whole-stage code generation over any table of grouped counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for Wilson intervals (inverse normal CDF at 0.975).
Z_95 = 1.959963984540054

# Terms of the positive series for erf; enough for arguments up to the cut-over below.
_ERF_TERMS = 160
_ERF_SERIES_MAX = 6.0


def safe_div(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den, or ``default`` when the divisor is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)


def zscore(value: Column, mean: Column, std: Column, floor: Column) -> Column:
    """(value - mean) / max(std, floor); 0 when statistics are missing or the divisor is 0."""
    div = F.greatest(std, floor)
    return F.when(mean.isNull() | std.isNull() | div.isNull() | (div == 0), F.lit(0.0)).otherwise((value - mean) / div)


def _erf_series(x: Column) -> Column:
    # erf(x) = 2/sqrt(pi) * exp(-x^2) * x * sum_n (2x^2)^n / (1*3*...*(2n+1)); all terms positive.
    # The loop runs as one higher-order expression, so the plan stays shallow.
    two_x2 = F.lit(2.0) * x * x
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc: Column, n: Column) -> Column:
        t = acc["t"] * two_x2 / (F.lit(2.0) * n + F.lit(1.0))
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(_ERF_TERMS)), init, step)["s"]
    return F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x * x) * x * total


def _erfc_asymptotic(x: Column) -> Column:
    # erfc(x) ~ exp(-x^2)/(x sqrt(pi)) * (1 - 1/(2x^2) + 3/(2x^2)^2 - 15/(2x^2)^3 + 105/(2x^2)^4)
    t = F.lit(1.0) / (F.lit(2.0) * x * x)
    poly = F.lit(1.0) - t + F.lit(3.0) * t * t - F.lit(15.0) * t * t * t + F.lit(105.0) * t * t * t * t
    return F.exp(-x * x) / (x * F.lit(math.sqrt(math.pi))) * poly


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative argument, to about 1e-15 absolute."""
    return F.when(x > F.lit(_ERF_SERIES_MAX), _erfc_asymptotic(x)).otherwise(F.lit(1.0) - _erf_series(x))


def two_sided_p(z: Column) -> Column:
    """Two-sided standard normal p-value of z: erfc(|z| / sqrt 2)."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), erfc(F.abs(z) / F.lit(math.sqrt(2.0)))))


def two_proportion_z(count1: Column, nobs1: Column, count2: Column, nobs2: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z and two-sided p; both null when the pooled variance is 0."""
    c1, n1, c2, n2 = (c.cast("double") for c in (count1, nobs1, count2, nobs2))
    pooled = (c1 + c2) / (n1 + n2)
    var = pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = F.when(ok, (c1 / n1 - c2 / n2) / F.sqrt(var))
    return z, F.when(ok, two_sided_p(z))


def wilson_bounds(count: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Wilson score interval of count/n; (0, 0) when n is 0."""
    c, m = count.cast("double"), n.cast("double")
    p = c / m
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * m)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / m + F.lit(z2) / (F.lit(4.0) * m * m))
    den = F.lit(1.0) + F.lit(z2) / m
    low = F.when(m > 0, (centre - half) / den).otherwise(F.lit(0.0))
    high = F.when(m > 0, (centre + half) / den).otherwise(F.lit(0.0))
    return low, high
