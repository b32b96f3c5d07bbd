"""Distribution tails for test statistics.

These evaluate a handful of already-aggregated numbers on the driver (a t or F
statistic, a chi-square value), never per row. The t and F tails use the
regularised incomplete beta function, evaluated by its continued fraction.
"""

from __future__ import annotations

import math


def _beta_fraction(a: float, b: float, x: float, depth: int) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / (1 + ...))) of the incomplete beta
    function (DLMF 8.17.22), worked out from its ``depth``-th term outwards."""
    value = 1.0
    for term in range(depth, 0, -1):
        m, odd = divmod(term, 2)
        if odd:
            d = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            d = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        value = 1.0 + d / value
    return 1.0 / value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:  # the fraction settles fast only below this point
        return 1.0 - betainc(b, a, 1.0 - x)
    depth, before, now = 32, 0.0, _beta_fraction(a, b, x, 16)
    while abs(now - before) > 1e-15 * abs(now) and depth < 1 << 20:
        before, now = now, _beta_fraction(a, b, x, depth)
        depth *= 2
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return now * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float | None, d1: float, d2: float) -> float | None:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_2df_upper_p(x: float | None) -> float | None:
    """P(X >= x) for chi-square with two degrees of freedom."""
    if x is None or math.isnan(x):
        return None
    return math.exp(-x / 2.0)


def t_quantile(q: float, df: float) -> float:
    """Upper quantile: the t with P(T <= t) = q, by bisection on the tail."""
    if not 0.0 < q < 1.0:
        raise ValueError("q must lie in (0, 1)")
    if q < 0.5:
        return -t_quantile(1.0 - q, df)
    target = 2.0 * (1.0 - q)  # two-sided tail at the answer
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def bias_corrected_skew(n: int, g1: float | None) -> float | None:
    """Adjusted Fisher-Pearson skewness from the moment skewness g1."""
    if g1 is None or n < 3:
        return None
    return g1 * math.sqrt(n * (n - 1)) / (n - 2)


def bias_corrected_excess_kurtosis(n: int, g2: float | None) -> float | None:
    """Unbiased excess kurtosis from the moment excess kurtosis g2."""
    if g2 is None or n < 4:
        return None
    return ((n + 1) * g2 + 6.0) * (n - 1) / ((n - 2) * (n - 3))
