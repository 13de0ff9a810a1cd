"""Distribution tails and quantiles used by the tests and intervals.

These run on aggregated rows only (one row per test or per interval), inside Arrow
batches, so plain ``math`` is enough.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Student t distribution function."""
    x = df / (df + t * t)
    tail = 0.5 * betainc_regularized(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) on ``df`` degrees of freedom."""
    if df <= 0 or t is None or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return min(1.0, betainc_regularized(df / 2.0, 0.5, df / (df + t * t)))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function."""
    if df <= 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def rank_sum_exact_counts(m: int, n: int) -> np.ndarray:
    """Number of arrangements giving each U = 0 .. m*n for samples of sizes m and n."""
    # f[i][j] over U, built by the recursion f(i, j) = f(i-1, j) shifted by j + f(i, j-1).
    prev = [np.ones(1) for _ in range(n + 1)]  # i = 0: only U = 0
    for i in range(1, m + 1):
        cur = [np.ones(1)]  # j = 0: only U = 0
        for j in range(1, n + 1):
            size = i * j + 1
            a = np.zeros(size)
            shifted = prev[j]
            a[j:j + len(shifted)] += shifted
            b = cur[j - 1]
            a[:len(b)] += b
            cur.append(a)
        prev = cur
    return prev[n]


def rank_sum_exact_p(u: float, m: int, n: int) -> float:
    """Two-sided exact p-value of the rank-sum statistic U (no ties)."""
    counts = rank_sum_exact_counts(m, n)
    total = counts.sum()
    cdf = np.cumsum(counts) / total
    if u > m * n / 2.0:
        k = int(round(u)) - 1
        upper = 1.0 - (cdf[k] if k >= 0 else 0.0)
        p = upper
    else:
        p = cdf[int(round(u))]
    return float(min(2.0 * p, 1.0))


def rank_sum_p(u: float, m: int, n: int, tie_sum: float, exact_limit: int = 50) -> float:
    """Two-sided rank-sum p-value: exact for small samples without ties, else normal.

    ``tie_sum`` is the sum of t^3 - t over the tie groups of the pooled sample.  The
    normal branch uses the continuity correction and the tie-corrected variance.
    """
    if m <= 0 or n <= 0:
        return float("nan")
    if m < exact_limit and n < exact_limit and tie_sum == 0:
        return rank_sum_exact_p(u, m, n)
    big_n = m + n
    var = m * n / 12.0 * ((big_n + 1) - tie_sum / (big_n * (big_n - 1)))
    if var <= 0:
        return float("nan")
    d = u - m * n / 2.0
    z = (d - math.copysign(0.5, d) if d != 0 else 0.0) / math.sqrt(var)
    return normal_two_sided(z)


@F.pandas_udf(T.DoubleType())
def rank_sum_p_udf(u: pd.Series, m: pd.Series, n: pd.Series, ties: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``rank_sum_p`` over one row per test."""
    return pd.Series([rank_sum_p(float(a), int(b), int(c), float(d)) for a, b, c, d in zip(u, m, n, ties)],
                     dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    """Student t quantile per row; NULL degrees of freedom below 1."""
    out = [t_quantile(float(a), float(b)) if b is not None and not pd.isna(b) and b >= 1 else None
           for a, b in zip(p, df)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student p-value per row."""
    out = [t_two_sided(float(a), float(b)) if not (pd.isna(a) or pd.isna(b)) else None for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")
