"""Tail probabilities of the Kolmogorov and chi-square distributions.

Spark has no distribution functions, so these run as Arrow-batched pandas UDFs. They
are applied only to small statistics tables (one row per window and feature), never to
raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _kolmogorov_cdf_exact(n: int, d: float) -> float:
    """P(D_n < d) by the Marsaglia-Tsang-Wang matrix method (2003)."""
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    idx = np.arange(m)
    diff = idx[:, None] - idx[None, :] + 1
    H = (diff >= 0).astype(float)
    powers = h ** np.arange(1, m + 1)
    H[:, 0] -= powers
    H[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        H[m - 1, 0] += (2 * h - 1) ** m
    # 1 / g! for g = 0..m; exp(-lgamma) underflows to 0 instead of overflowing
    inv_fact = np.array([math.exp(-math.lgamma(v + 1)) for v in range(m + 1)])
    H = np.where(diff > 0, H * inv_fact[np.clip(diff, 0, m)], H)
    # Row k of H^n, the only one needed, with a running power-of-ten exponent to avoid overflow.
    result = np.eye(m)[k - 1]
    r_exp = 0
    base = H.copy()
    b_exp = 0
    e = n
    while e > 0:
        if e & 1:
            result = result @ base
            r_exp += b_exp
            scale = np.abs(result).max()
            if scale > 1e140:
                result /= 1e140
                r_exp += 140
        e >>= 1
        if e:
            base = base @ base
            b_exp *= 2
            scale = np.abs(base).max()
            if scale > 1e140:
                base /= 1e140
                b_exp += 140
    s = result[k - 1]
    # multiply by n! / n^n, keeping the exponent in range
    for i in range(1, n + 1):
        s = s * i / n
        if abs(s) < 1e-140:
            s *= 1e140
            r_exp -= 140
    return float(s * 10.0 ** r_exp)


def _kolmogorov_tail(n: int, d: float) -> float:
    """Twice P(D_n+ >= d), the one-sided statistic (Birnbaum and Tingey 1951)."""
    j = np.arange(int(n * (1 - d)) + 1)
    j = j[1 - d - j / n > 0]
    log_fact = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1)))))
    terms = log_fact[n] - log_fact[j] - log_fact[n - j] + (j - 1) * np.log(d + j / n) + (n - j) * np.log(1 - d - j / n)
    return float(2 * d * np.exp(terms).sum())


def kolmogorov_sf(d: float, n: int) -> float:
    """P(D_n >= d) for the one-sample Kolmogorov statistic with sample size n."""
    if d is None or n is None or not np.isfinite(d) or n <= 0:
        return float("nan")
    n = int(n)
    if d <= 0:
        return 1.0
    if d >= 1:
        return 0.0
    if d <= 0.5 / n:
        return 1.0
    if n * d * d >= 18.5:
        return 0.0
    k = int(n * d) + 1
    if k <= 200 and n * d * d >= 4.5:
        # both sides pass d together with a chance below 1e-15, so the two tails just add up
        return _kolmogorov_tail(n, d)
    if k <= 200:
        return min(1.0, max(0.0, 1.0 - _kolmogorov_cdf_exact(n, d)))
    # Large n: limiting distribution with Vrbik's small-sample correction.
    sn = math.sqrt(n)
    z = sn * d
    z = z + 1.0 / (6.0 * sn) + (z - 1.0) / (4.0 * n)
    if z < 0.2:
        return 1.0
    total = 0.0
    for j in range(1, 101):
        total += (-1) ** (j - 1) * math.exp(-2.0 * j * j * z * z)
    return min(1.0, max(0.0, 2.0 * total))


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution, Q(dof / 2, x / 2)."""
    if x is None or dof is None or not np.isfinite(x) or dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a = dof / 2.0
    z = x / 2.0
    gln = math.lgamma(a)
    if z < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-z + a * math.log(z) - gln)
        return min(1.0, max(0.0, 1.0 - p))
    # continued fraction (modified Lentz)
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, max(0.0, math.exp(-z + a * math.log(z) - gln) * h))


@pandas_udf(DoubleType())
def _ks_pvalue_udf(d: pd.Series, n: pd.Series) -> pd.Series:
    out = [kolmogorov_sf(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None
           for a, b in zip(d, n)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _chi2_pvalue_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = [chi2_sf(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None
           for a, b in zip(x, dof)]
    return pd.Series(out, dtype="float64")


def ks_pvalue(statistic: Column, n_ref: Column, n_cur: Column) -> Column:
    """Two-sided KS p-value with N = round(n * m / (n + m)); null when a side is empty."""
    n_eff = F.round(n_ref.cast("double") * n_cur / F.greatest(n_ref + n_cur, F.lit(1))).cast("long")
    return F.when((n_ref > 0) & (n_cur > 0) & statistic.isNotNull(), _ks_pvalue_udf(statistic, n_eff))


def chi2_pvalue(statistic: Column, dof: Column) -> Column:
    return F.when(statistic.isNull(), F.lit(None).cast("double")).when(
        dof <= 0, F.lit(1.0)).otherwise(_chi2_pvalue_udf(statistic, dof))
