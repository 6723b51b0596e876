"""Tail probabilities used by univariate tests.

Spark has no built-in F or Student t distribution, so the upper tail of
F(1, d) is evaluated in a vectorised pandas UDF (Arrow batches, NumPy inside
the task). It uses the identity P(F > f) = I_x(d/2, 1/2) with x = d/(d + f),
the regularised incomplete beta function, evaluated by its continued fraction
(modified Lentz method) in log space.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 3e-16
_MAX_ITER = 5000


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, element-wise."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < _EPS
        if done.all():
            break
    return h


def betainc_regularized(a, b, x) -> np.ndarray:
    """I_x(a, b) for arrays of a, b > 0 and 0 ≤ x ≤ 1."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.full(x.shape, np.nan)
    lgam = np.vectorize(math.lgamma, otypes=[float])
    inside = (x > 0) & (x < 1)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    if inside.any():
        ai, bi, xi = a[inside], b[inside], x[inside]
        log_front = lgam(ai + bi) - lgam(ai) - lgam(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inside] = np.clip(res, 0.0, 1.0)
    return out


def f_one_sf(f, d) -> np.ndarray:
    """Upper tail P(F > f) of the F distribution with 1 and ``d`` degrees of freedom."""
    f = np.asarray(f, dtype=float)
    d = np.asarray(d, dtype=float)
    f, d = np.broadcast_arrays(f, d)
    out = np.full(f.shape, np.nan)
    ok = np.isfinite(d) & (d > 0) & ~np.isnan(f)
    pos_inf = ok & np.isposinf(f)
    out[pos_inf] = 0.0
    fin = ok & np.isfinite(f)
    if fin.any():
        ff = np.maximum(f[fin], 0.0)
        dd = d[fin]
        out[fin] = betainc_regularized(dd / 2.0, 0.5, dd / (dd + ff))
    return out


@F.pandas_udf(DoubleType())
def _f_one_sf_udf(f: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series(f_one_sf(f.to_numpy(dtype=float, na_value=np.nan), d.to_numpy(dtype=float, na_value=np.nan)))


def f_one_pvalue(f: Column, d: Column) -> Column:
    """Column of P(F(1, d) > f); null where f or d is null."""
    return F.when(f.isNotNull() & d.isNotNull(), _f_one_sf_udf(f.cast("double"), d.cast("double")))
