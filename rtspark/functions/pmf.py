"""Discretised gamma interval distributions.

With F the gamma distribution function (shape k, rate b) and G(x) the integral of
F from 0 to x (0 for x <= 0), the double-censored daily mass at lag k is
G(k+1) - 2 G(k) + G(k-1). Lag 0 is then set to 0 and the masses rescaled to sum
to 1. G has the closed form G(x) = x F_k(x) - (k / b) F_{k+1}(x), where F_{k+1}
is the distribution function with shape k + 1. F is the regularised lower
incomplete gamma function, evaluated here with the usual series and continued
fraction (Numerical Recipes, section 6.2), so non-integral shapes work too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-16
_MAX_ITER = 500


def _gamma_p_scalar(a: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return total * math.exp(log_prefix)
    # Continued fraction for the upper tail (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return 1.0 - math.exp(log_prefix) * h


def gamma_cdf(x: np.ndarray, shape: float, rate: float) -> np.ndarray:
    return np.array([_gamma_p_scalar(shape, rate * v) for v in x])


def cdf_integral(x: np.ndarray, shape: float, rate: float) -> np.ndarray:
    """G(x) = integral of the gamma CDF from 0 to x; 0 for x <= 0."""
    x = np.asarray(x, dtype=float)
    g = x * gamma_cdf(x, shape, rate) - (shape / rate) * gamma_cdf(x, shape + 1.0, rate)
    return np.where(x > 0, g, 0.0)


def discretised_gamma(shape, rate, max_lag) -> list[float] | None:
    """Daily masses for lags 0..max_lag with no mass at lag 0, summing to 1."""
    if shape is None or rate is None or max_lag is None:
        return None
    if not (shape > 0 and rate > 0) or max_lag < 1 or math.isnan(shape) or math.isnan(rate):
        return None
    lags = np.arange(int(max_lag) + 1, dtype=float)
    g = cdf_integral(np.concatenate([[-1.0], lags, [lags[-1] + 1.0]]), float(shape), float(rate))
    # Rounding leaves masses just below 0 in long tails.
    mass = np.maximum(g[2:] - 2.0 * g[1:-1] + g[:-2], 0.0)
    mass[0] = 0.0
    total = mass.sum()
    if not total > 0:
        return None
    return (mass / total).tolist()


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _discretise(shape: pd.Series, rate: pd.Series, max_lag: pd.Series) -> pd.Series:
    out = []
    for k, b, n in zip(shape, rate, max_lag):
        k = None if pd.isna(k) else float(k)
        b = None if pd.isna(b) else float(b)
        n = None if pd.isna(n) else int(n)
        out.append(discretised_gamma(k, b, n))
    return pd.Series(out, dtype=object)


def gamma_pmf(shape: Column, rate: Column, max_lag: Column) -> Column:
    """Column of discretised gamma PMFs (one short pandas call per Arrow batch)."""
    return _discretise(shape.cast("double"), rate.cast("double"), max_lag.cast("int"))
