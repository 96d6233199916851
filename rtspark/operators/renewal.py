"""Renewal-equation operators on saved draws.

Each draw is an array over model time, so every quantity is an array
higher-order function evaluated JVM-side per draw row (``transform`` over time,
``aggregate`` over lags) and exploded once at the end. Work per draw is
time x PMF length; no Python runs here.

With I the infections, g the generation interval and d the delay (index s is
the mass at lag s):
  infectiousness[t] = sum_{s>=1, t-s>=1} g[s] I[t-s],  Rt[t] = I[t] / infectiousness[t]
  nowcast[t]        = sum_{s>=0, t-s>=1} d[s] I[t-s]
  observed[t]       = nowcast[t] * sum_{s=0}^{T-t} z[s]          (z normalised truncation)
  growth[t]         = ln I[t] - ln I[t-1]
  forecast: I[n0+k] = R_last * sum_{s>=1} g[s] I[n0+k-s], step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAW = ["job_id", "task_id", "_chain", "_iteration"]


def _at(arr: Column, i: Column) -> Column:
    """Element i (from 1) of an array."""
    return F.element_at(arr, i)


def _convolve_at(series: Column, pmf: Column, t: Column, first_lag: int) -> Column:
    """sum over s from ``first_lag`` to len(pmf) - 1 with t - s >= 1 of pmf[s] * series[t - s]."""
    last = F.least(F.size(pmf) - 1, t - 1)
    lags = F.sequence(F.lit(first_lag), F.greatest(last, F.lit(first_lag)))
    return F.when(last < first_lag, F.lit(0.0)).otherwise(
        F.aggregate(lags, F.lit(0.0), lambda acc, s: acc + _at(pmf, s + 1) * _at(series, t - s)))


def infectiousness_and_rt(infections: DataFrame) -> DataFrame:
    """Per draw and t >= 2: total infectiousness and Rt. ``infections`` has the
    draw keys, ``value`` (infections) and ``gi`` (generation interval)."""
    n = F.size("value")
    times = F.sequence(F.lit(2), F.greatest(n, F.lit(2)))
    per_t = F.transform(times, lambda t: F.struct(
        t.alias("time"), _convolve_at(F.col("value"), F.col("gi"), t, 1).alias("infectiousness"),
        _at(F.col("value"), t).alias("_i")))
    rows = infections.filter(n >= 2).select(*DRAW, F.explode(per_t).alias("_r")).select(*DRAW, "_r.*")
    inf = F.col("infectiousness")
    return rows.select(*DRAW, F.col("time").cast("int").alias("time"), inf,
                       F.when(inf != 0, F.col("_i") / inf).alias("rt"))


def nowcast(infections: DataFrame) -> DataFrame:
    """Per draw and t: expected final counts, infections convolved with the delay
   . ``infections`` has the draw keys, ``value`` and ``delay``."""
    n = F.size("value")
    per_t = F.transform(F.sequence(F.lit(1), n), lambda t: F.struct(
        t.alias("time"), _convolve_at(F.col("value"), F.col("delay"), t, 0).alias("expected_nowcast")))
    return (infections.filter(n >= 1).select(*DRAW, F.explode(per_t).alias("_r"))
            .select(*DRAW, F.col("_r.time").cast("int").alias("time"), "_r.expected_nowcast"))


def expected_observed(reports: DataFrame, window: int = 56) -> DataFrame:
    """Per draw and t in 1..window: the nowcast thinned by the share of cases
    reported by the window's last day. ``reports`` has the draw keys,
    ``value`` (nowcast) and ``z`` (normalised truncation PMF)."""
    cum = F.transform(F.sequence(F.lit(0), F.size("z") - 1),
                      lambda k: F.aggregate(F.slice(F.col("z"), 1, k + 1), F.lit(0.0), lambda a, x: a + x))
    with_cum = reports.withColumn("_cum", cum)
    per_t = F.transform(F.sequence(F.lit(1), F.lit(window)), lambda t: F.struct(
        t.alias("time"),
        (_at(F.col("value"), t) * _at(F.col("_cum"), F.least(F.lit(window) - t, F.size("z") - 1) + 1))
        .alias("expected_obs")))
    return (with_cum.select(*DRAW, F.explode(per_t).alias("_r"))
            .select(*DRAW, F.col("_r.time").cast("int").alias("time"), "_r.expected_obs"))


def growth_rate(infections: DataFrame) -> DataFrame:
    """Per draw and t >= 2: ln I[t] - ln I[t-1], NULL unless both are positive."""
    n = F.size("value")

    def ln(x):
        return F.when((x > 0) & ~F.isnan(x), F.log(x))
    per_t = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda t: F.struct(
        t.alias("time"), (ln(_at(F.col("value"), t)) - ln(_at(F.col("value"), t - 1))).alias("growth_rate")))
    return (infections.filter(n >= 2).select(*DRAW, F.explode(per_t).alias("_r"))
            .select(*DRAW, F.col("_r.time").cast("int").alias("time"), "_r.growth_rate"))


def forecast(draws: DataFrame) -> DataFrame:
    """Extend each draw's infections by its horizon, holding Rt fixed.

    ``draws`` has the draw keys, ``infections``, ``r_last`` (Rt on the window's
    last day), ``gi`` and ``horizon``. The last ``horizon`` saved values are
    dropped and recomputed step by step with ``aggregate``, each step reading
    the values the earlier steps appended.
    """
    h = F.col("horizon")
    base = F.slice(F.col("infections"), 1, F.size("infections") - h)

    def step(acc, k):
        t = F.size(acc) + 1
        return F.concat(acc, F.array(F.col("r_last") * _convolve_at(acc, F.col("gi"), t, 1)))
    extended = F.aggregate(F.sequence(F.lit(1), F.greatest(h, F.lit(1))), base, step)
    valid = draws.filter((h > 0) & (F.size("infections") > h))
    out = valid.select(*DRAW, F.posexplode(F.slice(extended, F.size(base) + 1, h)).alias("_k", "infections"))
    return out.select(*DRAW, (F.col("_k") + 1).cast("int").alias("step"), "infections")
