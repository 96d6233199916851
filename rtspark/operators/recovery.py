"""Made-up epidemics with a known Rt, and the model's estimates of it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rtspark.operators.posterior import TASK
from rtspark.operators.predictive import negative_binomial, stable_seed
from rtspark.operators.renewal_posterior import posterior_draws
from rtspark.session import ship_package

# The made-up epidemics: steady infections before the window, fewer visits at weekends, noisy counts.
DAILY_INFECTIONS = 1000.0
LEAD_DAYS = 28
WEEKEND, WORKDAY = 0.75, 1.1
SIZE = 10.0

DAY = ["true_rt", "expected", "count", "rt_median", "rt_lower", "rt_upper", "count_lower", "count_upper"]


def expected_counts(rt: np.ndarray, interval: np.ndarray, delay: np.ndarray, first_date: dt.date) -> np.ndarray:
    """Expected daily counts of an epidemic with this Rt from ``first_date`` on."""
    infections = [DAILY_INFECTIONS] * LEAD_DAYS
    before = lambda t, s: infections[t - s] if t >= s else DAILY_INFECTIONS
    for r in rt:
        infections.append(r * sum(g * before(len(infections), s) for s, g in enumerate(interval) if s))
    weekday = [WEEKEND if (first_date + dt.timedelta(days=t)).weekday() > 4 else WORKDAY for t in range(len(rt))]
    return np.array([f * sum(d * before(LEAD_DAYS + t, s) for s, d in enumerate(delay)) for t, f in enumerate(weekday)])


def _refit(batches, settings: dict):
    for pdf in batches:
        for row in pdf.itertuples():
            rt, interval, delay = (np.array(v, float) for v in (row.true_rt, row.generation_interval, row.delay))
            expected = expected_counts(rt, interval, delay, row.first_date)
            rng = np.random.default_rng(stable_seed("recovery", row.job_id, row.task_id))
            count = negative_binomial(rng, expected, SIZE)
            found = posterior_draws(count, interval, delay, np.ones(1), settings["rt_prior_mean"], settings["rt_prior_sd"],
                                    settings["gp_alpha_sd"], 0, settings["iter_sampling"], rng)
            middle, low, high = np.quantile(found["R"], [0.5, 0.025, 0.975], axis=0)
            bounds = np.quantile(found["imputed_reports"], [0.025, 0.975], axis=0)
            yield pd.DataFrame({"job_id": row.job_id, "task_id": row.task_id,
                                "reference_date": [row.first_date + dt.timedelta(days=t) for t in range(len(rt))],
                                **dict(zip(DAY, (rt, expected, count, middle, low, high, *bounds), strict=True))})


def recovered_rt(epidemics: DataFrame, settings: dict) -> DataFrame:
    """One row per epidemic and day with the true Rt, the counts made from it and the model's estimates.

    ``epidemics`` has ``true_rt``, ``generation_interval``, ``delay`` and ``first_date``.
    """
    ship_package(epidemics.sparkSession)
    parallelism = epidemics.sparkSession.sparkContext.defaultParallelism * 4
    schema = f"job_id string, task_id string, reference_date date, {', '.join(f'{c} double' for c in DAY)}"
    return (epidemics.select(*TASK, "first_date", "true_rt", "generation_interval", "delay")
            .repartition(parallelism, *TASK).mapInPandas(lambda batches: _refit(batches, settings), schema))


def true_paths(draws: DataFrame, days: int) -> DataFrame:
    """The median Rt of each fit's first ``days`` days, as an array; fits that lack a day are left out."""
    value = F.when(~F.isnan("value"), F.col("value"))
    medians = (draws.filter("_variable = 'R'").select(*TASK, F.posexplode(F.slice("value", 1, days)).alias("position", "value"))
               .groupBy(*TASK, "position").agg(F.percentile(value, 0.5).alias("rt")).filter("rt is not null"))
    path = F.sort_array(F.collect_list(F.struct("position", "rt"))).getField("rt")
    return medians.groupBy(*TASK).agg(path.alias("true_rt")).filter(F.size("true_rt") == days)
