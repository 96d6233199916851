import math

import numpy as np
import pandas as pd

from rtspark.functions.pmf import discretised_gamma
from rtspark.operators.infections import trace_back


def _row(growth=0.03, masked=(10,), **changes):
    """Made-up series for the test: constant exponential growth, for which
    Rt = 1 / sum_s g[s] exp(-growth s)."""
    gi = np.array(discretised_gamma(2.0, 0.25, 20))
    delay = np.array([0.3, 0.4, 0.2, 0.1])
    infections = 200 * np.exp(growth * np.arange(14 + 56))
    y = np.random.default_rng(1).poisson(np.convolve(infections, delay)[14:70]).astype(float)
    y[list(masked)] = np.nan
    rt = 1 / sum(gi[s] * math.exp(-growth * s) for s in range(len(gi)))
    row = {"job_id": "j", "task_id": "t", "_chain": 1, "y": list(y), "gi": list(gi), "delay": list(delay), "trunc": [1.0],
           "rt_mean": 1.0, "rt_sd": 0.2, "alpha_sd": 0.02, "seed": 7, "disease": "test", "geo_value": "XX", "report_date": "2025-03-04",
           "chains": 1, "iter_warmup": 150, "iter_sampling": 200, "horizon": 7}
    return row | changes, rt


def test_a_peak_of_infections_comes_back_on_its_day():
    delay = np.array([0.1, 0.2, 0.3, 0.2, 0.1, 0.1])
    infections = 10 + 200 * np.exp(-((np.arange(70) - 40) ** 2) / 18)
    counts = np.convolve(infections, delay)[14:70]
    counts[[5, 30]] = np.nan
    found, expected = trace_back(counts, delay, rounds=200)
    truth = infections[14:]
    assert abs(int(found.argmax()) - int(truth.argmax())) <= 1
    assert abs((found > found.max() / 2).sum() - (truth > truth.max() / 2).sum()) <= 1
    assert np.nanmax(np.abs(expected / counts - 1)) < 0.05
    flat, _ = trace_back(np.full(20, 7.0), delay)
    assert np.allclose(flat, 7)
    nothing, _ = trace_back(np.full(4, np.nan), delay)
    assert np.isnan(nothing).all()
