"""Infections traced back from daily counts through the reporting delay.

Iterative deconvolution after Richardson and Lucy: each round scales a day's infections by how far
the counts that they lead to exceed what all infections together would give. A peak comes back on
its own day with its own width, which moving counts by the mean delay can't do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rtspark.session import ship_package

ROUNDS = 20


def trace_back(counts: np.ndarray, delay: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Infections and expected counts of the days of ``counts``, which are NaN where unknown.

    Infections that no known count can show are NaN.
    """
    days, lags = len(counts), len(delay)
    # Row t spreads the infections of day t - lags + 1 to day t over that day's count.
    spread = np.zeros((days, days + lags - 1))
    for lag, share in enumerate(delay):
        spread[np.arange(days), np.arange(days) + lags - 1 - lag] = share
    known = ~np.isnan(counts)
    seen, target = spread[known], np.maximum(counts[known], 0)
    shown = seen.sum(0)
    found = np.where(shown > 0, 1.0, 0.0)
    for _ in range(rounds):
        expected = seen @ found
        ratio = np.divide(target, expected, out=np.zeros_like(target), where=expected > 0)
        found = np.divide(found * (ratio @ seen), shown, out=np.zeros_like(found), where=shown > 0)
    expected = spread @ found
    return np.where(shown > 0, found, np.nan)[lags - 1:], expected


def _trace_batches(batches):
    for pdf in batches:
        found = [trace_back(np.array(c, float), np.array(d, float)) for c, d in zip(pdf["counts"], pdf["delay"], strict=True)]
        nullable = lambda v: [None if np.isnan(x) else float(x) for x in v]
        yield pd.DataFrame({"report_date": pdf["report_date"], "geo_value": pdf["geo_value"], "disease": pdf["disease"],
                            "infections": [nullable(i) for i, _ in found], "expected": [e.tolist() for _, e in found]})


def infection_curves(series: DataFrame) -> DataFrame:
    """Daily infections of every series.

    ``series`` has one row per series with ``counts`` over its calendar (NULL where unknown), the
    calendar's ``days`` and the ``delay`` distribution.
    """
    ship_package(series.sparkSession)
    keys = ["report_date", "geo_value", "disease"]
    schema = "report_date date, geo_value string, disease string, infections array<double>, expected array<double>"
    traced = series.select(*keys, "counts", "delay").mapInPandas(_trace_batches, schema)
    calendar = F.sequence(F.date_sub("report_date", F.size("expected")), F.date_sub("report_date", 1))
    return (traced.select(*keys, F.explode(F.arrays_zip(calendar.alias("reference_date"), "infections", "expected")).alias("day"))
            .select(*keys, "day.reference_date", "day.infections", "day.expected"))
