"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored disease label -> canonical disease name. COVID-19 counts are stored under
# the variant label; rows stored under the bare name 'COVID-19' are an older feed
# and are never selected, so that the two cannot be counted twice.
DISEASE_ALIASES = {"COVID-19/Omicron": "COVID-19", "Influenza": "Influenza", "RSV": "RSV", "test": "test"}

# Diseases a task may name.
DISEASES = ["COVID-19", "Influenza", "RSV"]
TASK_DISEASES = ["COVID-19", "Influenza", "RSV", "test"]

# Low-case-count thresholds used when a task gives none; 'test' is always 10.
DEFAULT_THRESHOLDS = {"COVID-19": 10, "Influenza": 10, "RSV": 5}
TEST_DISEASE_THRESHOLD = 10

NATIONAL = "US"
COUNT_METRIC = "count_ed_visits"
WINDOW_DAYS = 56


def literal_map(mapping: dict) -> Column:
    """A literal MAP column from a small Python dict."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def canonical_disease(stored: Column, aliases: dict | None = None) -> Column:
    """Canonical disease of a stored label, NULL for labels that are not selected."""
    return literal_map(aliases or DISEASE_ALIASES)[stored]


def in_force(start: Column, end: Column, day: Column) -> Column:
    """A version is in force on ``day`` when start <= day < end (open end when NULL)."""
    return (start <= day) & (end.isNull() | (end > day))


def window_start(report_date: Column, days: int = WINDOW_DAYS) -> Column:
    return F.date_sub(report_date, days)


def window_end(report_date: Column) -> Column:
    return F.date_sub(report_date, 1)


def state_geography(geo: Column) -> Column:
    """A planned state geography: exactly two upper-case letters, not the nation."""
    return geo.rlike("^[A-Z]{2}$") & (geo != F.lit(NATIONAL))


def threshold_for(disease: Column, thresholds: Column | None = None) -> Column:
    """The low-count threshold of a disease: 'test' is always 10, otherwise the
    entry of the threshold map (NULL when it has none)."""
    table = thresholds if thresholds is not None else literal_map(DEFAULT_THRESHOLDS)
    return F.when(disease == F.lit("test"), F.lit(TEST_DISEASE_THRESHOLD)).otherwise(
        F.try_element_at(table, disease).cast("int"))


def pmf_status(value: Column, tolerance: float = 1e-10) -> Column:
    """'not_a_pmf' for an empty array or one holding NULL; 'invalid_pmf' when an
    element is outside [0, 1] or NaN, or the sum is not 1 within ``tolerance``;
    otherwise 'valid'. Zeros are valid elements."""
    has_null = F.exists(value, lambda x: x.isNull())
    out_of_range = F.exists(value, lambda x: F.isnan(x) | (x < 0) | (x > 1))
    total = F.aggregate(value, F.lit(0.0), lambda acc, x: acc + x)
    return (F.when(value.isNull() | (F.size(value) == 0) | has_null, F.lit("not_a_pmf"))
            .when(out_of_range | (F.abs(total - F.lit(1.0)) > F.lit(tolerance)), F.lit("invalid_pmf"))
            .otherwise(F.lit("valid")))


def array_sum(value: Column) -> Column:
    return F.aggregate(value, F.lit(0.0), lambda acc, x: acc + x)


def interpolated_quantile(sorted_values: Column, n: Column, p: Column) -> Column:
    """The p quantile of an ascending array at position 1 + (n - 1) p, linearly
    interpolated (NULL for an empty array)."""
    pos = (n - F.lit(1)) * p
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + F.lit(1), n - F.lit(1))
    frac = pos - lo
    lo_v = F.element_at(sorted_values, lo + F.lit(1))
    hi_v = F.element_at(sorted_values, hi + F.lit(1))
    return F.when(n > 0, lo_v + (hi_v - lo_v) * frac)
