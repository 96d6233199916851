"""Comparisons over archived fits: each fit's observed series, and its draws as arrays over
the days from ``first_date``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rtspark.operators.posterior import TASK
from rtspark.operators.series import SERIES_KEYS


def _made() -> Column:
    """Orders the fits of one series by when they were made."""
    return F.struct("production_date", *TASK)


def daily_quantiles(draws: DataFrame, variable: str, levels: list[float]) -> DataFrame:
    """Quantiles of one variable per fit and array position over all its draws, as array ``q``.
    NULL and NaN draws are left out."""
    long = draws.filter(F.col("_variable") == variable).select(*TASK, F.posexplode("value").alias("position", "value"))
    return (long.groupBy(*TASK, "position")
            .agg(F.percentile(F.when(~F.isnan("value"), F.col("value")), F.array(*map(F.lit, levels))).alias("q")))


def interval_score(lower: Column, upper: Column, observed: Column, width: float) -> Column:
    """Width of a central interval plus a penalty for an observation outside of it."""
    outside = F.greatest(lower - observed, observed - upper, F.lit(0.0))
    return upper - lower + F.lit(2 / (1 - width)) * outside


def nowcast_scores(fits: DataFrame, draws: DataFrame, revisions: DataFrame) -> DataFrame:
    """Weighted interval score and coverage of each fit's predicted counts.

    ``revisions`` has the latest count of each day; days that no later vintage than the
    fit's own has reported are left out.
    """
    later = revisions.select("geo_value", "disease", "reference_date", F.col("latest_confirm").alias("observed"),
                             "latest_report_date").filter("observed is not null")
    predicted = daily_quantiles(draws, "imputed_reports", [0.5, 0.25, 0.75, 0.025, 0.975])
    days = (fits.select(*TASK, *SERIES_KEYS, "first_date").join(predicted, on=TASK)
            .withColumn("reference_date", F.date_add("first_date", F.col("position"))))
    scored = (days.join(later, on=["geo_value", "disease", "reference_date"])
              .filter(F.col("latest_report_date") > F.col("report_date")))
    observed, (median, l50, u50, l95, u95) = F.col("observed"), [F.col("q")[i] for i in range(5)]
    score = (F.abs(observed - median) / 2 + 0.25 * interval_score(l50, u50, observed, 0.5)
             + 0.025 * interval_score(l95, u95, observed, 0.95)) / 2.5
    return scored.select(
        *TASK, *SERIES_KEYS, "reference_date", F.datediff("reference_date", "report_date").alias("lead_days"),
        "observed", median.alias("median"), observed.between(l50, u50).alias("in_50"),
        observed.between(l95, u95).alias("in_95"), F.when(median.isNotNull(), score).alias("wis"))


def newly_masked(first: str, last: str) -> Column:
    """Days with a count in the first fit and NULL in the last, among the days both cover."""
    shift = F.datediff(f"{first}.first_date", f"{last}.first_date")
    series = F.col(f"{last}.confirm")

    def masked(count, i):
        at = i + shift
        return count.isNotNull() & (at >= 0) & (at < F.size(series)) & F.get(series, at).isNull()
    return F.size(F.filter(f"{first}.confirm", masked))


def rt_changes(fits: DataFrame, draws: DataFrame) -> DataFrame:
    """First and last fit of each series with their median Rt of the day before the report."""
    fit = F.struct(*TASK, "first_date", "confirm")
    pairs = (fits.groupBy(*SERIES_KEYS)
             .agg(F.count("*").alias("n"), F.min_by(fit, _made()).alias("first"), F.max_by(fit, _made()).alias("last"))
             .filter("n > 1"))
    day = lambda f: F.datediff("report_date", f"{f}.first_date") - 1
    wanted = (pairs.select(F.explode(F.array(*[F.struct(f"{f}.job_id", f"{f}.task_id", day(f).alias("day"))
                                               for f in ("first", "last")])).alias("w")).select("w.*"))
    value = F.get("value", F.col("day"))
    medians = (draws.filter("_variable = 'R'").join(wanted, on=TASK).groupBy(*TASK)
               .agg(F.percentile(F.when(~F.isnan(value), value), 0.5).alias("rt")))
    of = lambda f: medians.select(F.col("job_id").alias(f"{f}_job_id"), F.col("task_id").alias(f"{f}_task_id"),
                                  F.col("rt").alias(f"rt_{f}"))
    ids = [F.col(f"{f}.{c}").alias(f"{f}_{c}") for f in ("first", "last") for c in TASK]
    flat = pairs.select(*SERIES_KEYS, *ids, newly_masked("first", "last").alias("n_newly_masked"))
    return (flat.join(of("first"), on=["first_job_id", "first_task_id"], how="left")
            .join(of("last"), on=["last_job_id", "last_task_id"], how="left")
            .select(*SERIES_KEYS, "first_task_id", "last_task_id", "n_newly_masked", "rt_first", "rt_last",
                    (F.col("rt_last") - F.col("rt_first")).alias("rt_change")))


def _week_total(weeks_back: int) -> Column:
    week = F.slice(F.reverse("confirm"), 7 * weeks_back + 1, 7)
    return F.aggregate(week, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def _state(name: str) -> Column:
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", ""))


def withheld_series(exclusions: DataFrame, fits: DataFrame) -> DataFrame:
    """Distinct series and reasons that reviewers withheld, for report dates with fits."""
    return (exclusions.join(fits.select("report_date").distinct(), on="report_date", how="left_semi")
            .select("report_date", _state("state_abb").alias("geo_value"), F.col("pathogen").alias("disease"),
                    F.col("type").alias("reason_type"))
            .filter("geo_value is not null").distinct())


def release(fits: DataFrame, draws: DataFrame, withheld: DataFrame) -> DataFrame:
    """Daily Rt of each series' latest fit. Withheld series are left out, and series with few
    counts in one of the last two weeks keep their rows without figures."""
    fit = F.struct(*TASK, "first_date", "confirm", "low_case_count_threshold")
    latest = fits.groupBy(*SERIES_KEYS).agg(F.max_by(fit, _made()).alias("fit")).select(*SERIES_KEYS, "fit.*")
    kept = (latest.withColumn("_state", _state("geo_value"))
            .join(withheld.select("report_date", F.col("geo_value").alias("_state"), "disease"),
                  on=["report_date", "_state", "disease"], how="left_anti"))
    low = F.least(_week_total(0), _week_total(1)) < F.col("low_case_count_threshold")
    flagged = kept.select(*TASK, *SERIES_KEYS, "first_date", low.alias("low_case_count_flag"))
    days = flagged.join(daily_quantiles(draws, "R", [0.5, 0.025, 0.975]), on=TASK)
    rt = [F.when(~F.col("low_case_count_flag"), F.col("q")[i]).alias(name)
          for i, name in enumerate(("rt_median", "rt_lower", "rt_upper"))]
    return days.select(*SERIES_KEYS, F.date_add("first_date", F.col("position")).alias("reference_date"), *rt,
                       "low_case_count_flag",
                       F.when(F.col("low_case_count_flag"), "Not Estimated").otherwise("Estimated").alias("label"))
