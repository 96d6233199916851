"""Posterior reshaping and summaries over saved fits.

Saved draws are one row per (task, chain, iteration, variable) holding the
variable's values over model time as an array. Work that depends on a draw as a
whole (numbering, per-chain order) runs on those array rows; only then are the
arrays exploded into long rows. Summaries group by (task, variable, time), whose
size is the number of draws, never the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rtspark.functions.columns import interpolated_quantile, literal_map

TASK = ["job_id", "task_id"]
DRAW = ["job_id", "task_id", "_chain", "_iteration"]

# The five published variables and their standard output names.
PUBLISHED = ["reports", "imputed_reports", "obs_reports", "R", "r"]
STANDARD_NAMES = {"reports": "expected_nowcast_cases", "imputed_reports": "pp_nowcast_cases",
                  "obs_reports": "expected_obs_cases", "R": "Rt", "r": "growth_rate"}
OBSERVED = "processed_obs_data"

SAMPLE_COLUMNS = ["job_id", "task_id", "time", "_variable", "_chain", "_iteration", "_draw", "value",
                  "reference_date", "geo_value", "model", "disease"]
SUMMARY_COLUMNS = ["job_id", "task_id", "time", "_variable", "value", "_lower", "_upper", "_width", "_point",
                   "_interval", "reference_date", "geo_value", "model", "disease"]


def long_draws(draws: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """One row per (task, variable, draw, time) of the published variables.

    ``_draw`` numbers a task's (chain, iteration) pairs from 1 in chain, then
    iteration order; it is computed on the array rows before they are exploded.
    """
    variables = variables or PUBLISHED
    numbered = (draws.select(*DRAW).distinct()
                .withColumn("_draw", F.dense_rank().over(Window.partitionBy(*TASK).orderBy("_chain", "_iteration"))
                            .cast("int")))
    chosen = draws.filter(F.col("_variable").isin(variables))
    rows = chosen.join(numbered, on=DRAW, how="inner")
    return rows.select(*TASK, "_variable", "_chain", "_iteration", "_draw",
                       F.posexplode("value").alias("_pos", "value")) \
        .select(*TASK, "_variable", (F.col("_pos") + 1).cast("int").alias("time"), "_chain", "_iteration",
                "_draw", "value")


def date_map(fit_dates: DataFrame) -> DataFrame:
    """Dated model times per task and variable; 'imputed_reports' dates are
    copied to 'obs_reports' and 'reports'."""
    base = (fit_dates.filter(F.col("time").isNotNull() & F.col("reference_date").isNotNull())
            .select(*TASK, "_variable", "time", "reference_date").distinct())
    imputed = base.filter(F.col("_variable") == F.lit("imputed_reports"))
    copies = [imputed.withColumn("_variable", F.lit(v)) for v in ("obs_reports", "reports")]
    out = base
    for c in copies:
        out = out.unionByName(c)
    return out.distinct()


def task_labels(configs: DataFrame) -> DataFrame:
    """geo_value, disease, model and widths per task_id from parsed configs
    (copies of one task's config agree, so any one is taken)."""
    return (configs.groupBy("task_id")
            .agg(F.first("geo_value").alias("geo_value"), F.first("disease").alias("disease"),
                 F.first("model").alias("model"), F.first("quantile_width").alias("quantile_width"),
                 F.first("horizon").alias("horizon"), F.first("max_treedepth").alias("max_treedepth"),
                 F.first("report_date").alias("report_date"),
                 F.first("low_case_count_threshold").alias("low_case_count_threshold"),
                 F.first("seed").alias("seed"), F.first("config_path").alias("config_path")))


def observation_rows(observations: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per observed day, with the model time mapped to its date among the
    task's dated published variables. Dates are deduplicated before the join."""
    times = (dates.filter(F.col("_variable").isin(PUBLISHED))
             .groupBy(*TASK, "reference_date").agg(F.min("time").alias("time")))
    return (observations.join(times, on=TASK + ["reference_date"], how="left")
            .select(*TASK, "time", F.lit(OBSERVED).alias("_variable"), F.col("confirm").alias("value"),
                    "reference_date"))


def standard_name(column) -> F.Column:
    return F.coalesce(literal_map(STANDARD_NAMES)[column], column)


def _label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels.select("task_id", "geo_value", "model", "disease"), on="task_id", how="left")


def _dates_by_time(dates: DataFrame) -> DataFrame:
    """One map from model time to date for each task and variable."""
    once = dates.groupBy(*TASK, "_variable", "time").agg(F.min("reference_date").alias("reference_date"))
    return once.groupBy(*TASK, "_variable").agg(F.map_from_entries(F.collect_list(F.struct("time", "reference_date"))).alias("_dates"))


def samples(draws: DataFrame, fit_dates: DataFrame, observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Publishable samples: dated, renamed draws plus observation rows."""
    return long_samples(sample_days(draws, fit_dates, observations, labels))


def sample_days(draws: DataFrame, fit_dates: DataFrame, observations: DataFrame, labels: DataFrame) -> DataFrame:
    """The samples as one row per task, variable and day, with its draws in the array ``_points``.

    Dates, labels and the order of the published table are settled on these rows, which are as many
    times fewer than the samples as a task has draws. ``_raw_variable`` is the name before renaming.
    """
    dates = date_map(fit_dates)
    numbered = (draws.select(*DRAW).distinct()
                .withColumn("_draw", F.dense_rank().over(Window.partitionBy(*TASK).orderBy("_chain", "_iteration")).cast("int")))
    together = (draws.filter(F.col("_variable").isin(PUBLISHED)).join(numbered, on=DRAW).groupBy(*TASK, "_variable")
                .agg(F.collect_list(F.struct("_chain", "_iteration", "_draw", "value")).alias("_draws"),
                     F.max(F.size("value")).alias("_days"))
                .filter("_days > 0").join(_dates_by_time(dates), on=TASK + ["_variable"], how="left"))

    def day(i):
        covering = F.filter("_draws", lambda draw: F.size(draw["value"]) >= i)
        points = F.transform(covering, lambda draw: F.struct(draw["_chain"].alias("_chain"), draw["_iteration"].alias("_iteration"),
                                                             draw["_draw"].alias("_draw"), F.get(draw["value"], i - 1).alias("value")))
        return F.struct(i.alias("time"), F.try_element_at("_dates", i).alias("reference_date"), points.alias("_points"))
    days = together.select(*TASK, "_variable", F.inline(F.transform(F.sequence(F.lit(1), "_days"), day)))
    none = F.lit(None).cast("int")
    seen = observation_rows(observations, dates).select(
        *TASK, "_variable", "time", "reference_date",
        F.array(F.struct(none.alias("_chain"), none.alias("_iteration"), none.alias("_draw"), "value")).alias("_points"))
    rows = days.unionByName(seen).withColumn("_raw_variable", F.col("_variable"))
    return _label(rows.withColumn("_variable", standard_name(F.col("_variable"))), labels)


def fitted_draws(fits: DataFrame) -> DataFrame:
    """The draws of new fits as saved draws: one row per draw and variable with its values by day."""
    def draw(k):
        return F.struct(F.get("chains", F.floor(k / F.col("n_draws")).cast("int")).alias("_chain"), (k % F.col("n_draws") + 1).alias("_iteration"),
                        F.transform("days", lambda day: F.get(day, k).cast("double")).alias("value"))
    draws = F.transform(F.sequence(F.lit(0), F.size("chains") * F.col("n_draws") - 1), draw)
    return fits.select(*TASK, "_variable", F.inline(draws)).select(*DRAW, "_variable", "value")


def fitted_days(fits: DataFrame, tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """The samples of new fits as one row per task, variable and day, like ``sample_days``.

    Nothing is shuffled: the tasks' labels and observed days are small and are sent to the draws.
    The observed days come along with one of the variables.
    """
    labels = tasks.select(*TASK, "geo_value", "model", "disease", "min_reference_date")
    seen = (observations.join(labels.select(*TASK, "min_reference_date"), on=TASK).groupBy(*TASK)
            .agg(F.collect_list(F.struct((F.datediff("reference_date", "min_reference_date") + 1).alias("time"), F.lit(OBSERVED).alias("_raw_variable"),
                                         F.lit(None).cast("array<float>").alias("_values"), F.col("confirm").alias("_observed"))).alias("_seen"))
            .withColumn("_variable", F.lit("R")))
    rows = (fits.filter(F.col("_variable").isin(PUBLISHED)).join(F.broadcast(labels), on=TASK)
            .join(F.broadcast(seen), on=TASK + ["_variable"], how="left"))
    days = F.transform("days", lambda day, i: F.struct((i + 1).alias("time"), F.col("_variable").alias("_raw_variable"), day.alias("_values"),
                                                       F.lit(None).cast("double").alias("_observed")))
    both = F.when(F.col("_seen").isNull(), days).otherwise(F.concat(days, "_seen"))
    return (rows.select(*TASK, "geo_value", "model", "disease", "min_reference_date", "chains", "n_draws", F.inline(both))
            .withColumn("_variable", standard_name(F.col("_raw_variable")))
            .withColumn("reference_date", F.date_add("min_reference_date", F.col("time") - 1)))


def fitted_samples(days: DataFrame) -> DataFrame:
    """One row per draw and day of ``fitted_days``, in its order."""
    position, n = F.col("_position"), F.col("n_draws")
    return days.select("*", F.posexplode_outer("_values").alias("_position", "_value")).withColumns({
        "_chain": F.get("chains", F.floor(position / n).cast("int")), "_iteration": position % n + 1, "_draw": position + 1,
        "value": F.coalesce(F.col("_value").cast("double"), "_observed")}).select(*SAMPLE_COLUMNS)


def _sorted_values(values: Column) -> Column:
    return F.sort_array(F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x)))


def fitted_sorted_days(fits: DataFrame, labels: DataFrame) -> DataFrame:
    """Each variable's sorted draws by day, with the task's interval widths, for ``quantile_summaries``."""
    chosen = fits.filter(F.col("_variable").isin(PUBLISHED)).join(F.broadcast(labels.select("task_id", "quantile_width")), on="task_id", how="left")
    return (chosen.select(*TASK, "_variable", _widths().alias("_widths"), F.posexplode("days").alias("_position", "_values"))
            .select(*TASK, "_variable", (F.col("_position") + 1).alias("time"), "_widths", _sorted_values(F.col("_values").cast("array<double>")).alias("_sorted")))


def _widths() -> Column:
    return F.coalesce(F.col("quantile_width"), F.array(F.lit(0.5), F.lit(0.95)))


def long_samples(days: DataFrame) -> DataFrame:
    """One row per draw and day, in the order of ``days``."""
    return days.select("*", F.inline("_points")).select(*SAMPLE_COLUMNS)


def quantile_summaries(draws: DataFrame, fit_dates: DataFrame, observations: DataFrame, labels: DataFrame,
                       approximate: bool = False, keep_raw_name: bool = False, accuracy: int = 10000,
                       sorted_days: DataFrame | None = None) -> DataFrame:
    """Median and central intervals per task, variable, time and width.

    Exact quantiles sort each group's draws and interpolate at 1 + (n - 1) p, so
    every task may carry its own widths. The approximate form uses
    ``percentile_approx`` over the union of the configured probabilities. Draws that are
    sorted already are taken from ``sorted_days``.
    """
    widths = _widths()
    keys = TASK + ["_variable", "time"]
    if approximate:
        long = long_draws(draws).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
        labelled = long.join(labels.select("task_id", "quantile_width"), on="task_id", how="left")
        probs = _probabilities(labels)
        grouped = (labelled.groupBy(*keys).agg(
            F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
            F.first(widths).alias("_widths")))

        def at(p):
            index = F.array_position(F.array(*[F.lit(x) for x in probs]), F.round(p, 12))
            return F.element_at("_q", index.cast("int"))
        per_width = grouped.select(*keys, F.explode("_widths").alias("_width"), "_q")
        stats = per_width.select(*keys, "_width", at(F.lit(0.5)).alias("value"),
                                 at((1 - F.col("_width")) / 2).alias("_lower"),
                                 at((1 + F.col("_width")) / 2).alias("_upper"))
    else:
        if sorted_days is None:
            sorted_days = _sorted_days(draws, labels)
        n = F.size("_sorted")
        per_width = sorted_days.select(*keys, F.explode("_widths").alias("_width"), "_sorted")
        stats = per_width.select(
            *keys, "_width",
            interpolated_quantile(F.col("_sorted"), n, F.lit(0.5)).alias("value"),
            interpolated_quantile(F.col("_sorted"), n, (1 - F.col("_width")) / 2).alias("_lower"),
            interpolated_quantile(F.col("_sorted"), n, (1 + F.col("_width")) / 2).alias("_upper"))
    dates = date_map(fit_dates)
    stats = (stats.withColumn("_point", F.lit("median")).withColumn("_interval", F.lit("qi"))
             .join(dates, on=TASK + ["_variable", "time"], how="left"))
    obs = observation_rows(observations, dates)
    rows = stats.unionByName(obs, allowMissingColumns=True)
    rows = rows.withColumn("_raw_variable", F.col("_variable")).withColumn("_variable", standard_name(F.col("_variable")))
    cols = SUMMARY_COLUMNS + (["_raw_variable"] if keep_raw_name else [])
    return _label(rows, labels).select(*cols)


def _sorted_days(draws: DataFrame, labels: DataFrame) -> DataFrame:
    """A task's draws of one variable meet as whole arrays; their values are sorted day by day."""
    together = (draws.filter(F.col("_variable").isin(PUBLISHED)).groupBy(*TASK, "_variable")
                .agg(F.collect_list("value").alias("_draws"), F.max(F.size("value")).alias("_days")).filter("_days > 0")
                .join(labels.select("task_id", "quantile_width"), on="task_id", how="left"))
    of_day = lambda i: _sorted_values(F.transform("_draws", lambda draw: F.get(draw, i - 1)))
    days = F.transform(F.sequence(F.lit(1), "_days"), lambda i: F.struct(i.alias("time"), of_day(i).alias("_sorted")))
    return together.select(*TASK, "_variable", _widths().alias("_widths"), F.inline(days))


def _probabilities(labels: DataFrame) -> list[float]:
    """Every quantile level the configured widths need: 0.5 and (1 +/- w) / 2.

    The distinct widths are a handful of numbers, so they are fetched once to
    build the literal probability array that ``percentile_approx`` requires.
    """
    rows = (labels.select(F.explode(F.coalesce("quantile_width", F.array(F.lit(0.5), F.lit(0.95)))).alias("w"))
            .distinct().collect())
    widths = {0.5, 0.95} | {float(r.w) for r in rows if r.w is not None}
    probs = {0.5}
    for w in widths:
        probs |= {round((1 - w) / 2, 12), round((1 + w) / 2, 12)}
    return sorted(probs)


def value_at_time(draws: DataFrame, variable: str, time: int) -> DataFrame:
    """One value per draw: element ``time`` (from 1) of ``variable``."""
    return (draws.filter(F.col("_variable") == F.lit(variable))
            .select(*DRAW, F.try_element_at("value", F.lit(time)).alias("value")))


def rt_headline(draws: DataFrame, fit_dates: DataFrame, labels: DataFrame, time: int = 56) -> DataFrame:
    """Rt median, 95% interval and probability above one on the window's last day."""
    values = value_at_time(draws, "R", time).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    stats = values.groupBy(*TASK).agg(
        F.percentile("value", F.array(F.lit(0.5), F.lit(0.025), F.lit(0.975))).alias("_q"),
        F.avg(F.when(F.col("value").isNotNull(), (F.col("value") > 1).cast("double"))).alias("prob_above_one"))
    dates = (date_map(fit_dates).filter((F.col("_variable") == "R") & (F.col("time") == time))
             .select(*TASK, "reference_date"))
    out = stats.join(dates, on=TASK, how="left").join(labels.select("task_id", "geo_value", "disease"),
                                                      on="task_id", how="left")
    return out.select(*TASK, "geo_value", "disease", "reference_date",
                      F.col("_q")[0].alias("rt_median"), F.col("_q")[1].alias("rt_lower"),
                      F.col("_q")[2].alias("rt_upper"), "prob_above_one")


def growth_probability(draws: DataFrame, fit_dates: DataFrame) -> DataFrame:
    """Per task and time: share of draws with Rt above one."""
    long = long_draws(draws, ["R"])
    valid = ~F.isnan("value")
    stats = long.groupBy(*TASK, "time").agg(
        F.count_if(valid).alias("n_draws"),
        F.avg(F.when(valid, (F.col("value") > 1).cast("double"))).alias("prob_above_one"))
    dates = date_map(fit_dates).filter(F.col("_variable") == "R").select(*TASK, "time", "reference_date")
    return stats.join(dates, on=TASK + ["time"], how="left").select(
        *TASK, "time", "reference_date", "n_draws", "prob_above_one")
