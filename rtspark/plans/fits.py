"""Jobs over saved fits: long draws, date map, samples, quantile summaries,
headline Rt, diagnostics, renewal quantities recomputed from draws, predictive
noise, the release table and the partitioned publication of outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.operators import diagnostics as D
from rtspark.operators import posterior as O
from rtspark.operators import renewal as M
from rtspark.operators import review as R
from rtspark.operators.parameters import normalised
from rtspark.plans.configs import parameters_of
from rtspark.plans.parameters import latest_truncation_of
from rtspark.session import scratch_path
from rtspark.sources import configs as C
from rtspark.sources import tables
from rtspark.sources.fit_tables import publish_outputs, read_task_partitioned, write_task_partitioned


def labels_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task_id: geography, disease, model, widths and horizon from its parsed config."""
    return O.task_labels(C.parsed_configs(tables.task_configs(spark, data_dir)))


def _draws(spark, data_dir):
    return tables.posterior_draws(spark, data_dir)


# Task labels from every config body that parses, for the reference SQL below.
_PARSED_CONFIGS_SQL = """
cfg AS (
  SELECT json_extract_string(body, '$.task_id') AS task_id,
         any_value(json_extract_string(body, '$.geo_value')) AS geo_value,
         any_value(json_extract_string(body, '$.disease')) AS disease,
         any_value(TRY_CAST(json_extract(body, '$.sampler_opts.max_treedepth') AS INTEGER)) AS max_treedepth
  FROM task_configs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY 1
)"""


# --- reshaping and summaries ----------------------------------------------------------

def long_posterior_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long row per draw, published variable and day."""
    return O.long_draws(_draws(spark, data_dir)).select(
        "job_id", "task_id", "_variable", "time", "_chain", "_iteration", "_draw", "value")


LONG_POSTERIOR_DRAWS_SQL = """
WITH d AS (
  SELECT *, dense_rank() OVER (PARTITION BY job_id, task_id ORDER BY _chain, _iteration)::INT AS _draw
  FROM (SELECT DISTINCT job_id, task_id, _chain, _iteration FROM posterior_draws)
)
SELECT p.job_id, p.task_id, p._variable, u.i::INT AS time, p._chain, p._iteration, d._draw, p.value[u.i] AS value
FROM posterior_draws p JOIN d USING (job_id, task_id, _chain, _iteration),
     LATERAL (SELECT unnest(range(1, len(p.value) + 1)) AS i) u
WHERE p._variable IN ('reports', 'imputed_reports', 'obs_reports', 'R', 'r')"""


def posterior_date_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of each model time per task and variable."""
    return O.date_map(tables.fit_dates(spark, data_dir))


POSTERIOR_DATE_MAP_SQL = """
WITH b AS (SELECT DISTINCT job_id, task_id, _variable, time, reference_date FROM fit_dates
           WHERE time IS NOT NULL AND reference_date IS NOT NULL)
SELECT * FROM b
UNION SELECT job_id, task_id, 'obs_reports', time, reference_date FROM b WHERE _variable = 'imputed_reports'
UNION SELECT job_id, task_id, 'reports', time, reference_date FROM b WHERE _variable = 'imputed_reports'"""


def posterior_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, renamed draws of the five published variables plus observations."""
    return O.samples(_draws(spark, data_dir), tables.fit_dates(spark, data_dir),
                     tables.fit_observations(spark, data_dir), labels_of(spark, data_dir))


def posterior_quantile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and central intervals per task, variable, day and width."""
    return O.quantile_summaries(_draws(spark, data_dir), tables.fit_dates(spark, data_dir),
                                tables.fit_observations(spark, data_dir), labels_of(spark, data_dir))


def approx_quantile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate (percentile_approx) median and intervals for very many draws."""
    return O.quantile_summaries(_draws(spark, data_dir), tables.fit_dates(spark, data_dir),
                                tables.fit_observations(spark, data_dir), labels_of(spark, data_dir),
                                approximate=True)


def latest_rt_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rt median, 95% interval and probability above one on the window's last day."""
    return O.rt_headline(_draws(spark, data_dir), tables.fit_dates(spark, data_dir), labels_of(spark, data_dir))


LATEST_RT_ESTIMATES_SQL = "WITH " + _PARSED_CONFIGS_SQL.strip() + """,
r AS (SELECT job_id, task_id, value[56] AS v FROM posterior_draws WHERE _variable = 'R'),
dm AS (SELECT DISTINCT job_id, task_id, reference_date FROM fit_dates
       WHERE _variable = 'R' AND time = 56 AND reference_date IS NOT NULL)
SELECT r.job_id, r.task_id, cfg.geo_value, cfg.disease, dm.reference_date,
       quantile_cont(v, 0.5) FILTER (WHERE NOT isnan(v)) AS rt_median,
       quantile_cont(v, 0.025) FILTER (WHERE NOT isnan(v)) AS rt_lower,
       quantile_cont(v, 0.975) FILTER (WHERE NOT isnan(v)) AS rt_upper,
       avg(CASE WHEN v > 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT isnan(v)) AS prob_above_one
FROM r LEFT JOIN dm USING (job_id, task_id) LEFT JOIN cfg ON cfg.task_id = r.task_id
GROUP BY r.job_id, r.task_id, cfg.geo_value, cfg.disease, dm.reference_date"""


def rt_growth_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posterior probability that Rt is above one."""
    return O.growth_probability(_draws(spark, data_dir), tables.fit_dates(spark, data_dir))


RT_GROWTH_PROBABILITY_SQL = """
WITH r AS (
  SELECT job_id, task_id, u.i::INT AS time, value[u.i] AS v
  FROM posterior_draws, LATERAL (SELECT unnest(range(1, len(value) + 1)) AS i) u
  WHERE _variable = 'R'
), dm AS (
  SELECT DISTINCT job_id, task_id, time, reference_date FROM fit_dates
  WHERE _variable = 'R' AND time IS NOT NULL AND reference_date IS NOT NULL
)
SELECT r.job_id, r.task_id, r.time, dm.reference_date, count(*) FILTER (WHERE NOT isnan(v)) AS n_draws,
       avg(CASE WHEN v > 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT isnan(v)) AS prob_above_one
FROM r LEFT JOIN dm USING (job_id, task_id, time)
GROUP BY r.job_id, r.task_id, r.time, dm.reference_date"""



# --- diagnostics -------------------------------------------------------------------

def split_rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-chain R-hat of every element of every saved parameter."""
    return D.split_rhat(_draws(spark, data_dir))


SPLIT_RHAT_SQL = """
WITH x AS (
  SELECT job_id, task_id, _variable, _chain, _iteration, u.i::INT AS time, value[u.i] AS v
  FROM posterior_draws, LATERAL (SELECT unnest(range(1, len(value) + 1)) AS i) u
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_id, _variable, time, _chain ORDER BY _iteration) AS rk,
         count(*) OVER (PARTITION BY job_id, task_id, _variable, time, _chain) AS len
  FROM x
), sized AS (
  SELECT *, (min(len) OVER (PARTITION BY job_id, task_id, _variable, time)) // 2 AS n FROM ranked
), halves AS (
  SELECT job_id, task_id, _variable, time, _chain,
         CASE WHEN rk <= n THEN 0 WHEN rk > len - n THEN 1 END AS half, n, v
  FROM sized
), half_stats AS (
  SELECT job_id, task_id, _variable, time, _chain, half, avg(v) AS m, var_samp(v) AS s2, any_value(n) AS n
  FROM halves WHERE half IS NOT NULL GROUP BY ALL
), element AS (
  SELECT job_id, task_id, _variable, time, avg(s2) AS w, var_samp(m) AS b, any_value(n) AS n
  FROM half_stats GROUP BY ALL
), nan_check AS (
  SELECT job_id, task_id, _variable, time, bool_or(isnan(v)) AS has_nan FROM x GROUP BY ALL
)
SELECT c.job_id, c.task_id, c._variable, c.time,
       CASE WHEN NOT c.has_nan AND e.n >= 2 AND e.w > 0 THEN sqrt(((e.n - 1) / e.n * e.w + e.b) / e.w) END AS rhat
FROM nan_check c LEFT JOIN element e USING (job_id, task_id, _variable, time)"""


def high_rhat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: defined R-hats, those above 1.05, and their share."""
    draws = _draws(spark, data_dir)
    return D.high_rhat_share(D.split_rhat(draws), draws)


HIGH_RHAT_SHARE_SQL = "WITH rh AS (" + SPLIT_RHAT_SQL.strip() + """)
SELECT t.job_id, t.task_id, count(rh.rhat) AS n_rhat, count(rh.rhat) FILTER (WHERE rh.rhat > 1.05) AS n_high_rhat,
       CASE WHEN count(rh.rhat) > 0 THEN (count(rh.rhat) FILTER (WHERE rh.rhat > 1.05)) / count(rh.rhat) END
         AS p_high_rhat
FROM (SELECT DISTINCT job_id, task_id FROM posterior_draws) t LEFT JOIN rh USING (job_id, task_id)
GROUP BY t.job_id, t.task_id"""


def sampler_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: acceptance, divergences and tree-depth saturation."""
    return D.sampler_health(tables.sampler_trace(spark, data_dir), labels_of(spark, data_dir))


SAMPLER_HEALTH_SQL = "WITH " + _PARSED_CONFIGS_SQL.strip() + """,
per_chain AS (
  SELECT job_id, task_id, _chain, avg(accept_stat) AS a, count(*) FILTER (WHERE accept_stat IS NULL) AS nn
  FROM sampler_trace GROUP BY ALL
), acc AS (
  SELECT job_id, task_id, CASE WHEN sum(nn) = 0 THEN avg(a) END AS mean_accept_stat FROM per_chain GROUP BY ALL
)
SELECT t.job_id, t.task_id, acc.mean_accept_stat, avg(t.divergent::INTEGER)::DOUBLE AS p_divergent,
       count(*) FILTER (WHERE t.divergent) AS n_divergent,
       avg(CASE WHEN c.max_treedepth IS NOT NULL THEN (t.treedepth >= c.max_treedepth)::INTEGER END)::DOUBLE
         AS p_max_treedepth
FROM sampler_trace t JOIN acc USING (job_id, task_id) LEFT JOIN cfg c ON c.task_id = t.task_id
GROUP BY t.job_id, t.task_id, acc.mean_accept_stat"""


def fit_diagnostic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks failing any of the four sampler and convergence thresholds."""
    draws = _draws(spark, data_dir)
    health = D.sampler_health(tables.sampler_trace(spark, data_dir), labels_of(spark, data_dir))
    flagged = D.diagnostic_flag(health, D.high_rhat_share(D.split_rhat(draws), draws))
    return flagged.select("job_id", "task_id", "mean_accept_stat", "p_divergent", "p_max_treedepth", "p_high_rhat",
                          "diagnostic_flag")


FIT_DIAGNOSTIC_FLAG_SQL = "WITH health AS (" + SAMPLER_HEALTH_SQL.strip() + "), share AS (" + \
    HIGH_RHAT_SHARE_SQL.strip() + """)
SELECT h.job_id, h.task_id, h.mean_accept_stat, h.p_divergent, h.p_max_treedepth, s.p_high_rhat,
       (h.mean_accept_stat < 0.1 OR h.p_divergent > 0.0075 OR h.p_max_treedepth > 0.05 OR s.p_high_rhat > 0.0075)
         AS diagnostic_flag
FROM health h LEFT JOIN share s USING (job_id, task_id)"""


def task_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published diagnostics table: eight metric rows per fitted task."""
    return D.task_diagnostics(tables.sampler_trace(spark, data_dir), _draws(spark, data_dir),
                              tables.fit_observations(spark, data_dir), labels_of(spark, data_dir))


def flagged_task_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and disease: fitted tasks flagged for sampler problems or low counts."""
    return D.flagged_rollup(task_diagnostics(spark, data_dir))


# --- renewal quantities from saved draws ------------------------------------------------

def _task_parameters(spark, data_dir):
    return (parameters_of(spark, data_dir).groupBy("task_id")
            .agg(F.first("generation_interval").alias("gi"), F.first("gi_status").alias("gi_status"),
                 F.first("delay").alias("delay"), F.first("delay_status").alias("delay_status")))


def _variable(spark, data_dir, name):
    return _draws(spark, data_dir).filter(F.col("_variable") == F.lit(name)).drop("_variable")


def infectiousness_and_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total infectiousness and Rt per draw and day from saved infections."""
    gi = _task_parameters(spark, data_dir).filter(F.col("gi_status") == "ok").select("task_id", "gi")
    return M.infectiousness_and_rt(_variable(spark, data_dir, "infections").join(gi, on="task_id"))


def nowcast_from_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final counts per draw and day: infections convolved with the delay."""
    delay = (_task_parameters(spark, data_dir).filter(F.col("delay").isNotNull())
             .select("task_id", "delay"))
    return M.nowcast(_variable(spark, data_dir, "infections").join(delay, on="task_id"))


def expected_observed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast draws thinned by the right-truncation distribution."""
    labels = labels_of(spark, data_dir).select("task_id", "report_date", "geo_value", "disease")
    trunc = latest_truncation_of(spark, data_dir).select("report_date", "geo_value", "disease",
                                                         normalised("value").alias("_z"))
    z = (labels.join(trunc, on=["report_date", "geo_value", "disease"], how="left")
         .select("task_id", F.coalesce("_z", F.array(F.lit(1.0))).alias("z")))
    return M.expected_observed(_variable(spark, data_dir, "reports").join(z, on="task_id", how="left")
                               .withColumn("z", F.coalesce("z", F.array(F.lit(1.0)))))


def growth_rate_from_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily instantaneous growth rate per draw from saved infections."""
    return M.growth_rate(_variable(spark, data_dir, "infections"))


GROWTH_RATE_FROM_INFECTIONS_SQL = """
SELECT job_id, task_id, _chain, _iteration, u.i::INT AS time,
       CASE WHEN value[u.i] > 0 AND value[u.i - 1] > 0 AND NOT isnan(value[u.i]) AND NOT isnan(value[u.i - 1])
            THEN ln(value[u.i]) - ln(value[u.i - 1]) END AS growth_rate
FROM posterior_draws, LATERAL (SELECT unnest(range(2, len(value) + 1)) AS i) u
WHERE _variable = 'infections'"""


def renewal_forecast(spark: SparkSession, data_dir: str, window: int = 56) -> DataFrame:
    """Each infection draw extended by the task's horizon with the last Rt held."""
    draws = _draws(spark, data_dir).filter(F.col("_variable").isin("infections", "R"))
    wide = draws.groupBy(*M.DRAW).agg(
        F.first(F.when(F.col("_variable") == "infections", F.col("value")), ignorenulls=True).alias("infections"),
        F.first(F.when(F.col("_variable") == "R", F.try_element_at("value", F.lit(window))), ignorenulls=True)
        .alias("r_last"))
    gi = _task_parameters(spark, data_dir).filter(F.col("gi_status") == "ok").select("task_id", "gi")
    horizon = labels_of(spark, data_dir).select("task_id", "horizon")
    joined = (wide.filter(F.col("infections").isNotNull()).join(gi, on="task_id").join(horizon, on="task_id"))
    return M.forecast(joined)


def posterior_predictive_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted daily counts: negative-binomial noise around each nowcast draw."""
    from rtspark.operators.predictive import predictive_counts

    draws = _draws(spark, data_dir)
    return predictive_counts(draws, labels_of(spark, data_dir))


# --- release and publication -----------------------------------------------------------

def rt_release_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public Rt release per fitted task: series that reviewers excluded are
    dropped, and low-count series keep their row with Rt blanked and the label
    'Not Estimated'."""
    headline = latest_rt_estimates(spark, data_dir)
    # From the observations: a fit without a sampler trace has no diagnostics.
    sums = D.observed_low_counts(tables.fit_observations(spark, data_dir)).drop("job_id")
    labels = (labels_of(spark, data_dir).join(sums, on="task_id", how="left")
              .select("task_id", "report_date", D.low_count_flag().alias("low_case_count_flag")))
    states = R.states_by_decision(R.parse_review_rows(tables.review_sheet_rows(spark, data_dir)))
    table = headline.join(labels, on="task_id", how="left")
    kept = R.released(table, states)
    blank = F.coalesce(F.col("low_case_count_flag"), F.lit(False))
    rt_cols = ["rt_median", "rt_lower", "rt_upper", "prob_above_one"]
    return kept.select(
        "job_id", "task_id", "report_date", "geo_value", "disease", "reference_date",
        *[F.when(blank, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in rt_cols],
        "low_case_count_flag",
        F.when(blank, F.lit("Not Estimated")).otherwise(F.lit("Estimated")).alias("label"))


def publish(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Write samples, summaries, diagnostics and the saved fit tables under
    ``output_root``, partitioned by job and task, and count what was written."""
    draws = _draws(spark, data_dir)
    fit_dates = tables.fit_dates(spark, data_dir)
    observations = tables.fit_observations(spark, data_dir)
    trace = tables.sampler_trace(spark, data_dir)
    labels = labels_of(spark, data_dir)
    samples = O.sample_days(draws, fit_dates, observations, labels)
    summaries = O.quantile_summaries(draws, fit_dates, observations, labels, keep_raw_name=True)
    diagnostics = D.task_diagnostics(trace, draws, observations, labels)
    return publish_outputs(spark, output_root, draws, samples, summaries, diagnostics,
                           saved_fit={"posterior_draws": draws, "fit_dates": fit_dates,
                                      "fit_observations": observations, "sampler_trace": trace})


def publish_fit_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every saved fit's outputs into a fresh folder under the shared folder."""
    return publish(spark, data_dir, scratch_path(spark, "fit-outputs"))


# --- outputs from stored fits ---------------------------------------------------------------

SAVED_FIT = {"posterior_draws": tables.posterior_draws, "fit_dates": tables.fit_dates,
             "fit_observations": tables.fit_observations, "sampler_trace": tables.sampler_trace}


def store_fits(spark: SparkSession, data_dir: str, fit_root: str) -> None:
    """Store the tables of every fit by job and task, replacing those tasks' earlier fits."""
    for name, read in SAVED_FIT.items():
        write_task_partitioned(read(spark, data_dir), f"{fit_root}/{name}", [])


def rebuild_outputs(spark: SparkSession, data_dir: str, fit_root: str, output_root: str, widths: list[float]) -> DataFrame:
    """Publish samples, summaries and diagnostics of stored fits again, with intervals of the
    given widths for every task; return the summaries as written."""
    draws, dates, observations, trace = [read_task_partitioned(spark, f"{fit_root}/{name}", read(spark, data_dir).schema)
                                         for name, read in SAVED_FIT.items()]
    # Every stored fit takes the widths, one without a config as well.
    ids = draws.select("task_id").union(observations.select("task_id")).distinct()
    labels = ids.join(labels_of(spark, data_dir), on="task_id", how="left").withColumn("quantile_width", F.array(*map(F.lit, widths)))
    summaries = O.quantile_summaries(draws, dates, observations, labels, keep_raw_name=True)
    publish_outputs(spark, output_root, draws, O.sample_days(draws, dates, observations, labels), summaries,
                    D.task_diagnostics(trace, draws, observations, labels))
    return read_task_partitioned(spark, f"{output_root}/summaries", summaries.schema).select(O.SUMMARY_COLUMNS)


def outputs_from_saved_fits(spark: SparkSession, data_dir: str, widths: tuple[float, ...] = (0.5, 0.8, 0.95)) -> DataFrame:
    """Summaries rebuilt from stored fits alone, for interval widths chosen after fitting."""
    root = scratch_path(spark, "saved-fits")
    store_fits(spark, data_dir, f"{root}/fit")
    return rebuild_outputs(spark, data_dir, f"{root}/fit", f"{root}/outputs", list(widths))
