"""Distribution jobs: PMF checks, generation-interval preparation, versions in
force per report date, the latest truncation estimate, trimming, the overlap
audit and gamma discretisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.functions.columns import DISEASES, WINDOW_DAYS, array_sum, window_end, window_start
from rtspark.functions.pmf import gamma_pmf
from rtspark.operators import infections as INF
from rtspark.operators import parameters as PM
from rtspark.operators import series as S
from rtspark.plans.surveillance import SERIES_CTE_SQL, masked_series_of
from rtspark.session import scratch_path, ship_package
from rtspark.sources import tables

_PMF_STATUS_SQL = """
CASE WHEN len(value) = 0 OR list_count(value) < len(value) THEN 'not_a_pmf'
     WHEN list_bool_or(list_transform(value, lambda x: isnan(x) OR x < 0 OR x > 1)) OR abs(list_sum(value) - 1) > 1e-10
          THEN 'invalid_pmf'
     ELSE 'valid' END"""


def pmf_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored distribution with its PMF status."""
    return PM.with_pmf_status(tables.delay_parameters(spark, data_dir))


PMF_CHECKS_SQL = f"SELECT *, {_PMF_STATUS_SQL} AS pmf_status FROM delay_parameters"


def generation_interval_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid generation intervals with lag 0 carrying no mass."""
    return PM.prepare_generation_interval(tables.delay_parameters(spark, data_dir))


GENERATION_INTERVAL_PREPARED_SQL = f"""
SELECT disease, geo_value, start_date, end_date, value,
       CASE WHEN value[1] <> 0 THEN list_concat([0.0], value) ELSE value END AS prepared, value[1] <> 0 AS prepended
FROM delay_parameters WHERE parameter = 'generation_interval' AND ({_PMF_STATUS_SQL}) = 'valid'"""


def _vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.facility_visits(spark, data_dir, ["report_date"]).distinct()


def parameter_versions_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """National generation-interval and delay versions in force on each report date."""
    pairs = F.array(*[F.struct(F.lit(p).alias("parameter"), F.lit(d).alias("disease"))
                      for p in (PM.GENERATION_INTERVAL, PM.DELAY) for d in DISEASES])
    requests = (_vintages(spark, data_dir).select(F.col("report_date").alias("as_of_date"),
                                                  F.explode(pairs).alias("_r"))
                .select("as_of_date", "_r.parameter", "_r.disease"))
    return PM.versions_in_force(requests, tables.delay_parameters(spark, data_dir),
                                [PM.GENERATION_INTERVAL, PM.DELAY])


PARAMETER_VERSIONS_IN_FORCE_SQL = """
WITH req AS (
  SELECT report_date AS as_of_date, p.parameter, d.disease
  FROM (SELECT DISTINCT report_date FROM facility_visits),
       (SELECT unnest(['generation_interval', 'delay']) AS parameter) p,
       (SELECT unnest(['COVID-19', 'Influenza', 'RSV']) AS disease) d
), m AS (
  SELECT r.*, c.start_date, c.end_date, c.value
  FROM req r LEFT JOIN delay_parameters c ON c.parameter = r.parameter AND c.disease = r.disease
    AND c.geo_value IS NULL AND c.start_date <= r.as_of_date AND (c.end_date IS NULL OR c.end_date > r.as_of_date)
)
SELECT as_of_date, parameter, disease, count(start_date)::INT AS n_matches,
       CASE WHEN count(start_date) = 1 THEN 'found' ELSE 'not_one_row_returned' END AS status,
       CASE WHEN count(start_date) = 1 THEN max(start_date) END AS start_date,
       CASE WHEN count(start_date) = 1 THEN max(end_date) END AS end_date,
       CASE WHEN count(start_date) = 1 THEN max(value) END AS value
FROM m GROUP BY ALL"""


def latest_truncation_of(spark: SparkSession, data_dir: str) -> DataFrame:
    vintage_list = tables.facility_visits(spark, data_dir, ["report_date"]).agg(
        F.collect_set("report_date")).scalar()
    params = tables.delay_parameters(spark, data_dir)
    pairs = (params.filter((F.col("parameter") == F.lit(PM.RIGHT_TRUNCATION)) & F.col("geo_value").isNotNull())
             .select("geo_value", "disease").distinct())
    requests = (pairs.select("geo_value", "disease", F.explode(vintage_list).alias("report_date"))
                .withColumn("as_of_date", F.col("report_date")))
    chosen = PM.latest_truncation(requests, params, ["report_date", "geo_value", "disease"])
    return chosen.select("report_date", "geo_value", "disease", "used_reference_date", "n_candidates", "value")


def latest_truncation_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date, state and disease, the latest truncation estimate in force."""
    return latest_truncation_of(spark, data_dir)


LATEST_TRUNCATION_ESTIMATE_SQL = """
WITH c AS (
  SELECT r.report_date, p.geo_value, p.disease, p.reference_date AS used_reference_date, p.start_date, p.value
  FROM (SELECT DISTINCT report_date FROM facility_visits) r
  JOIN delay_parameters p ON p.parameter = 'right_truncation' AND p.geo_value IS NOT NULL
   AND p.start_date <= r.report_date AND (p.end_date IS NULL OR p.end_date > r.report_date)
   AND (p.reference_date IS NULL OR p.reference_date <= r.report_date)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY report_date, geo_value, disease, used_reference_date)::INT AS n_candidates,
         row_number() OVER (PARTITION BY report_date, geo_value, disease
                            ORDER BY used_reference_date DESC NULLS LAST, start_date DESC, value DESC) AS rn
  FROM c
)
SELECT report_date, geo_value, disease, used_reference_date, n_candidates, value FROM ranked WHERE rn = 1"""


def truncation_pmf_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid chosen truncation PMF cut to the length of its series."""
    chosen = latest_truncation_of(spark, data_dir)
    chosen = PM.with_pmf_status(chosen).filter(F.col("pmf_status") == F.lit("valid"))
    counts = (masked_series_of(spark, data_dir).groupBy(*S.SERIES_KEYS)
              .agg(F.count(F.lit(1)).cast("int").alias("n_rows")))
    joined = chosen.join(counts, on=S.SERIES_KEYS, how="inner")
    trimmed, cut = PM.trim_to_series("value", "n_rows")
    return joined.select(*S.SERIES_KEYS, "n_rows", trimmed.alias("trimmed"), cut.alias("was_trimmed"))


TRUNCATION_PMF_TRIMMED_SQL = "WITH " + SERIES_CTE_SQL.strip() + """,
cands AS (
  SELECT r.report_date, p.geo_value, p.disease, p.reference_date AS used_reference_date, p.start_date, p.value
  FROM (SELECT DISTINCT report_date FROM facility_visits) r
  JOIN delay_parameters p ON p.parameter = 'right_truncation' AND p.geo_value IS NOT NULL
   AND p.start_date <= r.report_date AND (p.end_date IS NULL OR p.end_date > r.report_date)
   AND (p.reference_date IS NULL OR p.reference_date <= r.report_date)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date, geo_value, disease
                               ORDER BY used_reference_date DESC NULLS LAST, start_date DESC, value DESC) AS rn
  FROM cands
), chosen AS (
  SELECT report_date, geo_value, disease, value FROM ranked WHERE rn = 1 AND (""" + _PMF_STATUS_SQL + """) = 'valid'
), sizes AS (SELECT report_date, geo_value, disease, count(*)::INT AS n_rows FROM masked GROUP BY ALL)
SELECT c.report_date, c.geo_value, c.disease, s.n_rows,
       CASE WHEN len(c.value) > s.n_rows THEN c.value[1:s.n_rows] ELSE c.value END AS trimmed,
       len(c.value) > s.n_rows AS was_trimmed
FROM chosen c JOIN sizes s USING (report_date, geo_value, disease)"""


def parameter_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version groups whose in-force intervals overlap, with the first such day."""
    return PM.overlap_audit(tables.delay_parameters(spark, data_dir))


PARAMETER_OVERLAP_AUDIT_SQL = """
WITH p AS (
  SELECT parameter, disease, geo_value, reference_date, start_date, coalesce(end_date, DATE '9999-12-31') AS e,
         end_date IS NULL OR end_date > start_date AS nonempty
  FROM delay_parameters
), pairs AS (
  SELECT a.parameter, a.disease, a.geo_value, a.reference_date, greatest(a.start_date, b.start_date) AS d
  FROM (SELECT *, row_number() OVER () AS id FROM p) a JOIN (SELECT *, row_number() OVER () AS id FROM p) b
    ON a.parameter = b.parameter AND a.disease = b.disease
   AND a.geo_value IS NOT DISTINCT FROM b.geo_value AND a.reference_date IS NOT DISTINCT FROM b.reference_date
   AND a.id < b.id AND a.nonempty AND b.nonempty AND a.start_date < b.e AND b.start_date < a.e
), g AS (SELECT parameter, disease, geo_value, reference_date, count(*)::INT AS n_versions FROM p GROUP BY ALL)
SELECT g.*, min(pairs.d) IS NOT NULL AS overlap, min(pairs.d) AS first_overlap_date
FROM g LEFT JOIN pairs ON g.parameter = pairs.parameter AND g.disease = pairs.disease
  AND g.geo_value IS NOT DISTINCT FROM pairs.geo_value AND g.reference_date IS NOT DISTINCT FROM pairs.reference_date
GROUP BY ALL"""


def gamma_interval_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each parametric gamma specification into a daily PMF."""
    specs = tables.interval_specs(spark, data_dir)
    ship_package(spark)
    return specs.select("spec_id", gamma_pmf(F.col("shape"), F.col("rate"), F.col("max_lag")).alias("pmf"))


def truncation_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A nowcast without a model: each day's count divided by the share of its visits that the
    truncation estimate in force expects to be reported by then. Both columns are NULL for
    series without a valid estimate."""
    chosen = PM.with_pmf_status(latest_truncation_of(spark, data_dir)).filter(F.col("pmf_status") == "valid")
    lags = F.sequence(F.lit(1), F.size("value"))
    shares = chosen.select(*S.SERIES_KEYS, F.transform(lags, lambda n: array_sum(F.slice("value", 1, n))).alias("shares"))
    lag = F.datediff("report_date", "reference_date") - 1
    share = F.when(F.col("shares").isNotNull(), F.coalesce(F.get("shares", lag), F.lit(1.0)))
    return (masked_series_of(spark, data_dir).join(shares, on=S.SERIES_KEYS, how="left")
            .select(*S.SERIES_COLUMNS, share.alias("reported_share"))
            .withColumn("adjusted", F.try_divide("confirm", "reported_share")))


TRUNCATION_ADJUSTED_SERIES_SQL = "WITH " + SERIES_CTE_SQL.strip() + f""",
z AS (SELECT * FROM ({LATEST_TRUNCATION_ESTIMATE_SQL.strip()}) WHERE {_PMF_STATUS_SQL.strip()} = 'valid'),
s AS (
  SELECT m.*, CASE WHEN z.value IS NOT NULL THEN list_sum(z.value[1:(m.report_date - m.reference_date)]) END AS reported_share
  FROM masked m LEFT JOIN z USING (report_date, geo_value, disease)
)
SELECT report_date, reference_date, geo_value, disease, confirm, reported_share,
       CASE WHEN reported_share <> 0 THEN confirm / reported_share END AS adjusted
FROM s"""


def infection_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When people were infected: every series' visits traced back through the reporting delay.

    Visits that are still coming in are scaled up first. Series without one valid delay get no rows.
    """
    adjusted = truncation_adjusted_series(spark, data_dir)
    day = F.struct("reference_date", F.coalesce("adjusted", "confirm").alias("count"))
    series = adjusted.groupBy(*S.SERIES_KEYS).agg(F.map_from_entries(F.collect_list(day)).alias("seen"))
    requests = series.select(F.col("report_date").alias("as_of_date"), "disease", F.lit(PM.DELAY).alias("parameter")).distinct()
    delays = PM.with_pmf_status(PM.versions_in_force(requests, tables.delay_parameters(spark, data_dir), [PM.DELAY]))
    valid = delays.filter("pmf_status = 'valid'").select(F.col("as_of_date").alias("report_date"), "disease", F.col("value").alias("delay"))
    calendar = F.sequence(window_start(F.col("report_date"), WINDOW_DAYS), window_end(F.col("report_date")))
    counts = F.transform(calendar, lambda d: F.try_element_at("seen", d)).alias("counts")
    return INF.infection_curves(series.select(*S.SERIES_KEYS, counts).join(valid, on=["report_date", "disease"]))


def truncation_from_vintages(spark: SparkSession, data_dir: str, versions: str | None = None) -> DataFrame:
    """Each series' right truncation, estimated from how its counts filled in over earlier vintages.

    The estimates are also written to ``versions``, a new folder, as rows of the parameter table that
    are in force from their report date.
    """
    found = PM.truncation_from_vintages(S.daily_series(S.window_counts(tables.facility_visits(spark, data_dir))))
    versions = versions or scratch_path(spark, "right-truncation")
    found.select(F.lit(PM.RIGHT_TRUNCATION).alias("parameter"), "disease", "geo_value", F.col("report_date").alias("start_date"),
                 F.lit(None).cast("date").alias("end_date"), F.col("report_date").alias("reference_date"), "value",
                 "n_days").write.parquet(versions)
    return spark.read.parquet(versions).select(F.col("start_date").alias("report_date"), "geo_value", "disease", "n_days", "value")


TRUNCATION_FROM_VINTAGES_SQL = "WITH " + SERIES_CTE_SQL.strip() + """,
pairs AS (
  SELECT r.report_date, geo_value, disease, (v.report_date - 1 - reference_date)::INT AS lag, count(*) AS n,
         CASE WHEN sum(r.confirm) > 0 THEN sum(v.confirm) / sum(r.confirm) ELSE 0 END AS share
  FROM all_series v JOIN all_series r USING (geo_value, disease, reference_date)
  WHERE r.report_date - v.report_date BETWEEN 14 AND 42 AND v.report_date - 1 - reference_date BETWEEN 0 AND 13
    AND v.confirm IS NOT NULL AND r.confirm IS NOT NULL
  GROUP BY ALL
), grid AS (SELECT *, unnest(range(14))::INT AS lag FROM (SELECT report_date, geo_value, disease, sum(n)::INT AS n_days FROM pairs GROUP BY ALL)),
reported AS (
  SELECT g.*, CASE WHEN lag = 13 THEN 1 ELSE least(1, greatest(0, max(coalesce(share, 0)) OVER (
           PARTITION BY report_date, geo_value, disease ORDER BY lag))) END AS f
  FROM grid g LEFT JOIN pairs p USING (report_date, geo_value, disease, lag)
), steps AS (SELECT *, f - lag(f, 1, 0) OVER (PARTITION BY report_date, geo_value, disease ORDER BY "lag") AS mass FROM reported)
SELECT report_date, geo_value, disease, n_days, list(mass ORDER BY "lag") AS value FROM steps GROUP BY ALL"""
