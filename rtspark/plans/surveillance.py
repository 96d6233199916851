"""Count-series jobs: daily state and national series, masking, low-count flags,
completeness, facility activity, weekly totals and revisions, and task planning.

Each job takes (spark, data_dir), reads the tables it needs from that folder and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.functions.columns import NATIONAL, WINDOW_DAYS, window_end, window_start
from rtspark.operators import series as S
from rtspark.operators import tasks as T
from rtspark.sources import tables
from rtspark.sources.exclusions import exclusion_intake

# --- shared pieces -----------------------------------------------------------------

SERIES_CTE_SQL = """
counts AS (
  SELECT report_date, reference_date, geo_value,
         CASE disease WHEN 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
  FROM facility_visits
  WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19/Omicron', 'Influenza', 'RSV')
    AND reference_date BETWEEN report_date - 56 AND report_date - 1
),
state_series AS (
  SELECT report_date, reference_date, geo_value, disease, sum(value) AS confirm
  FROM counts WHERE geo_value <> 'US' GROUP BY ALL
),
national_series AS (
  SELECT report_date, reference_date, 'US' AS geo_value, disease, sum(value) AS confirm
  FROM counts GROUP BY report_date, reference_date, disease
),
all_series AS (SELECT * FROM state_series UNION ALL SELECT * FROM national_series),
excl AS (
  SELECT DISTINCT report_date, reference_date, state AS geo_value, disease
  FROM point_exclusions WHERE reference_date IS NOT NULL
),
masked AS (
  SELECT s.report_date, s.reference_date, s.geo_value, s.disease,
         CASE WHEN e.geo_value IS NOT NULL THEN NULL ELSE s.confirm END AS confirm,
         e.geo_value IS NOT NULL AS excluded
  FROM all_series s LEFT JOIN excl e USING (report_date, reference_date, geo_value, disease)
),
flags AS (
  SELECT report_date, geo_value, disease, last_date,
         coalesce(sum(CASE WHEN reference_date BETWEEN last_date - 6 AND last_date THEN confirm END), 0)::DOUBLE AS last_week,
         coalesce(sum(CASE WHEN reference_date BETWEEN last_date - 13 AND last_date - 7 THEN confirm END), 0)::DOUBLE AS prior_week,
         CASE disease WHEN 'RSV' THEN 5 WHEN 'COVID-19' THEN 10 WHEN 'Influenza' THEN 10 END AS threshold
  FROM (SELECT *, max(reference_date) OVER (PARTITION BY report_date, geo_value, disease) AS last_date FROM masked)
  GROUP BY report_date, geo_value, disease, last_date
)
"""


def _with(body: str) -> str:
    return "WITH " + SERIES_CTE_SQL.strip() + "\n" + body


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.facility_visits(spark, data_dir)


def _exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclusion_intake(tables.point_exclusions(spark, data_dir), allow_empty=True)


def masked_series_of(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = S.window_counts(_visits(spark, data_dir))
    return S.apply_exclusions(S.daily_series(counts), _exclusions(spark, data_dir))


# --- daily series ------------------------------------------------------------------

def state_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits per vintage, stored state and disease, summed over facilities."""
    return S.state_series(S.window_counts(_visits(spark, data_dir)))


STATE_DAILY_SERIES_SQL = _with("SELECT report_date, reference_date, geo_value, disease, confirm FROM state_series")


def national_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily national visits per vintage and disease over every facility."""
    return S.national_series(S.window_counts(_visits(spark, data_dir)))


NATIONAL_DAILY_SERIES_SQL = _with("SELECT report_date, reference_date, geo_value, disease, confirm FROM national_series")


def masked_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and national series with reviewer-excluded points set to NULL."""
    return masked_series_of(spark, data_dir)


MASKED_DAILY_SERIES_SQL = _with("SELECT * FROM masked")


def low_case_count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series too sparse to publish: last week or the week before below threshold."""
    return S.low_case_count_flags(masked_series_of(spark, data_dir))


LOW_CASE_COUNT_FLAGS_SQL = _with("""
SELECT report_date, geo_value, disease, last_date, last_week, prior_week, threshold,
       (last_week < threshold OR prior_week < threshold) AS low_case_count_flag
FROM flags""")


def latest_report_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest vintage's masked state and national series with low-count flags.

    The latest report date is found from the vintage column alone, and the visits
    are filtered to it before the aggregate; with input partitioned by report date
    that filter prunes every older vintage's files.
    """
    visits = _visits(spark, data_dir)
    current = visits.where(F.col("report_date") == visits.agg(F.max("report_date")).scalar())
    masked = S.apply_exclusions(S.daily_series(S.window_counts(current)), _exclusions(spark, data_dir))
    flags = S.low_case_count_flags(masked).select(*S.SERIES_KEYS, "low_case_count_flag")
    return masked.join(flags, on=S.SERIES_KEYS, how="left").select(
        "report_date", "reference_date", "geo_value", "disease", "confirm", "excluded", "low_case_count_flag")


LATEST_REPORT_SLICE_SQL = _with("""
SELECT m.*, f.last_week < f.threshold OR f.prior_week < f.threshold AS low_case_count_flag
FROM masked m JOIN flags f USING (report_date, geo_value, disease)
WHERE m.report_date = (SELECT max(report_date) FROM facility_visits)""")


def low_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and disease: state series, flagged ones, and the national flag."""
    flags = S.low_case_count_flags(masked_series_of(spark, data_dir))
    is_state = F.col("geo_value") != F.lit(NATIONAL)
    return (flags.groupBy("report_date", "disease")
            .agg(F.count_if(is_state).cast("bigint").alias("n_series"),
                 F.count_if(is_state & F.col("low_case_count_flag")).cast("bigint").alias("n_flagged"),
                 F.max(F.when(~is_state, F.col("low_case_count_flag"))).alias("national_flagged")))


LOW_COUNT_ROLLUP_SQL = _with("""
SELECT report_date, disease,
       count(*) FILTER (WHERE geo_value <> 'US') AS n_series,
       count(*) FILTER (WHERE geo_value <> 'US' AND (last_week < threshold OR prior_week < threshold)) AS n_flagged,
       bool_or(last_week < threshold OR prior_week < threshold) FILTER (WHERE geo_value = 'US') AS national_flagged
FROM flags GROUP BY report_date, disease""")


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every planned series as empty, incomplete or complete."""
    visits = _visits(spark, data_dir)
    series = S.daily_series(S.window_counts(visits))
    return S.completeness(S.series_grid(visits), series)


SERIES_COMPLETENESS_SQL = _with("""
, geos AS (
  SELECT DISTINCT geo_value FROM facility_visits WHERE regexp_full_match(geo_value, '[A-Z]{2}') AND geo_value <> 'US'
  UNION SELECT 'US'
), grid AS (
  SELECT * FROM (SELECT DISTINCT report_date FROM facility_visits), geos,
    (SELECT unnest(['COVID-19', 'Influenza', 'RSV']) AS disease)
), cal AS (
  SELECT report_date, geo_value, disease, unnest(generate_series(report_date - 56, report_date - 1, INTERVAL 1 DAY))::DATE AS d
  FROM grid
), obs AS (SELECT DISTINCT report_date, geo_value, disease, reference_date AS d FROM all_series),
marked AS (
  SELECT c.*, o.d IS NOT NULL AS seen FROM cal c LEFT JOIN obs o USING (report_date, geo_value, disease, d)
)
SELECT report_date, geo_value, disease, 56 AS expected, count(*) FILTER (WHERE seen)::INT AS observed,
       CASE WHEN observed = 0 THEN 'empty_return' WHEN observed < 56 THEN 'incomplete_return' ELSE 'complete' END AS status,
       coalesce(list(d ORDER BY d) FILTER (WHERE NOT seen), []) AS missing_dates
FROM marked GROUP BY report_date, geo_value, disease""")


def model_input_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full 56-day calendar per series with model time 1..56; masked and missing
    days are NULL, zeros stay zero."""
    day = F.struct("reference_date", "confirm")
    series = (masked_series_of(spark, data_dir).groupBy(*S.SERIES_KEYS)
              .agg(F.map_from_entries(F.collect_list(day)).alias("seen")))
    calendar = F.sequence(window_start(F.col("report_date"), WINDOW_DAYS), window_end(F.col("report_date")))
    return (series.select(*S.SERIES_KEYS, "seen", F.posexplode(calendar).alias("position", "reference_date"))
            .select(*S.SERIES_KEYS, "reference_date", (F.col("position") + 1).alias("time"),
                    F.try_element_at("seen", "reference_date").alias("confirm")))


MODEL_INPUT_CALENDAR_SQL = _with("""
, keys AS (SELECT DISTINCT report_date, geo_value, disease FROM masked),
cal AS (SELECT report_date, geo_value, disease,
          unnest(generate_series(report_date - 56, report_date - 1, INTERVAL 1 DAY))::DATE AS reference_date FROM keys)
SELECT c.report_date, c.geo_value, c.disease, c.reference_date,
       (c.reference_date - (c.report_date - 56) + 1)::INT AS time, m.confirm
FROM cal c LEFT JOIN masked m USING (report_date, geo_value, disease, reference_date)""")


def weekly_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals of the masked series, weeks ending the day before the report."""
    return S.weekly_totals(masked_series_of(spark, data_dir))


WEEKLY_STATE_TOTALS_SQL = _with("""
SELECT report_date, geo_value, disease, week, (report_date - 7 * week)::DATE AS week_start,
       coalesce(sum(confirm), 0)::DOUBLE AS total, count(*)::INT AS n_days, count(*) FILTER (WHERE confirm IS NULL)::INT AS n_null
FROM (SELECT *, ((report_date - reference_date - 1) // 7 + 1)::INT AS week FROM masked)
GROUP BY ALL""")


def vintage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's count changed from its first vintage to its latest."""
    return S.vintage_revisions(S.daily_series(S.window_counts(_visits(spark, data_dir))))


VINTAGE_REVISIONS_SQL = _with("""
SELECT geo_value, disease, reference_date,
       min(report_date) AS first_report_date, max(report_date) AS latest_report_date,
       first(confirm ORDER BY report_date) AS first_confirm, last(confirm ORDER BY report_date) AS latest_confirm,
       count(*)::INT AS n_vintages, latest_confirm - first_confirm AS revision
FROM all_series GROUP BY ALL""")


def reporting_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting facilities per vintage, stored geography, disease and day."""
    return S.reporting_facilities(_visits(spark, data_dir))


REPORTING_FACILITY_COUNTS_SQL = """
SELECT report_date, geo_value, CASE disease WHEN 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease,
       reference_date, count(DISTINCT facility) AS n_facilities
FROM facility_visits
WHERE metric = 'count_ed_visits' AND value IS NOT NULL AND disease IN ('COVID-19/Omicron', 'Influenza', 'RSV')
GROUP BY ALL"""


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting facilities (HyperLogLog++) for cheap monitoring."""
    return S.reporting_facilities(_visits(spark, data_dir), approximate=True)


def active_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and facility: active window days and whether they reach 94%."""
    return S.facility_activity(_visits(spark, data_dir))


ACTIVE_FACILITIES_SQL = """
SELECT report_date, facility,
       count(DISTINCT reference_date) FILTER (WHERE metric = 'count_ed_visits' AND value IS NOT NULL
             AND reference_date BETWEEN report_date - 56 AND report_date - 1)::INT AS active_days,
       active_days >= 53 AS active
FROM facility_visits GROUP BY report_date, facility"""


def facility_activity_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active facilities per vintage, stored geography and disease, which falls
    before the series itself thins."""
    return S.activity_by_disease(_visits(spark, data_dir))


FACILITY_ACTIVITY_BY_DISEASE_SQL = """
WITH f AS (
  SELECT report_date, geo_value, CASE disease WHEN 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, facility,
         count(DISTINCT reference_date) FILTER (WHERE metric = 'count_ed_visits' AND value IS NOT NULL
               AND reference_date BETWEEN report_date - 56 AND report_date - 1) AS days
  FROM facility_visits WHERE disease IN ('COVID-19/Omicron', 'Influenza', 'RSV') GROUP BY ALL
)
SELECT report_date, geo_value, disease, count(*) AS n_facilities, count(*) FILTER (WHERE days >= 53) AS n_active,
       n_active / n_facilities AS active_share
FROM f GROUP BY ALL"""


def active_facility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and national series from facilities active on >= 94% of window days."""
    visits = _visits(spark, data_dir)
    active = S.facility_activity(visits).filter(F.col("active")).select("report_date", "facility")
    counts = S.window_counts(visits).join(active, on=["report_date", "facility"], how="left_semi")
    return S.daily_series(counts)


ACTIVE_FACILITY_SERIES_SQL = """
WITH active AS (
  SELECT report_date, facility FROM facility_visits
  WHERE metric = 'count_ed_visits' AND value IS NOT NULL AND reference_date BETWEEN report_date - 56 AND report_date - 1
  GROUP BY ALL HAVING count(DISTINCT reference_date) >= 53
), counts AS (
  SELECT report_date, reference_date, geo_value,
         CASE disease WHEN 'COVID-19/Omicron' THEN 'COVID-19' ELSE disease END AS disease, value
  FROM facility_visits SEMI JOIN active USING (report_date, facility)
  WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19/Omicron', 'Influenza', 'RSV')
    AND reference_date BETWEEN report_date - 56 AND report_date - 1
)
SELECT report_date, reference_date, geo_value, disease, sum(value) AS confirm FROM counts WHERE geo_value <> 'US' GROUP BY ALL
UNION ALL
SELECT report_date, reference_date, 'US', disease, sum(value) FROM counts GROUP BY report_date, reference_date, disease"""


def exclusion_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per excluded series: listed dates, masked rows and NULL points after masking."""
    exclusions = _exclusions(spark, data_dir)
    masked = masked_series_of(spark, data_dir)
    listed = (exclusions.groupBy("report_date", "geo_value", "disease")
              .agg(F.count_distinct("reference_date").cast("int").alias("n_listed")))
    series_keys = listed.select(*S.SERIES_KEYS)
    per_series = (masked.join(series_keys, on=S.SERIES_KEYS, how="left_semi")
                  .groupBy(*S.SERIES_KEYS)
                  .agg(F.count_if(F.col("excluded")).cast("int").alias("n_matched"),
                       F.count_if(F.col("confirm").isNull()).cast("int").alias("n_null")))
    joined = listed.join(per_series, on=S.SERIES_KEYS, how="left")
    return joined.select(*S.SERIES_KEYS, "n_listed",
                         F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
                         F.coalesce("n_null", F.lit(0)).alias("n_null"))


EXCLUSION_MATCH_REPORT_SQL = _with("""
, listed AS (SELECT report_date, state AS geo_value, disease, count(DISTINCT reference_date)::INT AS n_listed
             FROM point_exclusions GROUP BY ALL)
SELECT l.report_date, l.geo_value, l.disease, l.n_listed,
       coalesce(count(m.reference_date) FILTER (WHERE m.excluded), 0)::INT AS n_matched,
       coalesce(count(m.reference_date) FILTER (WHERE m.reference_date IS NOT NULL AND m.confirm IS NULL), 0)::INT AS n_null
FROM listed l LEFT JOIN masked m USING (report_date, geo_value, disease)
GROUP BY l.report_date, l.geo_value, l.disease, l.n_listed""")


def exclusion_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-exclusions table bound by column name, state renamed geo_value."""
    return exclusion_intake(tables.point_exclusions(spark, data_dir), allow_empty=False)


EXCLUSION_FILE_INTAKE_SQL = """
SELECT reference_date, report_date, state AS geo_value, disease FROM point_exclusions"""


# --- task planning -----------------------------------------------------------------

def task_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One task per vintage, planned geography and disease, with its 56-day window."""
    return T.task_grid(_visits(spark, data_dir).select("report_date", "geo_value"))


_GRID_SQL = """
WITH geos AS (
  SELECT DISTINCT geo_value FROM facility_visits WHERE regexp_full_match(geo_value, '[A-Z]{2}') AND geo_value <> 'US'
  UNION SELECT 'US'
), grid AS (
  SELECT 'backfill-' || strftime(report_date, '%Y-%m-%d') AS job_id, report_date, geo_value, disease
  FROM (SELECT DISTINCT report_date FROM facility_visits), geos,
       (SELECT unnest(['COVID-19', 'Influenza', 'RSV']) AS disease)
), task_grid AS (
  SELECT job_id, job_id || '_' || geo_value || '_' || disease AS task_id, report_date, geo_value,
         CASE WHEN geo_value = 'US' THEN 'country' ELSE 'state' END AS geo_type, disease,
         (report_date - 56)::DATE AS min_reference_date, (report_date - 1)::DATE AS max_reference_date
  FROM grid
)
"""

TASK_GRID_SQL = _GRID_SQL + "SELECT * FROM task_grid"

# Pairs withheld by the registered example of a task grid without pairs.
DEFAULT_WITHHELD_PAIRS = "NY:COVID-19,WA:Influenza"


def task_grid_without_pairs(spark: SparkSession, data_dir: str, pairs: str = DEFAULT_WITHHELD_PAIRS) -> DataFrame:
    """The task grid minus listed 'geo:disease' pairs (states withheld from a run)."""
    grid = T.task_grid(_visits(spark, data_dir).select("report_date", "geo_value"))
    return T.without_pairs(grid, pairs)


TASK_GRID_WITHOUT_PAIRS_SQL = _GRID_SQL + """
SELECT * FROM task_grid WHERE NOT ((geo_value = 'NY' AND disease = 'COVID-19') OR (geo_value = 'WA' AND disease = 'Influenza'))"""


def rerun_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose state, disease and vintage have point exclusions, with the
    exclusions file attached."""
    grid = T.task_grid(_visits(spark, data_dir).select("report_date", "geo_value"))
    return T.rerun_selection(grid, _exclusions(spark, data_dir))


RERUN_SELECTION_SQL = _GRID_SQL + """
SELECT t.*, 'outliers-v2/' || strftime(t.report_date, '%Y-%m-%d') || '.csv' AS exclusions_path,
       count(DISTINCT e.reference_date)::INT AS n_listed
FROM task_grid t JOIN point_exclusions e ON t.geo_value = e.state AND t.disease = e.disease AND t.report_date = e.report_date
GROUP BY ALL"""
