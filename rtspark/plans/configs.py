"""Task-config jobs: validation, intake, run metadata, per-task parameters and
preflight status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.operators import requests as Q
from rtspark.operators import tasks_check as TC
from rtspark.session import scratch_path
from rtspark.sources import configs as C
from rtspark.sources import tables
from rtspark.sources.config_files import write_configs
from rtspark.sources.metadata import read_metadata, write_metadata


def config_validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded config: parsed, valid, missing keys and badly typed fields."""
    return (C.validation_issues(tables.task_configs(spark, data_dir))
            .select("config_path", "parsed", "valid", "missing_keys", "bad_fields"))


def config_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed task table of every valid config; invalid ones are written with their issues to
    a ``config-quarantine`` table in the shared folder."""
    configs = tables.task_configs(spark, data_dir)
    C.quarantine(configs).write.parquet(scratch_path(spark, "config-quarantine"))
    return C.intake(configs).select(*C.INTAKE_COLUMNS)


def checked_configs(configs: DataFrame) -> DataFrame:
    """``validation_issues`` as a new table in the shared folder.

    Configs are few bytes and much work: they are dealt to all cores and parsed once. A filter on
    a check that isn't stored would parse each body again for every field that the check reads.
    """
    spark = configs.sparkSession
    path = scratch_path(spark, "checked-configs")
    C.validation_issues(configs.repartition(spark.sparkContext.defaultParallelism)).write.parquet(path)
    return spark.read.parquet(path)


def valid_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid configs with typed fields plus priors and parameter paths."""
    checked = C.validation_issues(tables.task_configs(spark, data_dir)).filter(F.col("valid"))
    return C.typed_tasks(checked, with_extras=True)


def stored_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid tasks as a new table in the shared folder, for jobs that read them several times:
    configs are parsed once, and the planner knows how few tasks there are."""
    path = scratch_path(spark, "tasks")
    checked = checked_configs(tables.task_configs(spark, data_dir))
    C.typed_tasks(checked.filter("valid"), with_extras=True).write.parquet(path)
    return spark.read.parquet(path)


def metadata_records(tasks: DataFrame) -> DataFrame:
    """One flat metadata record per task run with the paths of its outputs."""
    job, task = F.col("job_id"), F.col("task_id")
    return tasks.select(
        "job_id", "task_id", F.col("data_path"), "model", "disease", "low_case_count_threshold", "geo_value",
        "report_date", "production_date", "max_reference_date", "min_reference_date",
        F.coalesce(F.col("exclusions_path"), F.lit("")).alias("exclusions_path"),
        F.coalesce(F.col("exclusions_blob_container"), F.lit("")).alias("exclusions_blob_container"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("run_at"),
        F.concat_ws("/", job, F.lit("samples"), F.concat(task, F.lit(".parquet"))).alias("samples_path"),
        F.concat_ws("/", job, F.lit("summaries"), F.concat(task, F.lit(".parquet"))).alias("summaries_path"),
        F.concat_ws("/", job, F.lit("tasks"), task, F.lit("model.rds")).alias("model_path"),
        F.concat_ws("/", job, F.lit("tasks"), task, F.lit("diagnostics.parquet")).alias("diagnostics_path"))


def export_metadata(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write one JSON metadata record per valid task config under ``output`` and
    return the records as written."""
    write_metadata(metadata_records(valid_tasks(spark, data_dir)), output)
    return read_metadata(spark, output)


def run_metadata_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat metadata record per valid task config, written into a fresh folder
    under the shared folder."""
    return export_metadata(spark, data_dir, scratch_path(spark, "metadata"))


def parameters_of(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = stored_tasks(spark, data_dir)
    return TC.attach_parameters(tasks, tables.delay_parameters(spark, data_dir))


def task_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid task's generation interval, delay and truncation, with statuses."""
    return parameters_of(spark, data_dir).select(
        "config_path", "job_id", "task_id", "generation_interval", "gi_status", "delay", "delay_status",
        "right_truncation", "truncation_status")


def task_preflight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready or failed per valid task: missing data, gaps or unusable distributions."""
    tasks = stored_tasks(spark, data_dir)
    attached = TC.attach_parameters(tasks, tables.delay_parameters(spark, data_dir))
    return TC.preflight(tasks, attached, TC.observed_days(tables.facility_visits(spark, data_dir), tasks))


def configure_jobs(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Plan every accepted job request and write its task configs under ``output_root``, a new
    folder: the files below ``configs``, the plan and the rejected requests as tables."""
    requests = Q.checked_requests(tables.job_requests(spark, data_dir))
    (requests.filter("reason is not null").select("request_id", "job_id", "reason")
     .write.parquet(f"{output_root}/rejected"))
    planned = Q.planned_configs(requests, tables.facility_visits(spark, data_dir, ["geo_value"]))
    planned.write.parquet(f"{output_root}/plan")
    plan = spark.read.schema(planned.schema).parquet(f"{output_root}/plan")
    write_configs(plan, f"{output_root}/configs")
    return plan


def job_request_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure all requested jobs in a fresh folder under the shared folder."""
    return configure_jobs(spark, data_dir, scratch_path(spark, "job-configs"))


JOB_REQUEST_CONFIGS_SQL = """
WITH r AS (
  SELECT * REPLACE (coalesce(facility_active_proportion, 0.94) AS facility_active_proportion),
         list_distinct(list_filter(list_transform(string_split(state, ','), lambda x: trim(x)), lambda x: x <> '')) AS states,
         list_distinct(list_filter(list_transform(string_split(disease, ','), lambda x: trim(x)), lambda x: x <> '')) AS diseases,
         list_transform(string_split(coalesce(task_exclusions, ''), ','),
                        lambda x: trim(split_part(x, ':', 1)) || ':' || trim(split_part(x, ':', 2))) AS pairs
  FROM job_requests
), accepted AS (
  SELECT * FROM r WHERE job_id <> '' AND facility_active_proportion BETWEEN 0 AND 1
    AND list_has_all(['COVID-19', 'Influenza', 'RSV', 'test', CASE WHEN trim(disease) = 'all' THEN 'all' END], diseases)
), geos AS (
  SELECT list(DISTINCT geo_value) FILTER (WHERE regexp_full_match(geo_value, '[A-Z]{2}') AND geo_value <> 'US') || ['US'] AS g
  FROM facility_visits
), by_state AS (
  SELECT accepted.* EXCLUDE (disease), unnest(CASE WHEN trim(state) = 'all' THEN g ELSE states END) AS geo_value, disease AS d
  FROM accepted, geos
), tasks AS (
  SELECT *, unnest(CASE WHEN trim(d) = 'all' THEN ['COVID-19', 'Influenza', 'RSV'] ELSE diseases END) AS disease FROM by_state
)
SELECT request_id, job_id, geo_value, CASE geo_value WHEN 'US' THEN 'country' ELSE 'state' END AS geo_type, disease, report_date,
       (report_date - 56)::DATE AS min_reference_date, (report_date - 1)::DATE AS max_reference_date,
       facility_active_proportion, 'gold/' || strftime(report_date, '%Y-%m-%d') || '.parquet' AS data_path
FROM tasks WHERE NOT list_contains(pairs, geo_value || ':' || disease)"""
