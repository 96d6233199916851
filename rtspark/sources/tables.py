"""Readers for the surveillance tables, each projecting only the columns used.

Every reader takes the folder that holds the tables; nothing here names a data
location of its own. Column lists keep the Parquet scan pruned (``ReadSchema``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rtspark.errors import RtError

FACILITY_VISITS = ["facility", "report_date", "reference_date", "geo_value", "disease", "metric", "value"]
POINT_EXCLUSIONS = ["reference_date", "report_date", "state", "disease"]
DELAY_PARAMETERS = ["parameter", "disease", "geo_value", "start_date", "end_date", "reference_date", "value"]
INTERVAL_SPECS = ["spec_id", "parameter", "disease", "family", "shape", "rate", "max_lag"]
TASK_CONFIGS = ["config_path", "body"]
REVIEW_SHEET_ROWS = ["report_date", "sheet", "row_no", "cells"]
POSTERIOR_DRAWS = ["job_id", "task_id", "_chain", "_iteration", "_variable", "value"]
FIT_DATES = ["job_id", "task_id", "_variable", "time", "reference_date"]
FIT_OBSERVATIONS = ["job_id", "task_id", "reference_date", "confirm"]
SAMPLER_TRACE = ["job_id", "task_id", "_chain", "_iteration", "accept_stat", "divergent", "treedepth",
                 "stepsize", "n_leapfrog", "energy"]

RERUN_CONFIGS = ["config_path", "body"]
EXCLUSION_FILES = ["path", "content"]
JOB_REQUESTS = ["request_id", "job_id", "state", "disease", "report_date", "task_exclusions",
                "facility_active_proportion"]
ARCHIVED_FITS = ["job_id", "task_id", "report_date", "production_date", "geo_value", "disease",
                 "low_case_count_threshold", "first_date", "confirm"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One table of the folder; a missing one is the error ``file_not_found``."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise RtError("file_not_found", path) from err
    return df.select(*columns) if columns else df


def facility_visits(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "facility_visits", columns or FACILITY_VISITS)


def point_exclusions(spark, data_dir):
    return read_table(spark, data_dir, "point_exclusions", POINT_EXCLUSIONS)


def delay_parameters(spark, data_dir):
    return read_table(spark, data_dir, "delay_parameters", DELAY_PARAMETERS)


def interval_specs(spark, data_dir):
    return read_table(spark, data_dir, "interval_specs", INTERVAL_SPECS)


def task_configs(spark, data_dir):
    return read_table(spark, data_dir, "task_configs", TASK_CONFIGS)


def review_sheet_rows(spark, data_dir):
    return read_table(spark, data_dir, "review_sheet_rows", REVIEW_SHEET_ROWS)


def posterior_draws(spark, data_dir):
    return read_table(spark, data_dir, "posterior_draws", POSTERIOR_DRAWS)


def fit_dates(spark, data_dir):
    return read_table(spark, data_dir, "fit_dates", FIT_DATES)


def fit_observations(spark, data_dir):
    return read_table(spark, data_dir, "fit_observations", FIT_OBSERVATIONS)


def sampler_trace(spark, data_dir):
    return read_table(spark, data_dir, "sampler_trace", SAMPLER_TRACE)


def rerun_configs(spark, data_dir):
    return read_table(spark, data_dir, "rerun_configs", RERUN_CONFIGS)


def exclusion_files(spark, data_dir):
    return read_table(spark, data_dir, "exclusion_files", EXCLUSION_FILES)


def job_requests(spark, data_dir):
    return read_table(spark, data_dir, "job_requests", JOB_REQUESTS)


def archived_fits(spark, data_dir):
    return read_table(spark, data_dir, "archived_fits", ARCHIVED_FITS)


def archived_draws(spark, data_dir):
    return read_table(spark, data_dir, "archived_draws", POSTERIOR_DRAWS)
