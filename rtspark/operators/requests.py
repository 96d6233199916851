"""Turn job requests into task configs: one complete config per selected state and disease."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rtspark.functions.columns import (DEFAULT_THRESHOLDS, DISEASES, NATIONAL, TASK_DISEASES, literal_map, window_end,
                                       window_start)
from rtspark.operators.series import planned_geography_list
from rtspark.sources.configs import DEFAULT_ACTIVE_SHARE, DEFAULT_QUANTILE_WIDTHS

# Settings that a request doesn't choose.
MODEL, CONFIG_VERSION, HORIZON = "renewal_gamma", "2.0", 14
PRIORS = "named_struct('rt', named_struct('mean', 1D, 'sd', 0.2D), 'gp', named_struct('alpha_sd', 0.01D))"
SAMPLER = ("named_struct('cores', 4, 'chains', 4, 'iter_warmup', 500, 'iter_sampling', 1000, "
           "'adapt_delta', 0.99D, 'max_treedepth', 12)")
PARAMETER_FILES = ["generation_interval", "delay_interval", "right_truncation"]

REQUEST_COLUMNS = ["request_id", "job_id", "task_id", "geo_value", "geo_type", "disease", "report_date",
                   "min_reference_date", "max_reference_date", "facility_active_proportion", "data_path"]


def _names(column: str) -> Column:
    """The distinct names of a comma-separated list, without spaces around them."""
    return F.array_distinct(F.filter(F.transform(F.split(column, ","), lambda name: F.trim(name)), lambda name: name != ""))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with the chosen names as arrays (NULL for 'all') and a ``reason`` if rejected."""
    chosen = lambda c: F.when(F.trim(c) != "all", _names(c))
    share = F.coalesce("facility_active_proportion", F.lit(DEFAULT_ACTIVE_SHARE))
    read = requests.withColumns({"states": chosen("state"), "diseases": chosen("disease"), "facility_active_proportion": share})
    unknown = F.size(F.array_except("diseases", F.array(*map(F.lit, TASK_DISEASES)))) > 0
    return read.withColumn("reason", F.when(F.coalesce("job_id", F.lit("")) == "", "no job id")
                           .when(~share.between(0, 1), "facility_active_proportion is not from 0 to 1")
                           .when(unknown, "unknown disease"))


def _withheld() -> Column:
    """Whether ``task_exclusions`` lists the row's state and disease as 'state:disease'."""
    def is_listed(pair):
        parts = F.split(pair, ":", 2)
        return (F.trim(F.get(parts, 0)) == F.col("geo_value")) & (F.trim(F.get(parts, 1)) == F.col("disease"))
    return F.coalesce(F.exists(F.split("task_exclusions", ","), is_listed), F.lit(False))


def _config() -> Column:
    day = lambda c: F.date_format(c, "yyyy-MM-dd")
    window = F.array(day("min_reference_date"), day("max_reference_date"))
    parameters = [F.struct(F.lit(f"params/{name}.parquet").alias("path")).alias(name) for name in PARAMETER_FILES]
    return F.to_json(F.struct(
        "job_id", "task_id", "geo_value", "geo_type", "disease",
        *[day(c).alias(c) for c in ("report_date", "min_reference_date", "max_reference_date")],
        day("report_date").alias("production_date"),
        F.struct(day("report_date").alias("as_of_date"), *parameters).alias("parameters"),
        F.struct(F.col("data_path").alias("path"), F.array(day("report_date")).alias("report_date"),
                 window.alias("reference_date")).alias("data"),
        F.pmod(F.xxhash64("task_id"), F.lit(100_000)).alias("seed"), F.lit(HORIZON).alias("horizon"),
        F.expr(PRIORS).alias("priors"), F.expr(SAMPLER).alias("sampler_opts"),
        F.lit(CONFIG_VERSION).alias("config_version"), F.array(*map(F.lit, DEFAULT_QUANTILE_WIDTHS)).alias("quantile_width"),
        F.lit(MODEL).alias("model"), literal_map(DEFAULT_THRESHOLDS).alias("low_case_count_thresholds"),
        "facility_active_proportion"))


def planned_configs(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """One row and config per accepted request, state and disease.

    'all' stands for the stored two-letter states and the nation, or for the three diseases;
    listed states are planned even without data.
    """
    accepted = requests.filter("reason is null")
    tasks = (accepted.withColumn("geo_value", F.explode(F.coalesce("states", planned_geography_list(visits))))
             .withColumn("disease", F.explode(F.coalesce("diseases", F.array(*map(F.lit, DISEASES))))).filter(~_withheld()))
    # The request id comes first and has no underscore, so that no two tasks share an id.
    return tasks.withColumns({
        "task_id": F.concat_ws("_", "request_id", "geo_value", "disease"),
        "geo_type": F.when(F.col("geo_value") == NATIONAL, "country").otherwise("state"),
        "min_reference_date": window_start(F.col("report_date")), "max_reference_date": window_end(F.col("report_date")),
        "data_path": F.format_string("gold/%s.parquet", F.date_format("report_date", "yyyy-MM-dd")),
    }).select(*REQUEST_COLUMNS, _config().alias("config"))
