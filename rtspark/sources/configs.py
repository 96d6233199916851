"""Task configs: one JSON document per uploaded file, loaded as rows.

Each body is parsed once into a VARIANT, JVM-side. Key presence comes from the
object's keys and each field's JSON kind from ``schema_of_variant``, so a number
sent as text is told apart from a number. Unknown keys are ignored. A body that
does not parse is kept as an invalid row; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.errors import RtError
from rtspark.functions.columns import TASK_DISEASES, threshold_for

REQUIRED_KEYS = ["job_id", "task_id", "min_reference_date", "max_reference_date", "disease", "geo_value",
                 "geo_type", "report_date", "production_date", "parameters", "data", "seed", "horizon", "priors",
                 "sampler_opts", "config_version", "quantile_width", "model", "low_case_count_thresholds"]
OPTIONAL_KEYS = ["exclusions", "output_container"]
SAMPLER_KEYS = ["cores", "chains", "iter_warmup", "iter_sampling", "adapt_delta", "max_treedepth"]
STRING_KEYS = ["job_id", "task_id", "geo_value", "geo_type", "model", "config_version"]
DATE_KEYS = ["min_reference_date", "max_reference_date", "report_date", "production_date"]
INTEGER_KEYS = ["seed", "horizon"]

DEFAULT_QUANTILE_WIDTHS = [0.5, 0.95]
DEFAULT_ACTIVE_SHARE = 0.94
_NUMERIC_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"

INTAKE_COLUMNS = ["config_path", "job_id", "task_id", "disease", "geo_value", "geo_type", "report_date",
                  "production_date", "min_reference_date", "max_reference_date", "as_of_date", "seed", "horizon",
                  "chains", "iter_warmup", "iter_sampling", "max_treedepth", "adapt_delta", "quantile_width",
                  "low_case_count_threshold", "exclusions_path", "model"]


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON config under ``path`` as (config_path, body) rows."""
    return (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("config_path"), F.col("value").alias("body")))


def _get(path: str) -> Column:
    return F.expr(f"variant_get(_v, '{path}')")


def _kind(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _typed(path: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', '{type_name}')")


def _is_integral(kind: Column) -> Column:
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def _number(path: str, type_name: str) -> Column:
    """The field if it is a number; numbers sent as text are NULL."""
    return F.when(_kind(path).rlike(_NUMERIC_KINDS), _typed(path, type_name))


def _is_date_text(path: str) -> Column:
    text = _typed(path, "string")
    return ((_kind(path) == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$")
            & F.try_to_date(text, "yyyy-MM-dd").isNotNull())


def _sorted_names(checks: list[tuple[str, Column]]) -> Column:
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in checks])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def parse_configs(configs: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed body) and ``_keys`` (its top-level keys).

    The parser stops after the first value, so the body is parsed as the only element of
    an array: text or another value after the object makes it unparsed.
    """
    return (configs.withColumn("_all", F.expr("try_parse_json(concat('[', body, ']'))"))
            .withColumn("_v", F.expr("CASE WHEN variant_get(_all, '$[1]') IS NULL THEN variant_get(_all, '$[0]') END"))
            .drop("_all")
            .withColumn("_keys", F.when(F.expr("schema_of_variant(_v)").startswith("OBJECT"),
                                        F.expr("json_object_keys(body)"))))


def validation_issues(configs: DataFrame) -> DataFrame:
    """One row per config: parsed, valid, missing_keys and bad_fields, sorted.

    Negative iteration counts are left to the fit, which reports them.
    """
    parsed = parse_configs(configs)
    keys = F.col("_keys")
    present = {k: F.array_contains(keys, k) for k in REQUIRED_KEYS}
    sampler_present = {k: _get(f"$.sampler_opts.{k}").isNotNull() for k in SAMPLER_KEYS}
    missing = [(k, ~present[k]) for k in REQUIRED_KEYS] + \
              [(f"sampler_opts.{k}", ~sampler_present[k]) for k in SAMPLER_KEYS]
    bad = []
    for k in STRING_KEYS:
        bad.append((k, present[k] & (_kind(f"$.{k}") != "STRING")))
    for k in DATE_KEYS:
        bad.append((k, present[k] & ~_is_date_text(f"$.{k}")))
    for k in INTEGER_KEYS:
        bad.append((k, present[k] & ~_is_integral(_kind(f"$.{k}"))))
    widths = _typed("$.quantile_width", "array<variant>")
    numeric_widths = F.forall(widths, lambda x: F.call_function("schema_of_variant", x).rlike(_NUMERIC_KINDS))
    bad.append(("quantile_width", present["quantile_width"] & ~F.coalesce(
        (_kind("$.quantile_width").startswith("ARRAY")) & numeric_widths, F.lit(False))))
    disease_ok = (_kind("$.disease") == "STRING") & _typed("$.disease", "string").isin(TASK_DISEASES)
    bad.append(("disease", present["disease"] & ~F.coalesce(disease_ok, F.lit(False))))
    is_parsed = keys.isNotNull()
    missing_keys = F.when(is_parsed, _sorted_names(missing))
    bad_fields = F.when(is_parsed, _sorted_names([(n, F.coalesce(c, F.lit(True))) for n, c in bad]))
    return parsed.select(
        "config_path", is_parsed.alias("parsed"),
        F.coalesce(is_parsed & (F.size(missing_keys) == 0) & (F.size(bad_fields) == 0), F.lit(False)).alias("valid"),
        missing_keys.alias("missing_keys"), bad_fields.alias("bad_fields"), "_v", "body")


def intake(configs: DataFrame, require_any: bool = True) -> DataFrame:
    """Typed task table of the valid configs (one row per config file).

    With ``require_any``, a job with no configs at all is the error ``no_configs``.
    """
    if require_any and configs.limit(1).count() == 0:
        raise RtError("no_configs", "the job has no task configs")
    checked = validation_issues(configs).filter(F.col("valid"))
    return typed_tasks(checked)


def quarantine(configs: DataFrame) -> DataFrame:
    """Configs set aside, with their missing keys and bad fields."""
    return set_aside(validation_issues(configs))


def set_aside(checked: DataFrame) -> DataFrame:
    """The invalid ones among checked configs."""
    return checked.filter(~F.col("valid")).select("config_path", "parsed", "missing_keys", "bad_fields")


def typed_tasks(checked: DataFrame, with_extras: bool = False) -> DataFrame:
    """Read the task fields from the parsed body ``_v`` by key, in one projection;
    ``with_extras`` adds the share of days that facilities must report, priors, the data path
    and the parameter paths."""
    disease = _typed("$.disease", "string")
    thresholds = _typed("$.low_case_count_thresholds", "map<string,int>")
    as_of = F.try_to_date(F.substring(_typed("$.parameters.as_of_date", "string"), 1, 10), "yyyy-MM-dd")
    numeric = F.forall(_typed("$.quantile_width", "array<variant>"),
                       lambda x: F.call_function("schema_of_variant", x).rlike(_NUMERIC_KINDS))
    widths = F.coalesce(F.when(numeric, _typed("$.quantile_width", "array<double>")),
                        F.array(*[F.lit(w) for w in DEFAULT_QUANTILE_WIDTHS]))
    return checked.select(
        "config_path",
        _typed("$.job_id", "string").alias("job_id"),
        _typed("$.task_id", "string").alias("task_id"),
        disease.alias("disease"),
        _typed("$.geo_value", "string").alias("geo_value"),
        _typed("$.geo_type", "string").alias("geo_type"),
        *[F.try_to_date(_typed(f"$.{k}", "string"), "yyyy-MM-dd").alias(k)
          for k in ["report_date", "production_date", "min_reference_date", "max_reference_date"]],
        as_of.alias("as_of_date"),
        _number("$.seed", "int").alias("seed"),
        _number("$.horizon", "int").alias("horizon"),
        _number("$.sampler_opts.chains", "int").alias("chains"),
        _number("$.sampler_opts.iter_warmup", "int").alias("iter_warmup"),
        _number("$.sampler_opts.iter_sampling", "int").alias("iter_sampling"),
        _number("$.sampler_opts.max_treedepth", "int").alias("max_treedepth"),
        _number("$.sampler_opts.adapt_delta", "double").alias("adapt_delta"),
        widths.alias("quantile_width"),
        threshold_for(disease, thresholds).alias("low_case_count_threshold"),
        _typed("$.exclusions.path", "string").alias("exclusions_path"),
        _typed("$.model", "string").alias("model"),
        *(_extras() if with_extras else []))


def _extras() -> list[Column]:
    share = _number("$.facility_active_proportion", "double")
    return [F.coalesce(F.when(share.between(0, 1), share), F.lit(DEFAULT_ACTIVE_SHARE)).alias("facility_active_proportion"),
            _typed("$.priors.rt.mean", "double").alias("rt_prior_mean"),
            _typed("$.priors.rt.sd", "double").alias("rt_prior_sd"),
            _typed("$.priors.gp.alpha_sd", "double").alias("gp_alpha_sd"),
            _typed("$.data.path", "string").alias("data_path"),
            _typed("$.exclusions.blob_storage_container", "string").alias("exclusions_blob_container"),
            _get("$.parameters.generation_interval.path").alias("_gi_path"),
            _get("$.parameters.delay_interval.path").alias("_delay_path"),
            _get("$.parameters.right_truncation.path").alias("_trunc_path")]


def path_given(column: str) -> Column:
    """True when a parameter path is present and not JSON null."""
    return F.col(column).isNotNull() & ~F.expr(f"is_variant_null({column})")


def parsed_configs(configs: DataFrame) -> DataFrame:
    """Every config whose body parses, typed as far as its fields allow. Used to
    label saved fits, where copies of one task's config agree."""
    parsed = parse_configs(configs).filter(F.col("_keys").isNotNull())
    typed = typed_tasks(parsed)
    return typed
