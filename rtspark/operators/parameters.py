"""Versioned delay distributions: point-in-time lookup, as-of choice of the
right-truncation estimate, PMF checks and preparation.

The parameter table is a type-2 slowly changing dimension: a version is in force
on day d when start_date <= d < end_date (open end when NULL). Lookups are
interval joins: equality on (parameter, disease[, geo_value]) with the date range
as a residual, so Spark plans them as hash joins rather than a Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rtspark.functions.columns import array_sum, in_force, pmf_status

PARAMETER_COLUMNS = ["parameter", "disease", "geo_value", "start_date", "end_date", "reference_date", "value"]
GENERATION_INTERVAL = "generation_interval"
DELAY = "delay"
RIGHT_TRUNCATION = "right_truncation"
NOT_ONE_ROW = "not_one_row_returned"

# Far-future stand-in for an open end date when ordering intervals.
OPEN_END = "9999-12-31"


def with_pmf_status(params: DataFrame) -> DataFrame:
    """Every row with its ``pmf_status``: valid, invalid_pmf or not_a_pmf."""
    return params.withColumn("pmf_status", pmf_status(F.col("value")))


def prepare_generation_interval(params: DataFrame) -> DataFrame:
    """Valid generation intervals ready for the renewal model: when lag 0
    carries mass, a 0 is prepended, shifting every lag by a day."""
    gi = with_pmf_status(params).filter((F.col("parameter") == F.lit(GENERATION_INTERVAL))
                                        & (F.col("pmf_status") == F.lit("valid")))
    prepend = F.element_at("value", 1) != F.lit(0.0)
    return gi.select(
        "disease", "geo_value", "start_date", "end_date", "value",
        F.when(prepend, F.concat(F.array(F.lit(0.0)), F.col("value"))).otherwise(F.col("value")).alias("prepared"),
        prepend.alias("prepended"))


def versions_in_force(requests: DataFrame, params: DataFrame, parameters: list[str]) -> DataFrame:
    """Point-in-time lookup of national (NULL-geography) versions.

    ``requests`` has (as_of_date, parameter, disease) plus any other columns.
    Returns each request with n_matches and, when exactly one version is in force,
    its start_date, end_date and value; status is 'found' or not_one_row_returned.
    """
    candidates = (params.filter(F.col("parameter").isin(parameters) & F.col("geo_value").isNull())
                  .select("parameter", "disease", F.col("start_date").alias("_start"),
                          F.col("end_date").alias("_end"), F.col("value").alias("_value")))
    keys = requests.columns
    joined = requests.join(
        candidates,
        on=[requests["parameter"] == candidates["parameter"], requests["disease"] == candidates["disease"],
            in_force(candidates["_start"], candidates["_end"], requests["as_of_date"])],
        how="left").drop(candidates["parameter"]).drop(candidates["disease"])
    grouped = joined.groupBy(*keys).agg(
        F.count("_start").cast("int").alias("n_matches"),
        F.first("_start", ignorenulls=True).alias("_start"),
        F.first("_end", ignorenulls=True).alias("_end"),
        F.first("_value", ignorenulls=True).alias("_value"))
    one = F.col("n_matches") == 1
    return grouped.select(
        *keys, "n_matches",
        F.when(one, F.lit("found")).otherwise(F.lit(NOT_ONE_ROW)).alias("status"),
        F.when(one, F.col("_start")).alias("start_date"),
        F.when(one, F.col("_end")).alias("end_date"),
        F.when(one, F.col("_value")).alias("value"))


def latest_truncation(requests: DataFrame, params: DataFrame, key_columns: list[str]) -> DataFrame:
    """As-of choice of the right-truncation estimate.

    ``requests`` carries ``key_columns`` plus geo_value, disease, as_of_date and
    report_date. Candidates are truncation rows of that exact geography and
    disease, in force on as_of_date, dated on or before report_date or undated.
    The greatest reference_date wins, and undated rows only when no dated one
    exists (NULLs sort last). Ties go to the latest start_date, then the greatest
    value. n_candidates counts rows sharing the chosen date before the tie-break.
    Requests without candidates are dropped.
    """
    trunc = (params.filter((F.col("parameter") == F.lit(RIGHT_TRUNCATION)) & F.col("geo_value").isNotNull())
             .select(F.col("geo_value").alias("_geo"), F.col("disease").alias("_disease"),
                     "start_date", "end_date", F.col("reference_date").alias("used_reference_date"), "value"))
    cond = [requests["geo_value"] == trunc["_geo"], requests["disease"] == trunc["_disease"],
            in_force(trunc["start_date"], trunc["end_date"], requests["as_of_date"]),
            trunc["used_reference_date"].isNull() | (trunc["used_reference_date"] <= requests["report_date"])]
    cands = requests.join(trunc, on=cond, how="inner").drop("_geo", "_disease")
    order = Window.partitionBy(*key_columns).orderBy(
        F.col("used_reference_date").desc_nulls_last(), F.col("start_date").desc(), F.col("value").desc())
    ties = Window.partitionBy(*key_columns, "used_reference_date")
    ranked = (cands.withColumn("n_candidates", F.count(F.lit(1)).over(ties).cast("int"))
              .withColumn("_rank", F.row_number().over(order)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "start_date", "end_date")


def truncation_from_vintages(series: DataFrame, lags: int = 14) -> DataFrame:
    """Right truncation of each vintage's series, from how earlier vintages filled in.

    Vintages from six to two weeks before the report date tell what share of a day's visits had been
    reported ``lag`` days after it, compared with what the report date's own vintage has for that day.
    Shares never fall with the lag, and all visits count as reported at the last one. Days that either
    vintage lacks are left out; lags without days have the share of the lag before them.
    """
    keys = ["geo_value", "disease", "reference_date"]
    known = series.filter("confirm is not null")
    lag = F.datediff("report_date", "reference_date") - 1
    early = known.filter(lag.between(0, lags - 1)).select(*keys, lag.alias("lag"), F.col("report_date").alias("vintage"),
                                                          F.col("confirm").alias("early"))
    pairs = known.join(early, on=keys).filter(F.datediff("report_date", "vintage").between(14, 42))
    filled = F.when(F.sum("confirm") > 0, F.sum("early") / F.sum("confirm")).otherwise(0.0)
    shares = pairs.groupBy("report_date", "geo_value", "disease", "lag").agg(filled.alias("share"), F.count("*").alias("n"))
    found = shares.groupBy("report_date", "geo_value", "disease").agg(
        F.sum("n").cast("int").alias("n_days"), F.map_from_entries(F.collect_list(F.struct("lag", "share"))).alias("shares"))
    by_lag = F.transform(F.sequence(F.lit(0), F.lit(lags - 2)), lambda s: F.coalesce(F.try_element_at("shares", s), F.lit(0.0)))
    so_far = F.transform(F.sequence(F.lit(1), F.lit(lags - 1)), lambda n: F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), F.array_max(F.slice("by_lag", F.lit(1), n)))))
    reported = found.withColumn("by_lag", by_lag).withColumn("reported", F.concat(so_far, F.array(F.lit(1.0))))
    before = F.concat(F.array(F.lit(0.0)), F.slice("reported", 1, lags - 1))
    return reported.select("report_date", "geo_value", "disease", "n_days",
                           F.zip_with("reported", before, lambda now, was: now - was).alias("value"))


def overlap_audit(params: DataFrame) -> DataFrame:
    """Groups of versions whose in-force intervals overlap (NULL keys equal).

    Sorted by start, a version overlaps an earlier one exactly when the greatest
    end so far lies after its start; the first such start is the first day in
    force for two versions. Empty intervals (end <= start) are never in force.
    """
    keys = ["parameter", "disease", "geo_value", "reference_date"]
    end = F.coalesce(F.col("end_date"), F.to_date(F.lit(OPEN_END)))
    nonempty = F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))
    w = (Window.partitionBy(*keys).orderBy("start_date", "_end")
         .rowsBetween(Window.unboundedPreceding, -1))
    marked = (params.withColumn("_end", end).withColumn("_in", nonempty)
              .withColumn("_prev_end", F.max(F.when(F.col("_in"), F.col("_end"))).over(w)))
    overlap_day = F.when(F.col("_in") & (F.col("_prev_end") > F.col("start_date")), F.col("start_date"))
    grouped = marked.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_versions"),
                                        F.min(overlap_day).alias("first_overlap_date"))
    return grouped.select(*keys, "n_versions", F.col("first_overlap_date").isNotNull().alias("overlap"),
                          "first_overlap_date")


def trim_to_series(value: str, n_rows: str):
    """Keep the first n_rows elements of a PMF longer than its series."""
    too_long = F.size(F.col(value)) > F.col(n_rows)
    return (F.when(too_long, F.slice(F.col(value), 1, F.col(n_rows))).otherwise(F.col(value)), too_long)


def normalised(value: str):
    """A PMF divided by its sum."""
    total = array_sum(F.col(value))
    return F.transform(F.col(value), lambda x: x / total)
