"""Daily visit series from facility counts, masking and completeness checks.

A vintage (``report_date``) is a full snapshot, so sums never mix vintages. Each
series is (report_date, geo_value, disease) over the window report_date - 56 to
report_date - 1. Facility rows collapse to one row per series and day with a
partial (map-side) aggregate before the shuffle, so a hot state or a huge
facility count only grows the scan, never a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rtspark.functions.columns import (COUNT_METRIC, DEFAULT_THRESHOLDS, DISEASE_ALIASES, DISEASES, NATIONAL,
                                       WINDOW_DAYS, canonical_disease, literal_map, state_geography, window_end,
                                       window_start)

SERIES_KEYS = ["report_date", "geo_value", "disease"]
SERIES_COLUMNS = ["report_date", "reference_date", "geo_value", "disease", "confirm"]


def window_counts(visits: DataFrame, window_days: int = WINDOW_DAYS, aliases: dict | None = None,
                  require_value: bool = False) -> DataFrame:
    """Count rows of each vintage's window, with canonical disease names.

    Metric and stored-label filters are literals, so they reach the Parquet scan.
    """
    aliases = aliases or DISEASE_ALIASES
    rows = (visits
            .filter((F.col("metric") == F.lit(COUNT_METRIC)) & F.col("disease").isin(list(aliases)))
            .filter(F.col("reference_date").between(window_start(F.col("report_date"), window_days),
                                                    window_end(F.col("report_date")))))
    if require_value:
        rows = rows.filter(F.col("value").isNotNull())
    return rows.withColumn("disease", canonical_disease(F.col("disease"), aliases))


def state_series(counts: DataFrame) -> DataFrame:
    """One row per vintage, stored geography other than 'US', disease and day."""
    return (counts.filter(F.col("geo_value") != F.lit(NATIONAL))
            .groupBy("report_date", "reference_date", "geo_value", "disease")
            .agg(F.sum("value").alias("confirm"))
            .select(*SERIES_COLUMNS))


def national_series(counts: DataFrame) -> DataFrame:
    """One row per vintage, disease and day over every facility, labelled 'US'."""
    return (counts.groupBy("report_date", "reference_date", "disease")
            .agg(F.sum("value").alias("confirm"))
            .withColumn("geo_value", F.lit(NATIONAL))
            .select(*SERIES_COLUMNS))


def daily_series(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """State and national series from one scan and one shuffle, apart for each value of ``by``.

    A grouping set per level; ``grouping_id`` tells the national total apart from
    a stored geography, and the per-geography 'US' group is dropped so that the
    nation has one series.
    """
    nation = [*by, "report_date", "reference_date", "disease"]
    grouped = (counts.groupingSets([[*nation, "geo_value"], nation], *nation, "geo_value")
               .agg(F.sum("value").alias("confirm"), F.grouping_id().alias("_level")))
    return (grouped
            .filter(((F.col("_level") == 0) & (F.col("geo_value") != F.lit(NATIONAL))) | (F.col("_level") == 1))
            .withColumn("geo_value", F.when(F.col("_level") == 1, F.lit(NATIONAL)).otherwise(F.col("geo_value")))
            .select(*by, *SERIES_COLUMNS))


def exclusion_keys(exclusions: DataFrame) -> DataFrame:
    """Distinct dated exclusion points, as join keys. Duplicates act once; NULL
    dates match nothing. Expects ``geo_value`` (the exclusions' state)."""
    return (exclusions.filter(F.col("reference_date").isNotNull())
            .select("report_date", "reference_date", "geo_value", "disease").distinct()
            .withColumn("excluded", F.lit(True)))


def apply_exclusions(series: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Set excluded points to NULL and keep every row.

    A left equi-join on (report_date, reference_date, geo_value, disease) against
    the deduplicated exclusion keys, so the row count never changes. The key side
    is small (reviewed points), and adaptive execution broadcasts it when its
    measured size is under the broadcast threshold, else shuffles it.
    """
    keys = exclusion_keys(exclusions)
    joined = series.join(keys, on=["report_date", "reference_date", "geo_value", "disease"], how="left")
    excluded = F.coalesce(F.col("excluded"), F.lit(False))
    return joined.select(
        "report_date", "reference_date", "geo_value", "disease",
        F.when(excluded, F.lit(None).cast("double")).otherwise(F.col("confirm")).alias("confirm"),
        excluded.alias("excluded"))


def low_case_count_flags(series: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Flag series whose last week or the week before sums below the threshold.

    L is the series' latest day with a row, masked or not. Sums over [L-6, L]
    and [L-13, L-7] count NULL and absent days as 0. The flag is true when either
    sum is strictly below the disease's threshold, NULL when it has none.
    """
    table = literal_map(thresholds or DEFAULT_THRESHOLDS)
    w = Window.partitionBy(*SERIES_KEYS)
    dated = series.withColumn("last_date", F.max("reference_date").over(w))
    lag = F.datediff(F.col("last_date"), F.col("reference_date"))
    value = F.coalesce(F.col("confirm"), F.lit(0.0))
    sums = (dated.groupBy(*SERIES_KEYS)
            .agg(F.max("last_date").alias("last_date"),
                 F.sum(F.when(lag.between(0, 6), value).otherwise(F.lit(0.0))).alias("last_week"),
                 F.sum(F.when(lag.between(7, 13), value).otherwise(F.lit(0.0))).alias("prior_week")))
    threshold = F.try_element_at(table, F.col("disease")).cast("int")
    return sums.select(
        *SERIES_KEYS, "last_date", "last_week", "prior_week", threshold.alias("threshold"),
        F.when(threshold.isNull(), F.lit(None).cast("boolean"))
        .otherwise((F.col("last_week") < threshold) | (F.col("prior_week") < threshold))
        .alias("low_case_count_flag"))


def planned_geographies(visits: DataFrame) -> DataFrame:
    """Stored state codes of exactly two upper-case letters, plus the nation."""
    states = visits.select("geo_value").filter(state_geography(F.col("geo_value"))).distinct()
    nation = visits.sparkSession.range(1).select(F.lit(NATIONAL).alias("geo_value"))
    return states.unionByName(nation)


def planned_geography_list(visits: DataFrame):
    """The planned geographies as one sorted array, a scalar subquery. Its size is
    the number of jurisdictions, not of rows, and the partial collect runs
    map-side."""
    states = visits.select("geo_value").filter(state_geography(F.col("geo_value")))
    listed = states.agg(F.collect_set("geo_value").alias("g")).scalar()
    return F.sort_array(F.array_union(listed, F.array(F.lit(NATIONAL))))


def series_grid(visits: DataFrame, diseases: list[str] | None = None) -> DataFrame:
    """Every vintage x planned geography x disease, generated per vintage row from
    the bounded lists of geographies and diseases (no Cartesian join)."""
    vintages = visits.select("report_date").distinct()
    disease_list = F.array(*[F.lit(d) for d in (diseases or DISEASES)])
    return (vintages.select("report_date", F.explode(planned_geography_list(visits)).alias("geo_value"))
            .select("report_date", "geo_value", F.explode(disease_list).alias("disease")))


def completeness(grid: DataFrame, series: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Classify each planned series as empty, incomplete or complete.

    A day is observed when the series has a row that day, even with a NULL count.
    ``missing_dates`` is the window's calendar minus the observed days, ascending.
    """
    seen = (series.groupBy(*SERIES_KEYS)
            .agg(F.collect_set("reference_date").alias("seen")))
    joined = grid.join(seen, on=SERIES_KEYS, how="left")
    calendar = F.sequence(window_start(F.col("report_date"), window_days), window_end(F.col("report_date")))
    seen_days = F.coalesce(F.col("seen"), F.array().cast("array<date>"))
    observed = F.size(seen_days)
    return joined.select(
        *SERIES_KEYS,
        F.lit(window_days).alias("expected"),
        observed.alias("observed"),
        F.when(observed == 0, F.lit("empty_return"))
        .when(observed < window_days, F.lit("incomplete_return"))
        .otherwise(F.lit("complete")).alias("status"),
        F.array_sort(F.array_except(calendar, seen_days)).alias("missing_dates"))


def facility_activity(visits: DataFrame, window_days: int = WINDOW_DAYS, share: float = 0.94) -> DataFrame:
    """Per vintage and facility: distinct window days with a non-NULL count.

    Active when the count reaches ``share`` of the window, rounded up (53 of 56).
    Every facility with any row in the vintage is listed.
    """
    min_days = math.ceil(share * window_days - 1e-9)
    in_window = F.col("reference_date").between(window_start(F.col("report_date"), window_days),
                                                window_end(F.col("report_date")))
    counted = (F.col("metric") == F.lit(COUNT_METRIC)) & F.col("value").isNotNull() & in_window
    days = (visits.groupBy("report_date", "facility")
            .agg(F.count_distinct(F.when(counted, F.col("reference_date"))).cast("int").alias("active_days")))
    return days.withColumn("active", F.col("active_days") >= F.lit(min_days))


def activity_by_disease(visits: DataFrame, share: float = 0.94) -> DataFrame:
    """Facilities and active ones per vintage, stored geography and disease.

    A facility's reported days are bits of one number, so that they combine before the
    shuffle without a distinct count.
    """
    lag = F.datediff("report_date", "reference_date")
    counted = (F.col("metric") == F.lit(COUNT_METRIC)) & F.col("value").isNotNull() & lag.between(1, WINDOW_DAYS)
    aliases = {stored: name for stored, name in DISEASE_ALIASES.items() if name in DISEASES}
    days = (visits.filter(F.col("disease").isin(list(aliases)))
            .withColumn("disease", canonical_disease(F.col("disease"), aliases))
            .groupBy(*SERIES_KEYS, "facility")
            .agg(F.bit_or(F.when(counted, F.expr("shiftleft(1L, datediff(report_date, reference_date))"))).alias("days")))
    active = F.coalesce(F.bit_count("days"), F.lit(0)) >= math.ceil(share * WINDOW_DAYS - 1e-9)
    return (days.groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("n_facilities"), F.count_if(active).alias("n_active"))
            .withColumn("active_share", F.col("n_active") / F.col("n_facilities")))


def weekly_totals(series: DataFrame, weeks: int = 8) -> DataFrame:
    """Weekly totals, weeks ending the day before the report date (week 1 is
    R-7 to R-1). Totals skip NULLs and are 0 when every day is NULL."""
    week = (F.floor((F.datediff(F.col("report_date"), F.col("reference_date")) - 1) / 7) + 1).cast("int")
    return (series.withColumn("week", week)
            .filter(F.col("week").between(1, weeks))
            .groupBy(*SERIES_KEYS, "week")
            .agg(F.coalesce(F.sum("confirm"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.count_if(F.col("confirm").isNull()).cast("int").alias("n_null"))
            .withColumn("week_start", F.date_sub(F.col("report_date"), F.col("week") * 7))
            .select(*SERIES_KEYS, "week", "week_start", "total", "n_days", "n_null"))


def vintage_revisions(series: DataFrame) -> DataFrame:
    """First and latest vintage of each (geo_value, disease, day), and the change."""
    first = F.min_by(F.struct("report_date", "confirm"), F.col("report_date"))
    last = F.max_by(F.struct("report_date", "confirm"), F.col("report_date"))
    agg = (series.groupBy("geo_value", "disease", "reference_date")
           .agg(first.alias("f"), last.alias("l"), F.count(F.lit(1)).cast("int").alias("n_vintages")))
    return agg.select(
        "geo_value", "disease", "reference_date",
        F.col("f.report_date").alias("first_report_date"), F.col("l.report_date").alias("latest_report_date"),
        F.col("f.confirm").alias("first_confirm"), F.col("l.confirm").alias("latest_confirm"),
        "n_vintages", (F.col("l.confirm") - F.col("f.confirm")).alias("revision"))


def reporting_facilities(visits: DataFrame, approximate: bool = False, rsd: float = 0.02,
                         aliases: dict | None = None) -> DataFrame:
    """Distinct facilities with a non-NULL count per vintage, stored geography,
    disease and day. ``approximate`` uses a HyperLogLog++ sketch instead of an
    exact distinct, which keeps the aggregate buffer fixed-size per group."""
    aliases = aliases or DISEASE_ALIASES
    rows = (visits.filter((F.col("metric") == F.lit(COUNT_METRIC)) & F.col("disease").isin(list(aliases))
                          & F.col("value").isNotNull())
            .withColumn("disease", canonical_disease(F.col("disease"), aliases)))
    keys = ["report_date", "geo_value", "disease", "reference_date"]
    if approximate:
        n = F.approx_count_distinct("facility", rsd)
    else:
        n = F.count_distinct("facility")
    return rows.groupBy(*keys).agg(n.cast("bigint").alias("n_facilities"))
