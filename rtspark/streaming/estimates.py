"""Estimate every series of a report vintage as soon as the vintage has arrived whole.

Facility counts land in files, in any order; a vintage may come in many pieces, mixed with others.
The feed also lands an end marker for each vintage, with the number of its rows. A stream counts the
rows of each vintage in its keyed state and knows that a vintage is whole once the count reaches the
marker's, whichever comes last. Only then is it estimated.

Each vintage is recorded as finished after its outputs are written, and its outputs replace those of
the same vintage. So a run that was stopped anywhere resumes with no vintage lost, and none that is
finished is fitted again. Rows that arrive after the end of a finished vintage change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rtspark.functions.columns import WINDOW_DAYS, window_end, window_start
from rtspark.operators import archive as A
from rtspark.operators import parameters as PM
from rtspark.operators import series as S
from rtspark.plans import estimation as E
from rtspark.session import scratch_path
from rtspark.streaming.vintages import VISITS_SCHEMA

MARKER_SCHEMA = "report_date date, n_rows long"
ESTIMATE_SCHEMA = ("geo_value string, disease string, reference_date date, confirm double, low_case_count_flag boolean, "
                   "rt_median double, rt_lower double, rt_upper double, report_date date")
LEFT_OUT_SCHEMA = "geo_value string, disease string, code string, message string, report_date date"
FINISHED_SCHEMA = "n_series long, report_date date"
ROWS_A_FILE = 500_000


def arrivals(spark: SparkSession, landing: str, markers: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows so far and rows expected of each vintage, kept up to date as files arrive."""
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(landing).select("report_date", F.lit(1).alias("n"), F.lit(None).cast("long").alias("expected"))
    ends = spark.readStream.schema(MARKER_SCHEMA).parquet(markers).select("report_date", F.lit(0).alias("n"), F.col("n_rows").alias("expected"))
    return rows.unionByName(ends).groupBy("report_date").agg(F.sum("n").alias("n"), F.max("expected").alias("expected"))


def series_tasks(series: DataFrame, params: DataFrame, settings: dict | None = None) -> DataFrame:
    """One task for each series, with the distributions in force on its report date.

    A series without any truncation estimate is fitted as it was reported.
    """
    s = {**E.GRID_SETTINGS, **(settings or {})}
    keys = series.select(*S.SERIES_KEYS).distinct().withColumn("as_of_date", F.col("report_date"))
    estimated = PM.latest_truncation(keys, params, S.SERIES_KEYS).select(*S.SERIES_KEYS, F.lit(True).alias("_estimated"))
    job = F.concat(F.lit("vintage-"), F.col("report_date").cast("string"))
    task = F.concat_ws("_", job, "geo_value", "disease")
    tasks = keys.select("*", job.alias("job_id"), task.alias("task_id"), window_start(F.col("report_date")).alias("min_reference_date"),
                        window_end(F.col("report_date")).alias("max_reference_date"))
    given = E.with_settings(tasks, s).join(estimated, on=S.SERIES_KEYS, how="left")
    return given.withColumn("_trunc_path", F.when(F.col("_estimated"), F.col("_trunc_path"))).drop("_estimated")


def estimate_vintages(visits: DataFrame, exclusions: DataFrame, params: DataFrame, output: str, settings: dict | None = None) -> None:
    """Estimate all series of the given vintages and replace their outputs below ``output``."""
    spark, root = visits.sparkSession, scratch_path(visits.sparkSession, "vintage-fits")
    series = E.written(S.apply_exclusions(S.daily_series(S.window_counts(visits)), exclusions), f"{root}/masked")
    tasks = E.written(series_tasks(series, params, settings), f"{root}/tasks")
    key = ["job_id", "task_id"]
    of_task = tasks.select(*key, *S.SERIES_KEYS)
    run = E.fit_series(spark, tasks, of_task.join(series, on=S.SERIES_KEYS).select(*key, "reference_date", "confirm"), params, root)
    E.publish_run(spark, run, f"{output}/fits")

    flags = S.low_case_count_flags(series).select(*S.SERIES_KEYS, "low_case_count_flag")
    rt = A.daily_quantiles(run.draws, "R", [0.5, 0.025, 0.975]).filter(F.col("position") < WINDOW_DAYS)
    days = (rt.join(of_task, on=key).withColumn("reference_date", F.date_add(window_start(F.col("report_date")), F.col("position")))
            .join(series.select(*S.SERIES_KEYS, "reference_date", "confirm"), on=[*S.SERIES_KEYS, "reference_date"], how="left")
            .join(flags, on=S.SERIES_KEYS, how="left"))
    _replace(days.select("*", *[F.col("q")[i].alias(c) for i, c in enumerate(("rt_median", "rt_lower", "rt_upper"))]),
             ESTIMATE_SCHEMA, f"{output}/estimates")
    _replace(run.issues.join(of_task, on=key), LEFT_OUT_SCHEMA, f"{output}/left_out")
    _replace(series.groupBy("report_date").agg(F.count_distinct("geo_value", "disease").alias("n_series")),
             FINISHED_SCHEMA, f"{output}/finished")


def _replace(rows: DataFrame, schema: str, path: str) -> None:
    columns = [c.split(" ")[0] for c in schema.split(", ")]
    (rows.select(*columns).repartition("report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))


def start_vintage_estimates(spark: SparkSession, landing: str, markers: str, exclusions: DataFrame, params: DataFrame,
                            output: str, checkpoint: str, files_per_batch: int | None = None, settings: dict | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream; estimates are in ``output``, read by ``read_estimates``."""
    spark.createDataFrame([], FINISHED_SCHEMA).write.mode("append").partitionBy("report_date").parquet(f"{output}/finished")

    def estimate_whole(batch: DataFrame, batch_id: int) -> None:
        done = {r.report_date for r in read_finished(batch.sparkSession, output).select("report_date").collect()}
        whole = sorted(r.report_date for r in batch.filter("n >= expected").collect() if r.report_date not in done)
        if whole:
            # The dates are literals, so the scan skips the files and row groups of other vintages.
            visits = batch.sparkSession.read.schema(VISITS_SCHEMA).parquet(landing).filter(F.col("report_date").isin(whole))
            estimate_vintages(visits, exclusions, params, output, settings)

    writer = (arrivals(spark, landing, markers, files_per_batch).writeStream.outputMode("update").foreachBatch(estimate_whole)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_finished(spark: SparkSession, output: str) -> DataFrame:
    """The vintages that are estimated, with the number of their series."""
    return spark.read.schema(FINISHED_SCHEMA).parquet(f"{output}/finished")


def read_estimates(spark: SparkSession, output: str) -> DataFrame:
    """Daily Rt of every estimated series."""
    return spark.read.schema(ESTIMATE_SCHEMA).parquet(f"{output}/estimates").select(
        *S.SERIES_KEYS, "reference_date", "confirm", "low_case_count_flag", "rt_median", "rt_lower", "rt_upper")


def land_piece(visits: DataFrame, landing: str, files: int | None = None) -> None:
    """Deliver some rows, of any vintages, as files sorted by vintage.

    Without a number of ``files``, there are as many as keep each below about ROWS_A_FILE rows, since
    a file's rows are sorted in one task.
    """
    files = files or max(4, visits.count() // ROWS_A_FILE)
    # Dealt by value: rows that are dealt in turn are sorted first, a whole input file at a time.
    visits.repartition(files, *visits.columns).sortWithinPartitions("report_date").write.mode("append").parquet(landing)


def land_markers(counts: DataFrame, markers: str) -> None:
    """Deliver end markers: ``report_date`` and ``n_rows``."""
    counts.select("report_date", F.col("n_rows").cast("long")).write.mode("append").parquet(markers)

