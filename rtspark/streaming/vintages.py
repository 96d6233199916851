"""Process each newly arriving report vintage once.

Facility counts land as files, each holding whole vintages. A file stream picks
up new files; every micro-batch builds the masked state and national series of
the vintages it holds, with their low-count flags, and writes them partitioned
by report_date with dynamic partition overwrite. The checkpoint records which
files were processed, so a restart resumes with no vintage lost; and because a
replayed batch rewrites the same report_date partitions, no vintage is ever
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rtspark.operators import series as S

VISITS_SCHEMA = T.StructType([
    T.StructField("facility", T.LongType()), T.StructField("report_date", T.DateType()),
    T.StructField("reference_date", T.DateType()), T.StructField("geo_value", T.StringType()),
    T.StructField("disease", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType())])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("reference_date", T.DateType()), T.StructField("geo_value", T.StringType()),
    T.StructField("disease", T.StringType()), T.StructField("confirm", T.DoubleType()),
    T.StructField("excluded", T.BooleanType()), T.StructField("low_case_count_flag", T.BooleanType()),
    T.StructField("report_date", T.DateType())])


def flagged_series(visits: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Masked state and national series with each series' low-count flag."""
    masked = S.apply_exclusions(S.daily_series(S.window_counts(visits)), exclusions)
    flags = S.low_case_count_flags(masked).select(*S.SERIES_KEYS, "low_case_count_flag")
    return masked.join(flags, on=S.SERIES_KEYS, how="left")


def start_vintage_stream(spark: SparkSession, landing: str, exclusions: DataFrame, output: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing``; results go to ``output``."""
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch may hold only some files of a vintage, so each vintage that it touches is
        # counted from all files landed so far; the last of its batches sees it whole.
        # Its few report dates are literals, so the scan skips the files of all other vintages.
        vintages = [r.report_date for r in batch.select("report_date").distinct().collect()]
        landed = batch.sparkSession.read.schema(VISITS_SCHEMA).parquet(landing)
        out = flagged_series(landed.filter(F.col("report_date").isin(vintages)), exclusions)
        (out.select(*[f.name for f in OUTPUT_SCHEMA.fields]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(output))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_vintage_output(spark: SparkSession, output: str) -> DataFrame:
    """The appended results, with report_date typed as a date."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output).select(
        "report_date", "reference_date", "geo_value", "disease", "confirm", "excluded", "low_case_count_flag")


def land_vintages(visits: DataFrame, landing: str, files: int = 8) -> None:
    """Write counts under ``landing`` with up to ``files`` files per vintage, split by facility."""
    (visits.repartition("report_date", F.pmod(F.xxhash64("facility"), F.lit(files))).write.mode("append").partitionBy("report_date").parquet(landing))

