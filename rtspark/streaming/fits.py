"""Summarise saved fits as they land.

Draws land partitioned by task, each task's draws arriving together. Each
micro-batch computes the exact quantile summaries of the tasks it holds, against
the static date map, observations and configs, and writes them partitioned by
(job_id, task_id) with dynamic partition overwrite: a replayed batch replaces
the same task partitions, so no task is summarised twice, and the checkpoint
makes sure none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rtspark.operators import posterior as O
from rtspark.sources.fit_tables import read_task_partitioned

DRAWS_SCHEMA = T.StructType([
    T.StructField("_chain", T.IntegerType()), T.StructField("_iteration", T.IntegerType()),
    T.StructField("_variable", T.StringType()), T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("job_id", T.StringType()), T.StructField("task_id", T.StringType())])


def start_summary_stream(spark: SparkSession, landing: str, fit_dates: DataFrame, observations: DataFrame,
                         labels: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(DRAWS_SCHEMA).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        draws = batch.select("job_id", "task_id", "_chain", "_iteration", "_variable", "value")
        tasks = draws.select("job_id", "task_id").distinct()
        obs = observations.join(tasks, on=["job_id", "task_id"], how="left_semi")
        summaries = O.quantile_summaries(draws, fit_dates, obs, labels)
        (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("job_id", "task_id").parquet(output))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_draws(draws: DataFrame, landing: str) -> None:
    """Write draws partitioned by task, one file per task."""
    (draws.repartition("job_id", "task_id").write.mode("append").partitionBy("job_id", "task_id").parquet(landing))


def read_summaries(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    return read_task_partitioned(spark, output, schema).select(*O.SUMMARY_COLUMNS)
