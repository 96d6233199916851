"""Validate and load task configs continuously as files are uploaded.

Each micro-batch validates its configs: valid ones join the typed task table and
invalid ones go to a quarantine table with their missing keys and bad fields.
Both are written into a partition named after the batch id with dynamic
partition overwrite, so a batch replayed after a stop replaces its own output
instead of adding a second copy; the checkpoint guarantees no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rtspark.sources import configs as C

CONFIG_ROW_SCHEMA = T.StructType([T.StructField("config_path", T.StringType()),
                                  T.StructField("body", T.StringType())])


def config_row_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Uploaded configs landed as Parquet rows (config_path, body)."""
    return spark.readStream.schema(CONFIG_ROW_SCHEMA).parquet(landing)


def config_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON config files, one document per file, with their paths."""
    return (spark.readStream.format("text").option("wholetext", True).load(folder)
            .select(F.col("_metadata.file_path").alias("config_path"), F.col("value").alias("body")))


def start_config_stream(stream: DataFrame, tasks_out: str, quarantine_out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = C.validation_issues(batch).persist()
        valid = C.typed_tasks(checked.filter(F.col("valid"))).select(*C.INTAKE_COLUMNS)
        invalid = checked.filter(~F.col("valid")).select("config_path", "parsed", "missing_keys", "bad_fields")
        for df, path in ((valid, tasks_out), (invalid, quarantine_out)):
            (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
        checked.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_config_tasks(spark: SparkSession, tasks_out: str) -> DataFrame:
    return spark.read.parquet(tasks_out).select(*C.INTAKE_COLUMNS)
