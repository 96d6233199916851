"""Intermediate tables and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rtspark.session import scratch_path, with_conf


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Cuts the lineage (a lost executor costs a re-read, not a recomputation) and
    gives the planner the table's true size, so that it broadcasts small ones by
    itself and shuffles the others. What was shuffled for the table is removed as soon as it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with with_conf(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, buckets: int) -> Column:
    """Fold number 0..buckets-1 of a row, from the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % buckets, F.lit(0))


def replace_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with result columns appended; they replace input columns of the same name."""
    lower = {name.lower() for name in columns}
    return df.select(*[df[c] for c in df.columns if c.lower() not in lower],
                     *[value.alias(name) for name, value in columns.items()])
