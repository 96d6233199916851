"""Point-exclusion lists: reviewed days to mask, bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.errors import RtError

EXCLUSION_COLUMNS = ["reference_date", "report_date", "geo_value", "disease"]


def read_exclusions_csv(spark: SparkSession, path: str, allow_empty: bool = False) -> DataFrame:
    """Read exclusion CSV files by header name.

    Columns are bound by their header names, never by position, because files
    come in more than one column order; other columns are ignored.
    """
    raw = spark.read.option("header", True).csv(path)
    return exclusion_intake(raw, allow_empty=allow_empty)


def exclusion_intake(raw: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Select the four exclusion columns by name and rename ``state`` to ``geo_value``.

    An input with no rows is the error ``empty_return`` unless ``allow_empty``.
    """
    lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in ("reference_date", "report_date", "state", "disease") if c not in lower]
    if missing:
        raise RtError("wrapped_invalid_query", f"exclusions lack columns {missing}")
    out = raw.select(
        F.col(lower["reference_date"]).cast("date").alias("reference_date"),
        F.col(lower["report_date"]).cast("date").alias("report_date"),
        F.col(lower["state"]).cast("string").alias("geo_value"),
        F.col(lower["disease"]).cast("string").alias("disease"))
    if not allow_empty and out.limit(1).count() == 0:
        raise RtError("empty_return", "the exclusions input has no rows")
    return out
