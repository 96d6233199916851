"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.tables import written

# A rate is drawn as a sum of Poisson numbers of at most this mean, so that exp(-mean)
# never underflows and the table of its distribution stays short.
LARGEST_MEAN = 32.0
# P(X > 120) is below 1e-30 at mean 32.
TABLE_LENGTH = 120


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson number of that mean."""
    log_p = lambda k: k * F.log(mean) - mean - F.element_at(
        F.array(*[F.lit(math.lgamma(i + 1)) for i in range(TABLE_LENGTH)]), k.cast("int") + 1)
    start = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("table"))
    add = lambda acc, k: F.struct((acc["total"] + F.exp(log_p(k))).alias("total"),
                                  F.array_append(acc["table"], acc["total"] + F.exp(log_p(k))).alias("table"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(TABLE_LENGTH - 1)), start, add, lambda acc: acc["table"])


def _uniform(*seed: Column) -> Column:
    """A number in [0, 1) from the hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                source_col: str = "source", total: int | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source makes up its target share, in shuffled order.

    ``weights`` holds (source, weight); without it all sources weigh the same. A source of n
    rows and share w gets a repetition rate of ``total`` * w / n; each of its documents is
    copied a Poisson number of times with that mean, inverted from a hash of its id and the
    seed, so a rerun or a retried task draws the same copies. ``total`` is the expected size of the
    result and defaults to the number of rows. Returns the input columns with ``copy`` (from 1)
    and ``mix_order``, a random order over the whole result by which the rows are sorted;
    they replace input columns of those names. Sources without a positive weight are left out.
    A null source is a source of its own; repeated rows are drawn alike, and rows without an id
    by the hash of no id.
    """
    source = F.col(source_col)
    sizes = docs.groupBy(source.alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = weights.groupBy(F.col("source").alias("name")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").where("weight > 0")
    weighted = written(weighted, "source-weights")
    all_rows = F.lit(float(total)) if total is not None else written(
        sizes.agg(F.sum("rows").cast("double").alias("n")), "rows").select("n").scalar()
    rate = F.col("weight") / weighted.agg(F.sum("weight").alias("w")).scalar() * all_rows / F.col("rows")
    rates = written(weighted.withColumn("rate", rate).withColumn("parts", F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
                    .select("source", "parts", _distribution(F.col("rate") / F.col("parts")).alias("table")),
                    "repetition-rates")

    results = {"copy", "mix_order"}
    rows = docs.select(F.struct(F.lit(1), *[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                       source.alias("of"))
    draw = lambda part: F.size(F.filter("table", lambda p: p <= _uniform(F.lit(seed), part, F.col("id"))))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + draw(part))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "copy", "id")
    return (rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("copies", copies).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in results],
                    "copy", order.alias("mix_order"))
            .orderBy("mix_order"))


def evenly_mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents replicated so that every source has the same expected share."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
