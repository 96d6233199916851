"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the same
columns; the last one returns the mix. Null texts count as empty ones, and line dedup turns them into
empty texts. Rows without an id always go on. Rows that share an id go or stay together. Empty tables give
empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.decontamination import find_benchmark_items
from rtspark.llm.lines import SPACE, drop_repeated_lines
from rtspark.llm.mixing import mix_sources
from rtspark.llm.near_duplicates import near_duplicates
from rtspark.llm.tables import written
from rtspark.llm.toxicity import learning_labels, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for the rejected ids, which are written first so that Spark knows their size."""
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is more likely ordinary than toxic."""
    scored = score_toxicity(docs, learning_labels(spark, data_dir))
    return _without(docs, scored.where("score >= 0.5"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without lines that an earlier document holds, but for those that this leaves blank."""
    kept = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(SPACE)) == "")
    return (kept.where(~emptied).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def _texts_to_compare(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """The documents' texts as (item, text), and the raw texts of those that were changed since.

    An item is twice the document's id, plus one for a raw text. Raw texts are written, since they are
    read several times and each would shuffle the whole table anew.
    """
    digest = lambda df, name: df.select("doc_id", F.xxhash64("text").alias(name))
    changed = written(digest(docs, "now").join(digest(raw, "before"), "doc_id").where("now <> before").select("doc_id").distinct(), "changed")
    items = lambda df, k: df.select((F.shiftleft("doc_id", 1) + k).alias("item"), "text")
    return items(docs, 0).union(items(written(raw.join(changed, "doc_id", "left_semi"), "raw-texts"), 1))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a near copy among the earlier ones here.

    Texts are compared as they are now. Those that lost lines are also compared as they came, since
    what is left of a copy without its shared lines no longer looks like the original.
    """
    docs_now = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    raw = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = near_duplicates(_texts_to_compare(docs_now, raw), id_col="item")
    groups = written(found.select(F.col("item").bitwiseAND(F.lit(-2).cast("long")).alias("node"), "component_id").distinct(), "groups")
    ids = docs.select("doc_id").distinct().withColumn("node", F.shiftleft(F.col("doc_id").cast("long"), 1))
    here = written(ids.join(groups, "node").select("doc_id", "component_id").distinct(), "groups-here")
    first = written(here.groupBy("component_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("component_id", "first"), "first-of-groups")
    return _without(docs, here.join(first, "component_id").where("doc_id > first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated so that all sources have the same expected share, shuffled."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
