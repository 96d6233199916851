"""Toxicity scores from class-conditional Kneser-Ney word models."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.calibration import fit_logistic
from rtspark.llm.tables import fold, written
from rtspark.llm.words import PUNCTUATION, chunks, word_hashes
from rtspark.session import ship_package

# About this many labelled documents, drawn by hash, make up the class models at most. Together
# with the discount it bounds the words that tasks are sent.
LEARNED = 20_000
DISCOUNT = 2.0
# Most words differ a little between the classes by chance alone. Only what a word's
# log-likelihood difference has beyond this many nats, in either direction, counts for a text.
MARGIN = 2.0
LEAST_EVIDENCE = 1e-3


def _count(batches):
    """Documents that hold each word: all, toxic ones and other ones of the learning sample."""
    for rows, data, offsets in chunks(batches, "text"):
        words, at = word_hashes(data, offsets, PUNCTUATION)
        distinct, place = np.unique(words, return_inverse=True)
        text, held = np.divmod(np.unique(np.repeat(np.arange(len(rows)), np.diff(at)) * len(distinct) + place), max(len(distinct), 1))
        label = rows.column("toxic").fill_null(-1).to_numpy()[text]
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)),
             *[pa.array(np.bincount(held[of], minlength=len(distinct))) for of in (slice(None), label == 1, label == 0)]],
            ["word", "documents", "toxic", "other"])


def word_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  learned: int = LEARNED) -> DataFrame:
    """``(word, weight)``: how much likelier a word is in toxic texts (above 0) or in others (below).

    Words are 64-bit hashes. Both class models count the documents that hold a word, discount
    the counts, and give the freed mass to one shared model. There a word weighs by the number of
    documents it appears in, over all of ``docs``, so that a rare expression is smoothed by
    what the whole corpus knows of it. The weight is what the difference of log-likelihoods has
    beyond the margin; words without one are left out, as are those under the discount in
    both classes.

    ``labels`` holds (id, toxic) with 1 or 0. About ``learned`` of them are used at most, which
    bounds the result; the shared counts cover every text.
    """
    ship_package(docs.sparkSession)
    known = (labels.select(labels[id_col].alias("key"), labels["toxic"].cast("int").alias("toxic"))
             .where("key is not null and toxic is not null").dropDuplicates(["key"]))
    share = min(1.0, learned / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit("learned"), "key"), F.lit(1 << 20)) < int(share * (1 << 20))
    counts = written(
        docs.select(docs[id_col].alias("key"), docs[text_col].cast("string").alias("text"))
        # Bounded by ``learned``, so every task can hold it and no text is shuffled.
        .join(F.broadcast(known.where(drawn)), "key", "left").select("text", "toxic")
        .mapInArrow(_count, "word long, documents long, toxic long, other long")
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("documents", "toxic", "other")]), "word-counts")

    kept = lambda label: F.greatest(F.col(label) - DISCOUNT, F.lit(0.0))
    totals = counts.agg(*[F.sum(c).alias(c) for c in ("documents", "toxic", "other")],
                        *[F.sum(kept(label)).alias(f"kept_{label}") for label in ("toxic", "other")]).first()

    def log_likelihood(label: str) -> Column:
        total = max(totals[label] or 0, 1)
        freed = 1 - (totals[f"kept_{label}"] or 0) / total
        return F.log(kept(label) / total + freed * F.col("documents") / max(totals["documents"] or 0, 1))

    difference = log_likelihood("toxic") - log_likelihood("other")
    return (counts.where(F.greatest("toxic", "other") > DISCOUNT)
            .select("word", (F.signum(difference) * (F.abs(difference) - MARGIN)).alias("weight"), difference.alias("difference"))
            .where(F.abs("difference") > MARGIN).select("word", "weight"))


def _weigh(batches, words: np.ndarray, weights: np.ndarray):
    """``(key, x)``: the logarithm of each text's toxic evidence per word, after that for ordinary text is taken off."""
    for rows, data, offsets in chunks(batches, "text"):
        found, at = word_hashes(data, offsets, PUNCTUATION)
        place = np.searchsorted(words, found)
        sums = np.concatenate(([0.0], np.cumsum(np.where(words[place] == found, weights[place], 0.0))))
        per_word = np.diff(sums[at]) / np.maximum(np.diff(at), 1)
        yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(np.log(np.maximum(per_word, 0) + LEAST_EVIDENCE))], ["key", "x"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   learned: int = LEARNED) -> DataFrame:
    """``(id, score)`` for every row: the probability that the whole text is toxic.

    A text's log-likelihoods under a toxic and an ordinary word model are compared per word
    (see ``word_evidence``). ``labels`` holds (id, toxic) with 1 or 0 for the documents to learn
    from: three quarters of them, drawn by hash, are for the models, of which about ``learned``
    are used at most; the last quarter sets how evidence turns into a probability. Without
    labels of both classes, the score is the share of toxic labels. Null and empty texts have
    no evidence and the lowest score. Repeated labels count once. Other columns are not read.
    """
    known = labels.select(labels[id_col].alias("key"), labels["toxic"].cast("int").alias("toxic")).where("toxic is not null")
    calibrates = F.crc32(F.concat(F.lit("calibration "), F.col("key").cast("string")).cast("binary")) % 4 == 0
    evidence = word_evidence(docs.select(docs[id_col].alias("key"), docs[text_col].alias("text")), known.where(~calibrates),
                             "key", "text", learned).toPandas().sort_values("word", key=lambda c: c.to_numpy().view(np.uint64))
    # The last entry has no weight; words beyond all others fall on it.
    words = np.append(evidence["word"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    weigh = partial(_weigh, words=words, weights=np.append(evidence["weight"].to_numpy(float), 0.0))
    key_type = docs.schema[id_col].dataType.simpleString()
    weighed = written(docs.select(docs[id_col].alias("key"), docs[text_col].cast("string").alias("text"))
                      .mapInArrow(weigh, f"key {key_type}, x double"), "evidence")
    seen = (weighed.join(known.where(calibrates).dropDuplicates(["key"]), "key").groupBy(F.round("x", 2).alias("x"))
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())
    intercept, slope = fit_logistic(seen["x"].to_numpy(float)[:, None], seen["toxic"].to_numpy(float),
                                    seen["n"].to_numpy(float))
    return weighed.select(F.col("key").alias(id_col), (1 / (1 + F.exp(-(intercept + slope * F.col("x"))))).alias("score"))


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels outside the held-out fifth."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    scored = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), learning_labels(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
