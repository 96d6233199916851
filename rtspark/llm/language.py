"""Language identification by prediction by partial matching."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.tables import fold
from rtspark.llm.words import chunks
from rtspark.session import ship_package

# Bytes fall into 64 classes: white space, the 26 letters in either case, digits, other
# ASCII, and 35 for bytes of other alphabets. Contexts are up to two classes long, so a
# language takes 64^3 counts and 1 MB of code lengths.
CLASSES = 64
GRAMS = CLASSES**3


class LanguageModel(NamedTuple):
    """Languages in order, and the code length in bits of every class after every context."""

    languages: list[str]
    bits: np.ndarray


def _byte_classes() -> np.ndarray:
    codes = np.arange(256)
    classes = np.where(codes < 128, 28, 29 + codes % 35)
    classes[list(b" \t\n\x0b\x0c\r")] = 0
    for letter in range(26):
        classes[[65 + letter, 97 + letter]] = 1 + letter
    classes[48:58] = 27
    return classes


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte the number of (second last, last, this) class; texts start after white space."""
    now = _byte_classes()[data]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    last = np.concatenate(([0], now[:-1]))
    last[starts] = 0
    second = np.concatenate(([0], last[:-1]))
    second[starts] = 0
    return (second * CLASSES + last) * CLASSES + now


def _count(batches):
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in chunks(batches, "text"):
        grams, languages = _grams(data, offsets), np.array(rows.column("lang").to_pylist())
        for language in np.unique(languages):
            own = np.repeat(languages == language, np.diff(offsets))
            counts[language] = counts.get(language, 0) + np.bincount(grams[own], minlength=GRAMS)
    for language, n in counts.items():
        gram = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(gram)), pa.array(gram), pa.array(n[gram])],
                                         ["lang", "gram", "n"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits that each class costs after each context of two, by PPM with frozen counts.

    A context codes a class it has seen by its count, and any other by an escape, which weighs
    as much as the number of different classes seen, and the shorter context's code among
    the classes that the escape leaves.
    """
    chance = np.full(CLASSES, 1 / CLASSES)
    for shape in ((CLASSES,), (CLASSES, CLASSES), (CLASSES, CLASSES, CLASSES)):
        n = counts.reshape((-1, *shape)).sum(0).astype(float)
        seen = n > 0
        kinds = seen.sum(-1, keepdims=True)
        total = n.sum(-1, keepdims=True) + np.where(kinds < CLASSES, kinds, 0)
        left = np.where(seen, 0, chance)
        escape = np.where(total > 0, kinds / np.maximum(total, 1), 1)
        chance = np.where(seen, n / np.maximum(total, 1), escape * left / np.maximum(left.sum(-1, keepdims=True), 1e-300))
    return -np.log2(chance).reshape(-1).astype(np.float32)


def _score(batches, model: LanguageModel):
    names = np.array([*model.languages, "und"])
    for rows, data, offsets in chunks(batches, "text"):
        grams = _grams(data, offsets)
        bits = np.zeros((len(rows), len(model.languages)))
        for k, table in enumerate(model.bits):
            total = np.concatenate(([0.0], np.cumsum(table[grams], dtype=np.float64)))
            bits[:, k] = total[offsets[1:]] - total[offsets[:-1]]
        lettered = rows.column("lettered").to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
        best, score = np.full(len(rows), len(names) - 1), np.zeros(len(rows))
        if lettered.any():
            best[lettered] = bits[lettered].argmin(1)
            ahead = np.minimum(bits[lettered] - bits[lettered].min(1, keepdims=True), 1000)
            score[lettered] = 1 / (2.0**-ahead).sum(1)
        yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                         ["id", "lang_pred", "score"])


def learn_languages(examples: DataFrame) -> LanguageModel:
    """Count the context trees of every language in ``(text, lang)``, over all rows."""
    ship_package(examples.sparkSession)
    rows = examples.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    tables = {}
    for language, own in counts.groupby("lang"):
        n = np.zeros(GRAMS, np.int64)
        n[own["gram"]] = own["n"]
        tables[language] = code_lengths(n)
    return LanguageModel(list(tables), np.array(list(tables.values())))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row: the language that codes the whole text in the
    fewest bits, and its posterior probability if all languages were equally likely.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if no
    language was learned. Ties go to the first language by name. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_score, model=model), f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
