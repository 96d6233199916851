"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.calibration import fit_logistic
from rtspark.llm.tables import fold, written
from rtspark.llm.words import PUNCTUATION, chunks, word_hashes
from rtspark.session import ship_package

# The field is fitted on the driver, on at most this many labelled texts of each class, none
# longer than this many characters. Calibration and scoring cover all rows.
TEXTS_PER_CLASS = 2000
LONGEST_EXAMPLE = 50_000
STEPS = 150

# Shares of a line's bytes: capitals, digits, bars, other symbols, white space.
_SYMBOLS = bytes(set(PUNCTUATION) - set(b" \t\n\x0b\x0c\r,.;:'\"-()?|"))
_SHARES = (bytes(range(65, 91)), bytes(range(48, 58)), b"|", _SYMBOLS, b" \t\x0b\x0c\r")
FEATURES = len(_SHARES) + 4


class LineField(NamedTuple):
    """Line weights over standardised features, and transition weights."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every line with the end of the data behind, and each text's offsets into the lines."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((offsets[:-1], breaks)), kind="stable")
    in_texts = np.arange(len(offsets)) + np.searchsorted(breaks, offsets, "left")
    # A break that ends a text opens an empty last line of that text.
    in_texts[1:] += np.searchsorted(breaks, offsets[1:], "right") - np.searchsorted(breaks, offsets[1:], "left")
    return np.append(starts, len(data)), in_texts


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line and its neighbours, line lengths, and each text's line offsets."""
    bounds, texts = _lines(data, offsets)
    lengths = np.diff(bounds)
    own = np.zeros((len(lengths), FEATURES))
    for k, members in enumerate(_SHARES):
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        total = np.concatenate(([0], np.cumsum(table[data])))
        own[:, k] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(lengths, 1)
    words, at = word_hashes(data, bounds, PUNCTUATION)
    n_words = np.diff(at)
    for k in (1, 2):  # words that repeat the last one or the one before
        same = np.zeros(len(words) + 1, np.int64)
        same[k + 1:] = np.cumsum(words[k:] == words[:-k])
        own[:, len(_SHARES) + k - 1] = (same[at[1:]] - same[np.minimum(at[:-1] + k, at[1:])]) / np.maximum(n_words, 1)
    own[:, -2] = np.log1p(lengths)
    own[:, -1] = np.log1p(lengths / np.maximum(n_words, 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[texts[:-1]] = 0
    after[texts[1:] - 1] = 0
    return np.hstack([own, before, after]), lengths, texts


def marginals(scores: np.ndarray, transitions: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``scores`` are each line's log odds of being good. Returns each line's probability of being
    good, and the expected number of transitions between the states, [from, to].
    """
    potentials = np.column_stack([np.zeros(len(scores)), scores])
    counts = np.diff(texts)
    order = np.argsort(-counts, kind="stable")
    starts, left = texts[:-1][order], np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
    forward, backward = np.zeros_like(potentials), np.zeros_like(potentials)
    for k, n in enumerate(left):
        at = starts[:n] + k
        forward[at] = potentials[at]
        if k:
            last = forward[at - 1]
            forward[at] += np.logaddexp(last[:, :1] + transitions[0], last[:, 1:] + transitions[1])
    for k in range(len(left) - 2, -1, -1):
        at = starts[:left[k + 1]] + k
        ahead = backward[at + 1] + potentials[at + 1]
        backward[at] = np.logaddexp(ahead[:, :1] + transitions[:, 0], ahead[:, 1:] + transitions[:, 1])
    both = forward + backward
    log_z = np.logaddexp(both[:, 0], both[:, 1])
    good = np.exp(both[:, 1] - log_z)
    linked = np.ones(len(scores), bool)
    linked[texts[:-1]] = False
    to = np.flatnonzero(linked)
    pairs = np.exp(forward[to - 1][:, :, None] + transitions + (potentials + backward)[to][:, None, :] - log_z[to][:, None, None])
    return good, pairs.sum(0)


def fit_field(features: np.ndarray, texts: np.ndarray, good: np.ndarray) -> LineField:
    """Maximise the conditional likelihood of line labels, where a line has its text's label."""
    mean, spread = features.mean(0), features.std(0)
    spread[spread == 0] = 1.0
    rows = np.hstack([np.ones((len(features), 1)), (features - mean) / spread])
    labels = np.repeat(good, np.diff(texts)).astype(float)
    # Neighbours always agree in these labels; without a prior the transitions would grow forever.
    observed = np.diag([((1 - labels).sum() - (~good).sum()), labels.sum() - good.sum()]).astype(float)
    weights = np.zeros(rows.shape[1] + 4)
    slow, fast = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, pairs = marginals(rows @ weights[:-4], weights[-4:].reshape(2, 2), texts)
        gradient = np.concatenate((rows.T @ (labels - p), (observed - pairs).reshape(-1))) / len(rows) - 1e-2 * weights
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        weights += 0.1 * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
    return LineField(mean, spread, weights[:-4], weights[-4:].reshape(2, 2))


def _example_lines(batches):
    for rows, data, offsets in chunks(batches, "text"):
        features, _, texts = line_features(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column("good"), pa.array([features[a:b].reshape(-1) for a, b in zip(texts[:-1], texts[1:], strict=True)],
                                           pa.list_(pa.float64()))], ["good", "features"])


def _weigh(batches, field: LineField):
    """Length-weighted share of good lines of each text."""
    for rows, data, offsets in chunks(batches, "text"):
        features, lengths, texts = line_features(data, offsets)
        scores = field.weights[0] + ((features - field.mean) / field.spread) @ field.weights[1:]
        good, _ = marginals(scores, field.transitions, texts)
        share = np.add.reduceat(good * (lengths + 1), texts[:-1]) / np.add.reduceat(lengths + 1, texts[:-1])
        yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(share)], ["key", "share"])


def _learn_field(rows: DataFrame, known: DataFrame) -> LineField:
    """Fit the field on a bounded sample of labelled texts, drawn by hash."""
    some = [known.where(F.col("good") == label).orderBy(F.xxhash64("key")).limit(TEXTS_PER_CLASS) for label in (0, 1)]
    sample = rows.join(written(some[0].union(some[1]), "quality-sample"), "key").select("text", "good")
    lines = (sample.where(F.char_length("text") <= LONGEST_EXAMPLE)
             .mapInArrow(_example_lines, "good int, features array<double>").toPandas())
    width = 3 * FEATURES
    if lines["good"].nunique() < 2:
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    counts = lines["features"].str.len().to_numpy() // width
    return fit_field(np.concatenate(lines["features"].to_list()).reshape(-1, width),
                     np.concatenate(([0], np.cumsum(counts))), lines["good"].to_numpy() == 1)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: the probability that the whole text is of good quality.

    ``labels`` holds (id, quality) with 1 or 0 for the documents to learn from. The field sees a
    bounded sample of them; how a share of good lines turns into a probability is set from
    all. Without labels of both classes, the score is the share of good labels. A null or
    empty text is one empty line. Repeated labels count once. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("key"), docs[text_col].cast("string").alias("text"))
    known = (labels.select(labels[id_col].alias("key"), labels["quality"].cast("int").alias("good"))
             .where("good is not null").dropDuplicates(["key"]))
    shares = written(rows.mapInArrow(partial(_weigh, field=_learn_field(rows, known)),
                                     f"key {rows.schema['key'].dataType.simpleString()}, share double"), "good-lines")
    seen = (shares.join(known, "key").groupBy(F.round("share", 3).alias("share"))
            .agg(F.sum("good").alias("good"), F.count("*").alias("n")).toPandas())
    intercept, slope = fit_logistic(seen["share"].to_numpy(float)[:, None], seen["good"].to_numpy(float),
                                    seen["n"].to_numpy(float))
    return shares.select(F.col("key").alias(id_col), (1 / (1 + F.exp(-(intercept + slope * F.col("share"))))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
