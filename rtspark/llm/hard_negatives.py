"""Hard negatives by threshold joins over an inverted index of vectors, after L2AP.

Anchors look for the vectors that score best within a window. A search at a threshold only
indexes the first components of each vector: those after which the norm of the rest, times the
largest anchor norm, can't reach the threshold by itself. Partial scores add up along the index,
pairs whose remaining norms can't lift them to the threshold are dropped, and the others are
scored in full. Windows that a threshold doesn't fill are searched again at a lower one.

Anchors are taken in passes of bounded size, each over all vectors. A task keeps the best of each
window only, and its own last one raises its threshold, so that a dense window costs no more.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rtspark.llm.tables import written
from rtspark.llm.vectors import finite, matrix, of_one_length
from rtspark.session import scratch_path, ship_package

# Anchors of a pass; their vectors and windows are what the driver and each task hold.
ANCHORS_PER_PASS = 2048
ROWS_AT_ONCE = 2048
# Thresholds as shares of a window's upper end; the last search goes down to its lower end.
THRESHOLDS = (0.8, 0.5, 0.25)
# Components that are added to the partial scores at a time.
STEP = 8


def _remaining(x: np.ndarray) -> np.ndarray:
    """Norm of each vector from component k on, for k = 0 to its length."""
    squares = np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def _reaching(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, row) and scores of all that reach the anchor's ``least`` score."""
    size = rows.shape[1]
    anchor_rest, row_rest = _remaining(anchors), _remaining(rows)
    # A row's components after its index can't reach any threshold by themselves.
    indexed = (row_rest * anchor_rest.max(0) >= least.min()).sum(1)
    order = np.argsort(-indexed, kind="stable")
    indexed = indexed[order]
    scores = np.zeros((len(anchors), len(rows)))
    for k in range(0, size, STEP):
        listed = int(np.searchsorted(-indexed, -k, "left"))  # rows whose index goes beyond component k
        if not listed:
            break
        scores[:, :listed] += anchors[:, k:k + STEP] @ rows[order[:listed], k:k + STEP].T
    added = np.minimum(-(-np.minimum(indexed, size) // STEP) * STEP, size)
    anchor, row = np.nonzero(scores + anchor_rest[:, added] * row_rest[order, added] * (1 + 1e-12) + 1e-6 >= least[:, None])
    score, row_added = scores[anchor, row], added[row]
    row = order[row]
    for k in np.unique(row_added[row_added < size]):
        some = np.flatnonzero(row_added == k)
        for part in np.array_split(some, len(some) // (1 << 18) + 1):
            score[part] += np.einsum("ij,ij->i", anchors[anchor[part], k:], rows[row[part], k:])
    enough = score >= least[anchor]
    return anchor[enough], row[enough], score[enough]


def _best(batches, anchors: dict[str, np.ndarray], windows: dict[str, np.ndarray], k: int, same_label: bool):
    """The best ``k`` rows of this task in each window; ``least`` is the threshold it is searched at."""
    best = pd.DataFrame({"window": [], "vec_id": [], "score": []}, dtype=np.int64)
    floor = windows["least"].astype(float)
    asked, place = np.unique(windows["anchor"], return_inverse=True)
    by_anchor = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1]) if len(asked) else []
    most = max(map(len, by_anchor), default=0)
    table = np.array([np.pad(w, (0, most - len(w)), constant_values=-1) for w in by_anchor])
    vectors, ids, labels = (anchors[c][asked] for c in ("vector", "id", "label"))
    for batch in batches:
        for part in (batch.slice(b, ROWS_AT_ONCE) for b in range(0, batch.num_rows, ROWS_AT_ONCE)):
            row_ids, row_labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            least = np.where(table >= 0, floor[table], np.inf).min(1)
            anchor, row, score = _reaching(vectors, matrix(part.column("vector")), least)
            wanted = ((labels[anchor] == row_labels[row]) == same_label) & (ids[anchor] != row_ids[row])
            anchor, row, score = anchor[wanted], row[wanted], score[wanted]
            found = []
            for window in table[anchor].T if len(anchor) else ():
                inside = (window >= 0) & (score >= floor[window]) & (score <= windows["high"][window])
                found.append(pd.DataFrame({"window": window[inside], "vec_id": row_ids[row[inside]],
                                           "score": score[inside].astype(np.int64)}))
            if not any(map(len, found)):
                continue
            best = (pd.concat([best, *found]).sort_values(["window", "score", "vec_id"], ascending=[True, False, True])
                    .groupby("window").head(k))
            last = best.groupby("window")["score"].agg(["size", "min"])
            full = last[last["size"] == k]
            floor[full.index] = np.maximum(floor[full.index], full["min"])
    yield pa.RecordBatch.from_pandas(best, preserve_index=False)


def _fill(rows: DataFrame, anchors: dict[str, np.ndarray], windows: pd.DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(window, rank, vec_id, score)``: the first ``k`` rows of each window.

    ``windows`` has the place of its anchor and the lowest and highest score for each window.
    """
    spark, schema = rows.sparkSession, "window long, rank int, vec_id long, score long"
    path = scratch_path(spark, "windows")
    spark.createDataFrame([], schema).write.parquet(path)
    first = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    open_windows = windows[windows["low"] <= windows["high"]]
    for share in (*THRESHOLDS, None):
        if open_windows.empty:
            break
        least = open_windows["low"] if share is None else np.maximum(open_windows["low"], np.ceil(share * open_windows["high"]))
        asked = {"anchor": open_windows["anchor"].to_numpy(), "high": open_windows["high"].to_numpy(), "least": least.to_numpy()}
        number = spark.createDataFrame(pd.DataFrame({"place": range(len(open_windows)), "window": open_windows.index}),
                                       "place long, window long")
        found = written(rows.mapInArrow(partial(_best, anchors=anchors, windows=asked, k=k, same_label=same_label),
                                        "window long, vec_id long, score long")
                        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
                        .withColumnRenamed("window", "place").join(number, "place").select("window", "rank", "vec_id", "score"),
                        "threshold")
        n = found.groupBy("window").agg(F.count("*").alias("n")).toPandas().set_index("window")["n"]
        done = (open_windows.index.map(n).fillna(0).to_numpy() >= k) | (least == open_windows["low"]).to_numpy()
        filled = spark.createDataFrame(pd.DataFrame({"window": open_windows.index[done]}), "window long")
        found.join(filled, "window").select("window", "rank", "vec_id", "score").write.mode("append").parquet(path)
        open_windows = open_windows[~done]
    return spark.read.schema(schema).parquet(path)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of another label that score nearly as well with an anchor as its positives do.

    Components x become floor(scale * x), and a score is the integer inner product with the anchor.
    An anchor's positives are the ``positives`` best other vectors of its label. For each of them,
    the best ``negatives`` vectors of other labels are returned whose score is from ``low_percent``
    to ``high_percent`` of the positive's: ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``, ranks from 1, ties to the smaller id, and all where there are
    fewer. A positive with a negative score has none.

    Rows without an id or label take no part, nor do vectors that are null, empty, hold a null or
    non-finite component or differ in length from the smallest id's. Of rows that repeat an id, the
    smallest by label and vector counts. Scores are exact below 2^53. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("string").alias("name"),
                           vectors[vector_col].cast("array<double>").alias("vector"), is_anchor.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("name").isNotNull() & finite("vector")))
    rows = (of_one_length(rows).groupBy("id").agg(F.min(F.struct("name", "vector", "asks")).alias("row"))
            .select("id", F.xxhash64("row.name").alias("label"), F.coalesce("row.asks", F.lit(False)).alias("asks"),
                    F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector")))
    rows = written(rows, "scaled-vectors")
    largest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path, last = scratch_path(spark, "hard-negatives"), None
    spark.createDataFrame([], schema).write.parquet(path)
    while True:
        after = rows.where("asks") if last is None else rows.where(F.col("asks") & (F.col("id") > last))
        batch = after.select("id", "label", "vector").orderBy("id").limit(ANCHORS_PER_PASS).toArrow()
        if not batch.num_rows:
            return spark.read.schema(schema).parquet(path)
        anchors = {"id": batch["id"].to_numpy(), "label": batch["label"].to_numpy(), "vector": matrix(batch["vector"])}
        last = int(anchors["id"][-1])
        bound = np.ceil(np.linalg.norm(anchors["vector"], axis=1) * np.sqrt(largest or 0)).astype(np.int64) + 1
        windows = pd.DataFrame({"anchor": np.arange(len(bound)), "low": -bound, "high": bound})
        best = _fill(rows, anchors, windows, positives, True).toPandas().sort_values(["window", "rank"], ignore_index=True)
        score = best["score"].to_numpy()
        windows = pd.DataFrame({"anchor": best["window"], "low": -(-low_percent * score // 100), "high": high_percent * score // 100})
        of_window = spark.createDataFrame(
            pd.DataFrame({"window": best.index, "anchor_id": anchors["id"][best["window"]], "positive_id": best["vec_id"],
                          "positive_score": score}), "window long, anchor_id long, positive_id long, positive_score long")
        (_fill(rows, anchors, windows, negatives, False).join(of_window, "window")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
