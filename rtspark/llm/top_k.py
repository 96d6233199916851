"""Exact nearest vectors by distributed histogram selection."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rtspark.llm.tables import written
from rtspark.session import scratch_path, ship_package

BINS = 1024
# Queries scored in one pass over the vectors; their vectors and histogram ranges are
# what the driver and each task hold, so this bounds both.
QUERIES_PER_PASS = 2048
SCORES_AT_ONCE = 1 << 21


def _scored(batches, queries: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Blocks of (queries' places, vector ids, scores, whether the vector is not the query).

    ``queries`` has the places, ids and vectors of the queries of each vector length.
    """
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        begin = np.cumsum(sizes) - sizes
        for places, query_ids, matrix in queries:
            size = matrix.shape[1]
            rows = np.flatnonzero(sizes == size)
            step = max(1, SCORES_AT_ONCE // len(places))
            for some in (rows[k:k + step] for k in range(0, len(rows), step)):
                block = flat[begin[some][:, None] + np.arange(size)]
                # Doubles add integers exactly up to 2^53 and have the faster matrix product.
                exact = size * float(np.abs(block).max()) * float(np.abs(matrix).max()) < 2.0**53
                kind = np.float64 if exact else np.int64
                scores = (matrix.astype(kind) @ block.astype(kind).T).astype(np.int64)
                yield places, ids[some], scores, query_ids[:, None] != ids[some]


def _histograms(batches, queries, low: np.ndarray, width: int, k: int):
    """Each query's counts by score bin, from the top down to the bin that holds this
    task's own kth score: the kth score overall can't lie lower."""
    counts = np.zeros((len(low), BINS + 1), np.int64)
    for places, _, scores, other in _scored(batches, queries):
        bins = np.minimum((scores - low[places, None]) // width, BINS)
        cells = (places[:, None] * (BINS + 1) + bins)[other & (bins >= 0)]
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (above < k))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])],
                                     ["query", "bin", "n"])


def _winners(batches, queries, least: np.ndarray, k: int):
    """Vectors at or above each query's kth score; of ties no more than k, smallest ids first."""
    best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    asked = np.zeros(len(least), np.int64)
    for places, query_ids, _ in queries:
        asked[places] = query_ids
    for places, ids, scores, other in _scored(batches, queries):
        query, column = np.nonzero(other & (scores >= least[places, None]))
        found = pd.DataFrame({"query_id": asked[places[query]], "vec_id": ids[column], "score": scores[query, column]})
        best = (pd.concat([best, found]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                .groupby("query_id").head(k))
    yield pa.RecordBatch.from_pandas(best, preserve_index=False)


def _kth_scores(vectors: DataFrame, queries: list, bound: int, k: int) -> np.ndarray:
    """Each query's kth best score, or a lower one if it has fewer candidates."""
    low = np.full(sum(len(places) for places, _, _ in queries), -bound, np.int64)
    width = 2 * bound // BINS + 1
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        # Bin number BINS holds all scores beyond the range, so that they stay counted.
        holding = (vectors.mapInArrow(partial(_histograms, queries=queries, low=low, width=width, k=k),
                                      "query long, bin long, n long")
                   .groupBy("query", "bin").agg(F.sum("n").alias("n"))
                   .withColumn("reached", F.sum("n").over(from_top)).where(F.col("reached") >= k)
                   .groupBy("query").agg(F.max("bin").alias("bin")).toPandas())
        low[holding["query"].to_numpy()] += holding["bin"].to_numpy() * width
        if width == 1:
            return low
        width = width // BINS + 1 if width > BINS else 1


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query vector.

    Components x become floor(scale * x), so scores are exact integers. ``is_query`` marks the
    rows that are queries; every row of the same length with another id is a candidate. Returns
    ``(query_id, rank, vec_id, score)``, ranks from 1, ties to the smaller id, and all
    candidates where there are fewer than k. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without an id. A repeated query row is one
    query; repeated candidate rows are separate candidates. Other columns are not read.

    Queries are taken in passes of bounded size. Each pass scores all vectors several times:
    first into histograms that narrow every query's kth score down to one value, then to pick
    the vectors that reach it. Only counts and the winners leave a task, however large the
    table and however many vectors tie.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), is_query.alias("asks"),
                           vectors[vector_col].cast("array<double>").alias("values"))
            .where("id is not null and size(values) > 0").where(F.forall("values", finite))
            .select("id", "asks", F.transform("values", lambda x: F.floor(x * scale)).alias("vector")))
    asked = written(rows.where("asks").select("id", "vector").dropDuplicates(["id"]), "queries")
    candidates = rows.select("id", "vector")
    largest = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x)))
    value, size = candidates.agg(F.max(largest), F.max(F.size("vector"))).first()
    bound = (value or 0) ** 2 * (size or 0)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, rank int, vec_id long, score long"
    path, last = scratch_path(spark, "nearest"), None
    spark.createDataFrame([], schema).write.parquet(path)
    while True:
        batch = (asked if last is None else asked.where(F.col("id") > last)).orderBy("id").limit(QUERIES_PER_PASS).toPandas()
        if batch.empty:
            return spark.read.schema(schema).parquet(path)
        last = int(batch["id"].iloc[-1])
        queries = [(group.index.to_numpy(), group["id"].to_numpy(), np.stack(group["vector"]))
                   for _, group in batch.groupby(batch["vector"].str.len())]
        least = _kth_scores(candidates, queries, bound, k)
        (candidates.mapInArrow(partial(_winners, queries=queries, least=least, k=k),
                               "query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
