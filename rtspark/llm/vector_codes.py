"""Short codes for vectors: product quantisation by Lloyd's method with active entries.

Each part of a vector is replaced by the number of the nearest codebook entry. Codebooks are
learnt in rounds over all vectors, on integers, so that results don't depend on how the rows are
split. Between rounds most entries stop moving. A part whose entry stayed where it was keeps its
exact distance, and only entries that moved can have come closer; other parts look through the
whole codebook. Each round writes the codes and distances that the next one starts from.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.tables import written
from rtspark.llm.vectors import finite, matrix, of_one_length
from rtspark.session import ship_package

ROWS_AT_ONCE = 4096


def _nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest entry; of equal ones the first."""
    distance = (x**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * x @ entries.T
    code = distance.argmin(1)
    return code, distance[np.arange(len(x)), code]


def reassign(x: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries of the parts ``x`` after the entries marked ``moved`` have changed."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        code[lost], distance[lost] = _nearest(x[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        stayed = np.flatnonzero(~lost)
        near, near_distance = _nearest(x[stayed], entries[active])
        near = active[near]
        closer = (near_distance < distance[stayed]) | ((near_distance == distance[stayed]) & (near < code[stayed]))
        code[stayed[closer]], distance[stayed[closer]] = near[closer], near_distance[closer]
    return code, distance


def _assigned(batches, books: np.ndarray, moved: np.ndarray):
    """Rows with their codes and distances brought up to date."""
    for batch in batches:
        for rows in (batch.slice(b, ROWS_AT_ONCE) for b in range(0, batch.num_rows, ROWS_AT_ONCE)):
            x, codes, distances = (matrix(rows.column(c)) for c in ("vector", "codes", "distances"))
            codes, parts = codes.astype(np.int64), np.split(x, len(books), axis=1)
            for k, part in enumerate(parts):
                codes[:, k], distances[:, k] = reassign(part, codes[:, k], distances[:, k], books[k], moved[k])
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(books))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(t).reshape(-1)))
                     for v, t in ((codes, np.int32), (distances, np.int64))]
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in ("id", "label", "vector")], *lists],
                                             ["id", "label", "vector", "codes", "distances"])


def _sums(batches, parts: int, entries: int, width: int):
    """This task's number and sum of the vectors' parts for each entry, one row for each used entry."""
    total = np.zeros((parts * entries, width + 1), np.int64)
    for batch in batches:
        x = matrix(batch.column("vector")).astype(np.int64).reshape(batch.num_rows * parts, width)
        place = (matrix(batch.column("codes")).astype(np.int64) + np.arange(parts) * entries).reshape(-1)
        order = np.argsort(place, kind="stable")
        used, begin = np.unique(place[order], return_index=True)
        if len(used):
            total[used, 1:] += np.add.reduceat(x[order], begin, axis=0)
            total[used, 0] += np.diff(np.append(begin, len(order)))
    used = np.flatnonzero(total[:, 0])
    place = np.repeat(used, width + 1)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.tile(np.arange(width + 1), len(used))),
                                      pa.array(total[used].reshape(-1))], ["place", "component", "total"])


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an integer array (part, entry, component).

    Components x become floor(scale * x), and a vector is cut into ``parts`` equal parts. Each
    codebook starts as that part of the ``entries`` smallest ids' vectors. Every round assigns each
    part to its nearest entry, ties to the lower one, and moves entries to the floor of the mean of
    their parts; entries without parts stay. Returns rows ``(id, label, codes, distances)`` with a
    last assignment to the final codebooks; ``distances`` are squared.

    Vectors that are null, empty, hold a null or non-finite component, or differ in length from the
    smallest id's are left out, as are rows without an id; a length that ``parts`` doesn't divide is
    an error. Repeated rows count each time. With fewer vectors than ``entries``, codebooks are
    shorter. Distances are exact for scaled components below 2^22. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[label_col].dataType.simpleString()
    zeros = lambda t: F.array_repeat(F.lit(0).cast(t), parts)
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"),
                           vectors[vector_col].cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & finite("vector")))
    scaled = F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    rows = written(of_one_length(rows).select("id", "label", scaled, zeros("int").alias("codes"), zeros("long").alias("distances")),
                   "scaled-vectors")
    first = matrix(rows.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()["vector"])
    if not len(first):
        return rows.select("id", "label", "codes", "distances"), np.empty((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(first, parts, axis=1))
    moved = np.ones(books.shape[:2], bool)  # at first, no distance is known
    schema = f"id long, label {kind}, vector array<long>, codes array<int>, distances array<long>"
    for left in range(rounds, -1, -1):
        rows = written(rows.mapInArrow(partial(_assigned, books=books, moved=moved), schema), "vector-codes")
        if not left or not moved.any():
            break
        sums = (rows.mapInArrow(partial(_sums, parts=parts, entries=books.shape[1], width=books.shape[2]),
                                "place long, component long, total long")
                .groupBy("place", "component").agg(F.sum("total").alias("total")).toPandas())
        total = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
        total[sums["place"], sums["component"]] = sums["total"]
        total = total.reshape(*books.shape[:2], -1)
        means = total[..., 1:] // np.maximum(total[..., :1], 1)
        after = np.where(total[..., :1] > 0, means, books)
        moved, books = (after != books).any(2), after
    return rows.select("id", "label", "codes", "distances"), books.astype(np.int64)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and quantisation error of every embedding, with its label's error and the codebooks' digest."""
    codes, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    hexed = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    coded = codes.select(F.col("id").alias("vec_id"), "label", hexed.alias("code"), error.alias("error"))
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
