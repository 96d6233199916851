"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own. Every pair of entries is a
cell of the product grid, so that a hundred entries make ten thousand cells. A vector
lives in the cell of its nearest entries and looks for partners in further cells, nearest first
(multi-sequence traversal), until the cells visited hold the wanted share of vectors at the least
similarity. Partners are then confirmed by their exact cosine.

Partners are counted in blocks and never listed. What leaves a block is a count for each vector
and one edge for each vector that has a partner there. Members of a tight crowd, all close to the
block's centre, are known to be linked without comparing them one by one.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.components import connected_components
from rtspark.llm.tables import written
from rtspark.llm.vectors import finite, matrix, of_one_length
from rtspark.session import ship_package

# Entries in each codebook follow the table's size, for about so many vectors in a cell.
VECTORS_PER_CELL = 2048
MOST_ENTRIES = 1024
# Codebooks and the traversal's end are fitted on so many vectors; every vector is indexed.
SAMPLE = 50_000
ROUNDS = 8
# Larger cells are compared in blocks of so many vectors on each side.
BLOCK = 4096
SCORES_AT_ONCE = 1 << 21


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * x @ entries.T, 0)


def _codebook(x: np.ndarray, entries: int, rng: np.random.Generator) -> np.ndarray:
    """Entries for one half by k-means."""
    book = x[rng.choice(len(x), min(entries, len(x)), replace=False)]
    step = max(1, SCORES_AT_ONCE // len(book))
    for _ in range(ROUNDS):
        code = np.concatenate([_distances(x[k:k + step], book).argmin(1) for k in range(0, len(x), step)])
        total = np.zeros_like(book)
        np.add.at(total, code, x)
        members = np.bincount(code, minlength=len(book))
        book = np.where(members[:, None] > 0, total / np.maximum(members, 1)[:, None], book)
    return book


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]


def _excess(x: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """By half and entry, how much farther it is than the nearest entry."""
    return [d - d.min(1, keepdims=True) for d in map(_distances, _halves(x), books)]


def _reach(x: np.ndarray, books: list[np.ndarray], cosine: float, recall: float, rng: np.random.Generator) -> float:
    """Excess distance up to which cells must be visited to meet ``recall`` of the partners at ``cosine``.

    Partners are made by turning each vector towards others of the sample, so that they vary as the
    data do. Real partners are as close or closer.
    """
    needed = [np.zeros(1)]
    for _ in range(4):
        towards = x[rng.permutation(len(x))]
        towards = towards - (towards * x).sum(1, keepdims=True) * x
        length = np.linalg.norm(towards, axis=1, keepdims=True)
        partner = cosine * x + math.sqrt(1 - cosine**2) * towards / np.where(length > 1e-9, length, 1)
        home = [d.argmin(1) for d in map(_distances, _halves(partner), books)]
        needed.append(sum(e[np.arange(len(x)), h] for e, h in zip(_excess(x, books), home, strict=True)))
    return float(np.quantile(np.concatenate(needed), recall)) + 1e-9


def _visits(batches, books: list[np.ndarray], reach: float):
    """Each vector's cells in the order of the traversal; the first is its home."""
    for batch in batches:
        x = matrix(batch.column("vector"))
        excess = _excess(x / np.linalg.norm(x, axis=1, keepdims=True), books)
        order = [e.argsort(1, kind="stable") for e in excess]
        excess = [np.take_along_axis(e, o, 1) for e, o in zip(excess, order, strict=True)]
        for a in range(len(books[0])):
            begun = np.flatnonzero(excess[0][:, a] <= reach)
            for b in range(len(books[1]) if len(begun) else 0):
                begun = begun[excess[0][begun, a] + excess[1][begun, b] <= reach]
                if not len(begun):
                    break
                cells = order[0][begun, a] * len(books[1]) + order[1][begun, b]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(begun)) for c in ("id", "label", "copies", "vector")],
                     pa.array(cells.astype(np.int32)), pa.array(np.full(len(begun), a == b == 0))],
                    ["id", "label", "copies", "vector", "cell", "home"])


def _joined(linked: np.ndarray, seekers: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked vector of a block with the smallest id that it is connected to there."""
    low_seeker, low_home, top = seekers.copy(), homes.copy(), np.iinfo(np.int64).max
    while True:
        low_seeker = np.minimum(low_seeker, np.where(linked, low_home, top).min(1))
        next_home = np.minimum(low_home, np.where(linked, low_seeker[:, None], top).min(0))
        if (next_home == low_home).all():
            return np.concatenate([seekers, homes]), np.concatenate([low_seeker, low_home])
        low_home = next_home


def _block_links(table: pa.Table, cosine: float) -> pa.Table:
    """Partners of the vectors that seek in a cell among those at home there.

    A pair counts where the vector with the smaller id seeks. Returns rows (id, other, links): an
    edge for ``other``, and the number of vectors that ``id`` is linked with.
    """
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    x = matrix(table["vector"])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    at_home = table["home"].to_numpy(zero_copy_only=False).astype(bool)
    order = np.argsort(ids, kind="stable")
    home, seek = order[at_home[order]], order[~at_home[order]]
    links, edges = np.zeros(len(ids), np.int64), []

    # Two vectors that are both within half the angle of the centre are within the whole angle of each other.
    centre = x[home].sum(0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    close = x @ centre >= math.cos(math.acos(cosine) / 2) + 1e-9
    crowd, seeking = home[close[home]], seek[close[seek]]
    if len(crowd) and len(seeking):
        above = np.concatenate(([0], np.cumsum(copies[crowd][::-1])))[::-1]
        links[seeking] += above[np.searchsorted(ids[crowd], ids[seeking], "right")]
        below = np.concatenate(([0], np.cumsum(copies[seeking])))
        links[crowd] += below[np.searchsorted(ids[seeking], ids[crowd], "left")]
        known = np.union1d(ids[crowd], ids[seeking])
        edges.append((known, np.full(len(known), known[0])))

    for some, others in ((seek[~close[seek]], home), (seeking, home[~close[home]])):
        step = max(1, SCORES_AT_ONCE // max(len(others), 1))
        for part in (some[k:k + step] for k in range(0, len(some) if len(others) else 0, step)):
            linked = (x[part] @ x[others].T >= cosine) & (ids[part][:, None] < ids[others])
            if linked.any():
                links[part] += linked @ copies[others]
                links[others] += copies[part] @ linked
                rows, columns = linked.any(1), linked.any(0)
                edges.append(_joined(linked[rows][:, columns], ids[part[rows]], ids[others[columns]]))
    found = np.flatnonzero(links)
    one, other = (np.concatenate([e[k] for e in edges] or [np.empty(0, np.int64)]) for k in (0, 1))
    pairs = np.unique(np.stack([one, other], 1)[one != other], axis=0).reshape(-1, 2)
    return pa.table({"id": np.concatenate([ids[found], pairs[:, 0]]),
                     "other": pa.array(np.concatenate([ids[found], pairs[:, 1]])),
                     "links": np.concatenate([links[found], np.zeros(len(pairs), np.int64)])})


def _blocks(visits: DataFrame) -> DataFrame:
    """Vectors by label, cell and block; every home part of a cell meets every part of its seekers."""
    keys = ["label", "cell"]
    parts = lambda n: F.ceil(n / BLOCK)
    sizes = (visits.groupBy(*keys).agg(parts(F.count_if("home")).alias("home_parts"), parts(F.count("*")).alias("seek_parts"))
             .where("home_parts > 0"))
    placed = visits.join(sizes, keys)
    part = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*keys, "id", "copies", "vector"]
    homes = placed.where("home").select(*columns, F.lit(True).alias("home"), part("home_parts").alias("home_part"),
                                        every("seek_parts").alias("seek_part"))
    seekers = placed.select(*columns, F.lit(False).alias("home"), every("home_parts").alias("home_part"),
                            part("seek_parts").alias("seek_part"))
    return homes.unionByName(seekers)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999, cell_size: int = VECTORS_PER_CELL,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Group vectors of equal label whose cosine is ``cosine`` or more.

    Returns ``(id, n_links, component_id, kept)`` for every input row: the number of other vectors
    linked with it, the smallest id reachable over links, and whether that is its own. Cells are
    visited until they hold ``recall`` of the partners at exactly ``cosine``; closer ones are found
    more often. No link below ``cosine`` is made. Cells hold ``cell_size`` vectors on average.

    Rows without a label, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing, nor do those of another length than the smallest id's vector. An
    id stands for one vector: repeated rows return repeated rows. Rows without an id are kept.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    ids = vectors.select(vectors[id_col].cast("long").alias("id"))
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"),
                           vectors[vector_col].cast(kind).alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
            .where(F.exists("vector", lambda v: v != 0)))
    # Equal vectors are one class, whose smallest id stands for them.
    same = ["label", "digest_1", "digest_2"]
    rows = (of_one_length(rows).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
            .select("*", F.xxhash64("vector").alias("digest_1"), F.xxhash64(F.lit(1), "vector").alias("digest_2")))
    rows = written(rows, "vectors")
    classes = written(rows.groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    kept = written(rows.join(classes, same).where("id = class").select("id", "label", "copies", "vector"), "distinct-vectors")

    n = kept.count()
    links = spark.createDataFrame([], "id long, other long, links long")
    if n:
        rng = np.random.default_rng(1)
        sample = matrix(kept.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"])
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        entries = min(MOST_ENTRIES, max(2, round(math.sqrt(n / cell_size))))
        books = [_codebook(half, entries, rng) for half in _halves(sample)]
        reach = _reach(sample[:SAMPLE // 5], books, cosine, recall, rng)
        label = kept.schema["label"].dataType.simpleString()
        visits = written(kept.mapInArrow(partial(_visits, books=books, reach=reach),
                                         f"id long, label {label}, copies long, vector {kind}, cell int, home boolean"), "visits")
        links = written(_blocks(visits).groupBy("label", "cell", "home_part", "seek_part")
                        .applyInArrow(lambda block: _block_links(block, cosine), "id long, other long, links long"), "links")

    components = connected_components(links.where("id <> other").select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.join(counts.withColumnRenamed("id", "class"), "class", "left")
             .join(components.withColumnRenamed("node", "class"), "class", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class").alias("component_id")))
    of_vector = rows.select("id", *same).join(found, same).select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return (ids.join(of_vector, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def near_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every embedding, within its label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
