"""Near-duplicate groups by MinHash with tensored banding.

A table key needs several minhashes that agree. Instead of drawing new minhashes for
every table, two small collections of half keys are drawn and each pair of halves is a
table: 18 + 18 halves of four minhashes give 324 tables from 144 minhashes, where separate
tables would need 2,592. Two sets of similarity 0.8 share a key with probability 0.9998;
every candidate is then confirmed on the full shingle sets.

No step looks at all pairs of a group. Equal sets are one class, whose smallest id stands
for them. A first pass compares each class with one hub, the class that is the most common
among those it shares halves with; in a group of edited copies that is the text closest to all, so
large groups come together here at the cost of one row for each half. Only halves that
still join different groups are then paired to table keys. In each table bucket, members are
compared with a hub of another group, and with another one in each further pass, until a
pass finds no link. Hubs bring large groups together, but two texts in a crowd of near misses
may never meet. So all classes whose buckets still hold several groups are at last joined
exactly, on the rarest shingles of their sets.

Shingle sets take more room than their texts. They are sent to their pairs in parts, so that the
disk needed for shuffled data follows the size of the texts and not the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.components import connected_components
from rtspark.llm.tables import written
from rtspark.llm.words import WHITE_SPACE, chunks, mix, shingle_hashes, word_hashes
from rtspark.session import ship_package

HALVES = 18
HASHES_PER_HALF = 4
# Of 36 half keys, sets of similarity 0.8 share 15 on average, and fewer than 4 with
# probability 1e-5; candidates below that are not worth reading their texts for.
LEAST_SHARED_HALVES = 4
# Texts to read again are marked in a bitmap of this many places, so that what the tasks are
# sent stays at 8 MB. Texts that share a place by chance are read for nothing.
MARKS = 1 << 26
# Sizes of sets are dealt to bands about 3% wide, so that a text only looks for partners of one size at a time.
BANDS = 32
# A shingle that more classes hold is looked up in several parts, by different tasks.
PART_MEMBERS = 1_000
# At most half of the shingles of all texts are shuffled at once. Up to this many (256 MB) always are, since each
# part reads all texts again.
LEAST_ROOM = 1 << 25


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, 2 * HALVES * HASHES_PER_HALF + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and their offsets."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate(([0], np.cumsum(sizes)))


def _signatures(batches, width: int):
    multipliers = _multipliers()
    for rows, data, offsets in chunks(batches, "text"):
        values, at = _distinct(*shingle_hashes(*word_hashes(data, offsets, WHITE_SPACE), width))
        sizes = np.diff(at)
        full = sizes > 0
        begin = at[:-1][full]
        halves = np.zeros((len(rows), 2 * HALVES), np.uint64)
        digests = np.zeros((len(rows), 2), np.uint64)
        if len(values):
            digests[full, 0] = np.add.reduceat(values, begin)
            digests[full, 1] = np.add.reduceat(mix(values + np.uint64(1)), begin)
            for k, m in enumerate(multipliers):
                least = np.minimum.reduceat((values ^ (m >> np.uint64(7))) * m, begin)
                halves[full, k // HASHES_PER_HALF] = mix(halves[full, k // HASHES_PER_HALF] * m + least)
            halves |= np.uint64(1)  # the last bit tells left halves from right ones
            halves[:, :HALVES] ^= np.uint64(1)
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(sizes), pa.array(digests[:, 0].view(np.int64)),
             pa.array(digests[:, 1].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * 2 * HALVES),
                                      pa.array(halves.reshape(-1).view(np.int64)))],
            ["id", "n_shingles", "digest_1", "digest_2", "halves"])


def _sets(batches, width: int, marks: np.ndarray):
    def marked():
        for batch in batches:
            place = batch.column("place").to_numpy()
            yield batch.filter(pa.array((marks[place >> 6] >> (place & 63)) & 1 == 1))

    for rows, data, offsets in chunks(marked(), "text"):
        values, at = _distinct(*shingle_hashes(*word_hashes(data, offsets, WHITE_SPACE), width))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))],
            ["id", "shingles"])


def _parts(rows: DataFrame, key: list[str], shingles: int, room: int) -> list[DataFrame]:
    """The rows dealt out by their key, so that of all these shingles each part sends about ``room`` at most."""
    parts = max(1, -(-shingles // room))
    return [rows.where(F.pmod(F.xxhash64(*key), F.lit(parts)) == k) for k in range(parts)]


def _total(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int, room: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                       F.col("halves").alias(f"halves_{name}"))
    shared = F.size(F.array_intersect("halves_a", "halves_b"))
    near = written(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   .where(shared >= LEAST_SHARED_HALVES).select("a", "b", "n_a", "n_b"), "candidates")
    return _links(near, lambda part: _shingle_sets(part.select(F.col("a").alias("id")).union(part.select("b")), texts, width),
                  percent, room)


def _links(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, room: int) -> DataFrame:
    """The similar ones of the written pairs, found and written part by part."""
    # Each set is sent once by itself, and that of a once more with each pair.
    sets = pairs.select("a", "n_a").union(pairs.select("b", "n_b")).distinct()
    parts = _parts(pairs, ["a", "b"], _total(sets, "n_a") + _total(pairs, "n_a"), room)
    return reduce(DataFrame.union, [written(_similar(part, sets_of(part), percent), "links") for part in parts])


def _shingle_sets(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` of the wanted ids, and of a few others."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("place")
    bits = (wanted.select(place).groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    marks = np.zeros(MARKS // 64, np.int64)
    marks[bits["word"]] = bits["bits"]
    # Not written: a join shuffles them once for both sides, and that is all the room they take.
    return (texts.where("id is not null").select("id", "text", place)
            .mapInArrow(partial(_sets, width=width, marks=marks), "id long, shingles array<long>").dropDuplicates(["id"]))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), with sizes n_a and n_b, whose shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _closest_hubs(halves: DataFrame) -> DataFrame:
    """Each class with the hub that it shares the most halves with."""
    # The hash only decides between equal weights, so that a retried task picks the same hub.
    rank = F.sum("members") * F.lit(1 << 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    ranked = halves.join(halves.groupBy("id").agg(rank.alias("rank")), "id")
    hubs = ranked.groupBy("half").agg(F.max_by("id", "rank").alias("hub"))
    closeness = F.col("shared") * F.lit(1 << 40) + F.pmod(F.xxhash64("hub"), F.lit(1 << 40))
    return (halves.join(hubs, "half").where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= LEAST_SHARED_HALVES)
            .groupBy("id").agg(F.max_by("hub", closeness).alias("hub")).select(*_pair("id", "hub")).distinct())


def _table_keys(halves: DataFrame, components: DataFrame) -> DataFrame:
    """Table keys of each class, from halves that still join different groups."""
    grouped = (halves.join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "n_shingles", "half", F.coalesce("component", "id").alias("component")))
    open_halves = (grouped.groupBy("half").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("half"))
    side = lambda bit: F.filter("halves", lambda half: half.bitwiseAND(F.lit(1)) == bit)
    keys = (grouped.join(open_halves, "half").groupBy("id", "n_shingles", "component").agg(F.collect_list("half").alias("halves"))
            .select("id", "n_shingles", "component", side(1).alias("right"), F.explode(side(0)).alias("left"))
            .select("id", "n_shingles", "component", "left", F.explode("right").alias("right"))
            .select("id", "n_shingles", "component", F.xxhash64("left", "right").alias("key")))
    return written(keys, "keys")


def _regrouped(keys: DataFrame, components: DataFrame) -> DataFrame:
    """The table keys with the present group of each class.

    Groups only merge, so a bucket that held one group can't come to hold several.
    """
    present = components.select(F.col("node").alias("id"), F.col("component").alias("present"))
    return written(keys.join(present, "id", "left")
                   .select("id", "n_shingles", F.coalesce("present", "id").alias("component"), "key"), "keys")


def _table_hubs(keys: DataFrame, step: int, percent: int) -> DataFrame:
    """Members of each table bucket that holds several groups, with a hub of another group."""
    preference = F.xxhash64("id", "key", F.lit(step))
    hubs = (keys.groupBy("key")
            .agg(F.max_by("id", preference).alias("hub"), F.max_by("component", preference).alias("hub_component"),
                 F.max_by("n_shingles", preference).alias("hub_size"),
                 F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("key", "hub", "hub_component", "hub_size"))
    near_in_size = 100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")
    return (keys.join(hubs, "key").where((F.col("component") != F.col("hub_component")) & near_in_size)
            .select(*_pair("id", "hub")).distinct())


def _exact_links(keys: DataFrame, texts: DataFrame, width: int, percent: int, room: int) -> DataFrame:
    """All similar pairs of different groups among the classes that share a bucket with another group.

    Sets of n and m shingles are similar if they share at least s = percent (n + m) / (100 + percent).
    With all shingles in one order, they then share one among the first n - s + 1 of the one and
    m - s + 1 of the other. The order is from rare to common, so a passage that a crowd has in
    common only leads to a pair if it could make that pair similar by itself.
    """
    several = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_classes = written(keys.join(several, "key").select("id", "component").distinct(), "open-classes")
    sets = written(_shingle_sets(open_classes.select("id"), texts, width).join(open_classes, "id")
                   .select("id", "component", F.size("shingles").cast("long").alias("n"), "shingles"), "open-sets")

    members = written(sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("members"))
                      .where("members > 1"), "shared-shingles")
    least_size = F.expr(f"({percent} * n + 99) div 100")
    first = lambda n, m: F.expr(f"{n} - ({percent} * ({n} + {m}) + {percent + 99}) div {percent + 100} + 1")

    def rare_shingles(part: DataFrame) -> DataFrame:
        # Shingles of a single class come first and need no row.
        return (part.select("id", "component", "n", F.explode("shingles").alias("shingle")).join(members, "shingle")
                .groupBy("id", "component", "n")
                .agg(F.sort_array(F.collect_list(F.struct("members", "shingle"))).alias("shared"))
                .withColumn("least_size", least_size)
                .withColumn("alone", F.col("n") - F.size("shared"))
                .withColumn("taken", F.greatest(first("n", "least_size") - F.col("alone"), F.lit(0)).cast("int"))
                .select("id", "component", "n", "least_size", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("taken"))))
                .select("id", "component", "n", "least_size", (F.col("alone") + F.col("pos") + 1).alias("position"), "col.shingle",
                        F.expr(f"col.members div {PART_MEMBERS}").alias("last_part")))

    # On its way to its count and back, a shingle takes the room of four.
    ordered = reduce(DataFrame.union, [written(rare_shingles(part), "rare-shingles")
                                       for part in _parts(sets, ["id"], 4 * _total(sets, "n"), room)])

    # The larger set of a pair looks for the smaller one.
    band = lambda size: F.floor(F.log(size) * BANDS)
    smaller = (ordered.where(F.col("position") <= first("n", "n"))
               .select("shingle", band(F.col("n")).alias("band"), F.pmod(F.xxhash64("id"), F.col("last_part") + 1).alias("part"),
                       F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("component_b"),
                       F.col("position").alias("position_b")))
    larger = (ordered.withColumn("band", F.explode(F.sequence(band(F.col("least_size")), band(F.col("n")))))
              .withColumn("band_size", F.greatest("least_size", F.floor(F.exp(F.col("band") / BANDS))))
              .where(F.col("position") <= first("n", "band_size"))
              .select("shingle", "band", F.explode(F.sequence(F.lit(0).cast("long"), "last_part")).alias("part"),
                      F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("component_a"),
                      F.col("position").alias("position_a"), "least_size"))
    pairs = (larger.join(smaller, ["shingle", "band", "part"])
             .where("component_a <> component_b and n_b >= least_size and (n_b < n_a or n_b = n_a and b < a)")
             .where((F.col("position_a") <= first("n_a", "n_b")) & (F.col("position_b") <= first("n_b", "n_a")))
             .select("a", "b", "n_a", "n_b").distinct())
    return _links(written(pairs, "candidates"), lambda part: sets, percent, room)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs without white space, A-Z folded. A text's set holds its distinct runs
    of ``width`` words; a text with fewer words is one shingle. Returns ``(id, n_shingles,
    component_id, kept)`` for every input row: the smallest id reachable over links, and
    whether that is the row's own. Null and blank texts have an empty set and stand alone.
    An id stands for one text: repeated rows return repeated rows, and of different texts
    under one id a single one is compared. Rows without an id are in no group and are kept.
    Other columns are not read. ``docs`` is read in each pass, so write it first if it comes out of a join.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_shingles long, digest_1 long, digest_2 long, halves array<long>"
    signed = written(texts.mapInArrow(partial(_signatures, width=width), schema), "signatures")

    room = max(LEAST_ROOM, _total(signed, "n_shingles") // 2)

    same = ["digest_1", "digest_2", "n_shingles"]
    filled = signed.where("n_shingles > 0 and id is not null")
    smallest = written(filled.groupBy(*same).agg(F.min("id").alias("class")), "classes")
    classes = written(filled.join(smallest, same).where("id = class").dropDuplicates(["id"])
                      .select("id", "n_shingles", "halves"), "representatives")

    # Only halves that two classes share can meet in a table.
    exploded = classes.select("id", "n_shingles", F.explode("halves").alias("half"))
    common = written(exploded.groupBy("half").agg(F.count("*").alias("members")).where("members > 1"), "common-halves")
    halves = written(exploded.join(common, "half").select("id", "n_shingles", "half", "members"), "halves")

    links = _confirmed(_closest_hubs(halves), classes, texts, width, percent, room)
    components, step, found = connected_components(links), 0, True
    keys = _table_keys(halves, components)
    while found:
        more = _confirmed(_table_hubs(keys, step, percent), classes, texts, width, percent, room)
        found, step = not more.isEmpty(), step + 1
        if found:
            links = links.union(more)
            components = connected_components(links)
            keys = _regrouped(keys, components)
    more = _exact_links(keys, texts, width, percent, room)
    if not more.isEmpty():
        components = connected_components(links.union(more))

    grouped = (smallest.join(components.withColumnRenamed("node", "class"), "class", "left")
               .select(*same, F.coalesce("component", "class").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", *same).join(grouped, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document on four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, width=4)
