"""Find benchmark items inside training documents with a BM25 index and block-max pruning."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.words import PUNCTUATION, chunks, shingle_hashes, utf8, word_hashes
from rtspark.session import ship_package

# Passages of 128 words start every 96, so one of them holds two thirds or more of any piece of up
# to 96 words. Longer items are indexed in such pieces.
PASSAGE_WORDS = 128
PASSAGE_STEP = 96
BLOCK_ITEMS = 4
K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
# Items indexed at once; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 5_000


class Index(NamedTuple):
    """Postings by term: items with their impacts, and each block's largest impact.

    Impacts are BM25 term scores divided by the item's score against itself, so a passage that
    holds the whole item scores 1.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    terms: np.ndarray
    item_at: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_at: np.ndarray
    blocks: np.ndarray
    block_impacts: np.ndarray


def build_index(ids: np.ndarray, texts: pa.Array) -> Index:
    words, at = word_hashes(*utf8(texts), PUNCTUATION)
    pieces = np.maximum(-(-np.diff(at) // PASSAGE_STEP), 1)
    owner, number = _expand(np.zeros(len(pieces), np.int64), pieces)
    wholes = np.split(words, at[1:-1])
    lengths = np.diff(np.append(at[owner] + number * np.diff(at)[owner] // pieces[owner], at[-1]))
    item_of = np.repeat(np.arange(len(lengths)), lengths)
    terms, term_of = np.unique(words, return_inverse=True)
    pairs, frequency = np.unique(term_of * len(lengths) + item_of, return_counts=True)
    term, item = np.divmod(pairs, max(len(lengths), 1))
    holders = np.bincount(term, minlength=len(terms))
    rarity = np.log1p((len(lengths) - holders + 0.5) / (holders + 0.5))
    norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1e-9)) if len(lengths) else lengths
    impacts = rarity[term] * frequency * (K1 + 1) / (frequency + norm[item])
    impacts = impacts / np.bincount(item, impacts, minlength=len(lengths))[item]
    # Postings are in order of term and item, so those of a block stand together.
    first = np.flatnonzero(np.diff(term * len(lengths) + item // BLOCK_ITEMS, prepend=-1))
    start = lambda of: np.searchsorted(of, np.arange(len(terms) + 1))
    return Index(ids[owner], [wholes[k] for k in owner], terms, start(term), item, impacts, start(term[first]),
                 item[first] // BLOCK_ITEMS, np.maximum.reduceat(impacts, first) if len(first) else impacts)


def _expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [begin, end): the range each element comes from, and all elements in a row."""
    counts = end - begin
    source = np.repeat(np.arange(len(counts)), counts)
    return source, np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, values, minlength=len(distinct))


def retrieve(index: Index, words: np.ndarray, texts: np.ndarray, least: float):
    """All (passage start, passage end, text, item, score) with a score of at least ``least``.

    A passage is first held against what its words could reach in any block of items; only
    blocks whose bound reaches the threshold are scored.
    """
    known = np.searchsorted(index.terms, words)
    known[known == len(index.terms)] = 0
    hits = np.flatnonzero(index.terms[known] == words)
    counts = np.diff(texts)
    passages = np.where(counts > 0, 1 + -(-np.maximum(counts - PASSAGE_WORDS, 0) // PASSAGE_STEP), 0)
    text, number = _expand(np.zeros(len(counts), np.int64), passages)
    begin = texts[text] + number * PASSAGE_STEP
    end = np.minimum(begin + PASSAGE_WORDS, texts[text + 1])
    # Distinct terms of each passage that could reach the threshold at all.
    peak = np.maximum.reduceat(index.impacts, index.item_at[:-1])
    reach = np.concatenate(([0.0], np.cumsum(peak[known[hits]])))
    lo, hi = np.searchsorted(hits, begin), np.searchsorted(hits, end)
    live = np.flatnonzero(reach[hi] - reach[lo] >= least - 1e-9)
    passage, place = _expand(lo[live], hi[live])
    pairs = np.unique(live[passage] * len(index.terms) + known[hits[place]])
    passage, term = np.divmod(pairs, len(index.terms))

    n_blocks = len(index.ids) // BLOCK_ITEMS + 1
    source, posting = _expand(index.block_at[term], index.block_at[term + 1])
    bound = np.bincount(passage[source] * n_blocks + index.blocks[posting], index.block_impacts[posting],
                        minlength=len(begin) * n_blocks)
    worth_scoring = bound >= least - 1e-9
    worth = worth_scoring.reshape(-1, n_blocks).any(1)[passage]
    passage, term = passage[worth], term[worth]
    source, posting = _expand(index.item_at[term], index.item_at[term + 1])
    item = index.items[posting]
    worth = worth_scoring[passage[source] * n_blocks + item // BLOCK_ITEMS]
    found, score = _sums(passage[source][worth] * len(index.ids) + item[worth], index.impacts[posting][worth])
    passage, item = np.divmod(found[score >= least - 1e-9], len(index.ids))
    return zip(begin[passage], end[passage], text[passage], item, score[score >= least - 1e-9], strict=True)


def _overlap(part: np.ndarray, words: np.ndarray) -> float:
    """Share of the part's word shingles that the words hold."""
    width = min(SHINGLE_WORDS, len(part))
    shingles = lambda w: shingle_hashes(w, np.array([0, len(w)]), width)[0]
    return float(np.isin(shingles(part), shingles(words)).mean())


def _search(batches, index: Index, least: float, overlap: float):
    for rows, data, offsets in chunks(batches, "text"):
        words, texts = word_hashes(data, offsets, PUNCTUATION)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for begin, end, text, item, score in retrieve(index, words, texts, least) if len(words) else ():
            own = index.words[item]
            near = words[max(begin - len(own), texts[text]):min(end + len(own), texts[text + 1])]
            answer = max(len(own) // 4, min(SHINGLE_WORDS, len(own)))
            question = own[:-answer] if len(own) > answer else own
            shares = (_overlap(question, near), _overlap(own[-answer:], near))
            if min(shares) >= overlap:
                key = text, index.ids[item]
                best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(score), *shares))
        text, item = np.array(list(best), np.int64).reshape(-1, 2).T
        score, question, answer = np.array(list(best.values()), float).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").take(pa.array(text)), pa.array(item), pa.array(score), pa.array(question), pa.array(answer)],
            ["id", "item_id", "score", "question_overlap", "answer_overlap"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: ``(id, item_id, score, question_overlap, answer_overlap)``.

    ``benchmark`` has (item_id, text); the last quarter of an item's words is taken as its answer.
    Every passage of every text is a BM25 query against the items. All items that reach
    ``least`` of their own full score are retrieved, and kept if the text around the passage has
    ``overlap`` of the five-word shingles of both the question and the answer. Case and
    punctuation don't matter. One row per row of ``docs`` and item, with its best passage.
    Null and empty texts hold nothing, items without an id or words are not looked for, and an
    empty benchmark gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_col].alias("id"), F.lower(docs[text_col].cast("string")).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item_id long, score double, "
              "question_overlap double, answer_overlap double")
    wanted = (benchmark.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
              .where("item_id is not null").where(F.col("text").rlike(r"[^\x00-\x7F]|[0-9A-Za-z]"))
              .dropDuplicates(["item_id"]))
    result, last = None, None
    while True:
        batch = (wanted if last is None else wanted.where(F.col("item_id") > last)).orderBy("item_id").limit(ITEMS_PER_PASS).toPandas()
        if batch.empty:
            break
        last = int(batch["item_id"].iloc[-1])
        index = build_index(batch["item_id"].to_numpy(), pa.array(batch["text"], pa.string()))
        found = rows.mapInArrow(partial(_search, index=index, least=least, overlap=overlap), schema)
        result = found if result is None else result.union(found)
    if result is None:
        result = spark.createDataFrame([], schema)
    return result.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
