"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rtspark.session import ship_package

# How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
# Tokens never run from a non-space character into white space, nor do they depend on
# what stands before, so text cut there encodes to the same tokens in parts.
_CUT = re.compile(r"(?<=\S)\s")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str) -> list[str]:
    """The text in parts of about 256 characters, cut where tokens always end."""
    parts, begin = [], 0
    while cut := _CUT.search(text, begin + LEAF_CHARS):
        parts.append(text[begin:cut.start()])
        begin = cut.start()
    return [*parts, text[begin:]]


class TokenTree:
    """Segment tree over a text's leaves: characters and tokens of every subtree."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.first = 1 << max(len(chars) - 1, 0).bit_length()
        pad = [0] * (self.first - len(chars))
        self.chars = [0] * self.first + list(chars) + pad
        self.tokens = [0] * self.first + list(tokens) + pad
        for node in range(self.first - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, or the last filled one, and its start."""
        node, start = 1, 0
        position = min(position, max(self.chars[1] - 1, 0))
        while node < self.first:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.first, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.first + leaf
        self.chars[node], self.tokens[node] = chars, tokens
        while node := node // 2:
            self._add_up(node)

    def filled(self) -> tuple[list[int], list[int]]:
        own = [(c, t) for c, t in zip(self.chars[self.first:], self.tokens[self.first:], strict=True) if c]
        return [c for c, _ in own], [t for _, t in own]


def edit(text: str, tree: TokenTree, begin: int, end: int, inserted: str, count) -> tuple[str, int]:
    """Replace text[begin:end] and update the tree; returns the new text and the characters encoded.

    The leaves that the edit touches become one, which grows by a neighbour while the cut
    between them is no longer one where tokens always end.
    """
    begin = min(max(begin, 0), len(text))
    end = min(max(end, begin), len(text))
    first, start = tree.leaf_at(begin)
    last, stop = tree.leaf_at(max(end - 1, begin))
    stop += tree.chars[tree.first + last]
    text = text[:begin] + inserted + text[end:]
    stop += len(inserted) - (end - begin)
    while start > 0 and not (start < len(text) and _CUT.match(text, start)):
        first, start = tree.leaf_at(start - 1)
    for leaf in range(first, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, stop - start, 0)
    while stop < len(text) and (stop == start or not _CUT.match(text, stop)):
        last, _ = tree.leaf_at(stop)
        stop += tree.chars[tree.first + last]
        tree.put(last, 0, 0)
        tree.put(first, stop - start, 0)
    tree.put(first, stop - start, count(text[start:stop]))
    return text, stop - start


def _count(batches, ranks_path: str):
    encode = _encoding(ranks_path).encode_ordinary
    for batch in batches:
        chars, tokens = [], []
        for text in batch.column("text"):
            parts = leaves(text.as_py() or "")
            chars.append([len(part) for part in parts])
            tokens.append([len(encode(part)) for part in parts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([sum(t) for t in tokens], pa.int64()),
             pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))],
            ["id", "n_tokens", "leaf_chars", "leaf_tokens"])


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks_path: str | None = None) -> DataFrame:
    """``(id, n_tokens, leaf_chars, leaf_tokens)`` for every row: the whole text's token count, and
    the leaves of its tree, from which ``recount_edited`` goes on.

    ``ranks_path`` is a byte-level BPE rank file that every executor can open; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. A null or empty text has no
    tokens. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"
    return rows.mapInArrow(partial(_count, ranks_path=_ranks(ranks_path)), schema).withColumnRenamed("id", id_col)


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _recount(batches, ranks_path: str):
    encode = _encoding(ranks_path).encode_ordinary
    for batch in batches:
        texts, counts, encoded, chars, tokens = [], [], [], [], []
        for row in batch.select(["text", "leaf_chars", "leaf_tokens", "edits"]).to_pylist():
            text, tree, total = row["text"] or "", TokenTree(row["leaf_chars"], row["leaf_tokens"]), 0
            for change in row["edits"] or []:
                text, n = edit(text, tree, change["begin"], change["end"], change["inserted"], lambda s: len(encode(s)))
                total += n
            left = tree.filled()
            texts.append(text)
            counts.append(tree.tokens[1])
            encoded.append(total)
            chars.append(left[0])
            tokens.append(left[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(encoded, pa.int64()),
             pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))],
            ["id", "text", "n_tokens", "encoded_chars", "leaf_chars", "leaf_tokens"])


def recount_edited(docs: DataFrame, counts: DataFrame, edits: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   ranks_path: str | None = None) -> DataFrame:
    """Apply edits to texts and bring their token counts up to date.

    ``counts`` comes from ``count_tokens`` over the same texts. ``edits`` holds (id, step, begin, end,
    inserted): in the order of ``step``, text[begin:end], in characters, is replaced; positions
    beyond the text are moved to its end and null counts as 0 or no text. Returns ``(id, text, n_tokens,
    encoded_chars, leaf_chars, leaf_tokens)`` for every document with an edit, where
    ``encoded_chars`` is how much text was encoded again. Ids must be unique in ``docs`` and
    ``counts``; edits for unknown ids are ignored. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    change = F.struct("step", F.coalesce("begin", F.lit(0)).cast("long").alias("begin"),
                      F.coalesce("end", "begin", F.lit(0)).cast("long").alias("end"),
                      F.coalesce("inserted", F.lit("")).alias("inserted"))
    changes = edits.groupBy(edits[id_col].alias("id")).agg(F.sort_array(F.collect_list(change)).alias("edits"))
    rows = (docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
            .join(counts.select(counts[id_col].alias("id"), "leaf_chars", "leaf_tokens"), "id").join(changes, "id"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, text string, n_tokens long, encoded_chars long, "
              "leaf_chars array<int>, leaf_tokens array<int>")
    return (rows.mapInArrow(partial(_recount, ranks_path=_ranks(ranks_path)), schema)
            .withColumnsRenamed({"id": id_col, "text": text_col}))
