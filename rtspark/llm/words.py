"""Vectorised word and shingle hashing over Arrow text batches.

Tasks that hash every word of a corpus work on the raw UTF-8 bytes of a batch with
NumPy, a few nanoseconds a byte, instead of building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets of each; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str,
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``size`` bytes of text each, so that a task's memory
    follows its longest text and not the batch; with each slice its bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(text))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
            yield batch.slice(lo, hi - lo), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z folded to lower case, and each text's offsets into them."""
    is_separator = np.zeros(256, bool)
    is_separator[np.frombuffer(separators, np.uint8)] = True
    inside = ~is_separator[data]
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[text_starts] = inside[text_starts]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(first)
    begin = np.searchsorted(at, starts)
    lengths = np.diff(np.append(begin, len(at)))
    place = np.arange(len(at)) - np.repeat(begin, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    values = (_LOWER[data[at]].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, begin)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and each text's offsets into them.

    A text of fewer words has its whole sequence as its one shingle; a text without
    words has none.
    """
    counts = np.diff(offsets)
    out_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(out_counts)))
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], out_counts) + np.arange(out_offsets[-1])
    taken = np.repeat(np.minimum(counts, width), out_counts)
    result = np.zeros(len(starts), np.uint64)
    for k in range(width):
        more = taken > k
        if more.all():
            result = mix(result * _BASE + words[starts + k])
        else:
            result[more] = mix(result[more] * _BASE + words[starts[more] + k])
    return result, out_offsets
