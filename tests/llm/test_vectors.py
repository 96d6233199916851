"""Near copies, hard negatives and codes of vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rtspark.llm.hard_negatives import hard_negatives
from rtspark.llm.near_vectors import near_vectors
from rtspark.llm.vector_codes import reassign, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector string, links string, cell string, copies string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a crowd of near copies, exact copies and odd rows."""
    r = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x)
    centre = unit(r.normal(size=16))
    vectors = [(k, r.normal(size=16), k % 3) for k in range(300)]
    vectors += [(400 + k, unit(centre + 0.02 * r.normal(size=16)) * (1 + k % 3), 1) for k in range(120)]
    vectors += [(600 + k, unit(centre + 0.045 * r.normal(size=16)), 1 + k % 2) for k in range(80)]
    vectors += [(700 + k, vectors[k % 4][1], k % 4 % 3) for k in range(20)]
    return [(i, [float(x) for x in v], label) for i, v, label in vectors] + [
        (900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [float("nan")] * 16, 1),
        (905, [1.0], 1), (906, [1.0] * 16, None), (None, [1.0] * 16, 1)]


def _table(spark, rows):
    return spark.createDataFrame([(*row, *["x"] * 5) for row in rows], SCHEMA)


def _whole(rows, zero=True, label=True):
    found = [(i, np.array(v), c) for i, v, c in rows if i is not None and (c is not None or not label) and v and len(v) == 16
             and None not in v and np.isfinite(v).all() and (zero or any(v))]
    return np.array([f[0] for f in found]), np.stack([f[1] for f in found]), np.array([f[2] for f in found])


@pytest.mark.parametrize("cell_size", [8, 2048])
def test_near_vectors_match_all_pairs(spark, rows, cell_size):
    ids, x, labels = _whole(rows, zero=False)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while (low != (low := np.minimum(low, np.where(linked, low, 1 << 60).min(1)))).any():
        pass
    want = {i: (0, i, True) for i, _, _ in rows} | {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1), low, strict=True)}
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors(_table(spark, rows), cell_size=cell_size).collect()}
    assert got.pop(None) == (0, None, True) and want.pop(None)
    wrong = [i for i in want if got[i] != want[i]]
    assert sum(linked.sum(1)) > 10_000 and len(wrong) <= 0.002 * len(want)


def test_near_vectors_of_odd_tables(spark):
    assert near_vectors(_table(spark, [])).count() == 0
    twice = [(2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (3, [0.0, 0.0], 1)]
    assert sorted(map(tuple, near_vectors(_table(spark, twice)).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True)]


def test_hard_negatives_match_a_full_sort(spark, rows):
    ids, x, labels = _whole(rows)
    x, want = np.floor(256 * x), []
    for a in np.flatnonzero(ids % 20 == 0):
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            inside = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]][:10]
            want += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(inside, 1)]
    got = hard_negatives(_table(spark, rows + rows[:3]), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(tuple(map(int, w)) for w in want)
    assert hard_negatives(_table(spark, []), F.lit(True)).count() == 0
    assert hard_negatives(_table(spark, rows[:1]), F.lit(True)).count() == 0


def _plain_codes(ids, x, parts, entries, rounds):
    order = np.argsort(ids, kind="stable")
    codes, errors, books = [], [], []
    for part in np.split(x, parts, axis=1):
        book = part[order[:entries]].copy()
        nearest = lambda: ((part[:, None] - book) ** 2).sum(2)
        for _ in range(rounds):
            code = nearest().argmin(1)
            book = np.array([part[code == e].sum(0) // (code == e).sum() if (code == e).any() else book[e] for e in range(len(book))])
        codes.append(nearest().argmin(1))
        errors.append(nearest().min(1))
        books.append(book)
    return np.stack(codes, 1), np.stack(errors, 1), np.stack(books)


def test_vector_codes_match_plain_rounds(spark, rows):
    ids, x, _ = _whole(rows, label=False)
    codes, errors, books = _plain_codes(ids, np.floor(1024 * x).astype(np.int64), 4, 32, 6)
    got, got_books = vector_codes(_table(spark, rows), entries=32, rounds=6)
    assert (got_books == books).all()
    assert {r.id: (r.codes, r.distances) for r in got.collect()} == {
        int(i): (c.tolist(), e.tolist()) for i, c, e in zip(ids, codes, errors, strict=True)}
    assert vector_codes(_table(spark, []))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes(_table(spark, [(1, [1.0, 2.0, 3.0], 1)]))


def test_active_entries_keep_lower_ties():
    x, entries = np.array([[0.0], [4.0], [8.0]]), np.array([[9.0], [2.0], [6.0]])
    before = np.array([1, 2, 2]), np.array([4.0, 4.0, 4.0])
    code, distance = reassign(x, *before, np.array([[-2.0], [2.0], [6.0]]), np.array([True, False, False]))
    assert code.tolist() == [0, 2, 2] and distance.tolist() == [4, 4, 4]  # an equal entry with a lower number takes over
    code, _ = reassign(x, np.array([0, 1, 0]), np.array([81.0, 4.0, 1.0]), entries, np.array([True, False, False]))
    assert code.tolist() == [1, 1, 0]
