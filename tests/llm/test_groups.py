"""Near duplicates, repeated lines and components against brute force."""

import glob
import random
import tempfile
import time

from pyspark.sql import functions as F

from rtspark.llm.components import connected_components
from rtspark.llm.lines import drop_repeated_lines
from rtspark.llm.near_duplicates import near_duplicates
from rtspark.llm.tables import written


def _texts(seed=5):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts = ["", None, " \n\t", "one", "One", "two words", "ONE"]
    for _ in range(12):
        base = [word() for _ in range(r.choice([12, 60, 200]))]
        for _ in range(r.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [*texts, texts[-1], "word " * 50_000]


def _brute_force(rows, width):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                old, new = group[j], group[i]
                group = {k: new if g == old else g for k, g in group.items()}
    low = {g: min(k for k in group if group[k] == g) for g in group.values()}
    return {i: (len(sets[i]), low[group[i]], low[group[i]] == i) for i in sets}


def test_near_duplicates_match_all_pairs(documents):
    rows = list(enumerate(_texts()))
    for width in (4, 5):
        got = {r[0]: tuple(r)[1:] for r in near_duplicates(documents(rows), width=width).collect()}
        assert got == _brute_force(rows, width)


def test_near_duplicates_are_the_same_when_few_shingles_are_sent_at_once(documents, monkeypatch):
    monkeypatch.setattr("rtspark.llm.near_duplicates.LEAST_ROOM", 1)
    sent = []
    monkeypatch.setattr("rtspark.llm.near_duplicates.written", lambda df, name: (sent.append(name), written(df, name))[1])
    rows = list(enumerate(_texts()))
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(documents(rows), width=4).collect()}
    assert got == _brute_force(rows, 4)
    assert sent.count("links") > sent.count("candidates")


def test_near_duplicates_in_a_crowd_of_near_misses(documents):
    # Made-up texts of 100 words, 86 of them in all texts (similarity 0.75); each of 60 pairs shares 3 more (0.802).
    passage = [f"common{k}" for k in range(86)]
    rows = [(i, " ".join([*passage, *[f"pair{i // 2}-{k}" if k < 3 and i < 120 else f"own{i}-{k}" for k in range(14)]]))
            for i in range(3_000)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(rows), width=1).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in range(3_000)}


def test_near_duplicates_of_odd_tables(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = near_duplicates(documents([(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (1, "A b c d e f")])).collect()
    assert sorted((r[0] or 0, r[2] or 0, r[3]) for r in rows) == [(0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 160)}


def test_repeated_lines_stay_in_the_first_document(documents):
    rows = [(3, "A shared line!\nown\nshort"), (1, "  a SHARED line!\t\nshort\nA shared line!"), (2, None), (5, ""),
            (4, "a shared line!"), (None, "a shared line!"), (6, "élan vital ici\nx"), (7, "Élan vital ici\nÉLAN VITAL ICI")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == {3: ("own\nshort", 3, 1), 1: ("  a SHARED line!\t\nshort\nA shared line!", 3, 0), 2: ("", 1, 0), 5: ("", 1, 0),
                   4: ("", 1, 1), None: ("a shared line!", 1, 0), 6: ("élan vital ici\nx", 2, 0),
                   7: ("Élan vital ici\nÉLAN VITAL ICI", 2, 0)}
    assert drop_repeated_lines(documents([])).count() == 0


def test_what_a_written_table_shuffled_is_removed(spark):
    kept = lambda: set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/**/shuffle_*.data", recursive=True))
    before = kept()
    assert written(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts").count() == 100
    until = time.monotonic() + 20
    # The count itself has a shuffle of one file at most.
    while len(kept() - before) > 1 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(kept() - before) <= 1
