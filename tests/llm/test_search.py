"""Top-k search, decontamination, credentials and mixing on small tables."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rtspark.llm.credentials import find_secrets
from rtspark.llm.decontamination import find_benchmark_items
from rtspark.llm.mixing import mix_sources
from rtspark.llm.top_k import top_k


def test_top_k_matches_a_full_sort(spark):
    r = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in r.normal(size=4)]) for k in range(60)]
    vectors += [(100 + k, vectors[0][1]) for k in range(20)]  # ties
    vectors += [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0]), (203, [float("inf")] * 4), (None, vectors[0][1]), (204, [1.0])]
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<double>, score string")
    got = sorted(map(tuple, top_k(table, F.col("vec_id") % 4 == 0).collect()))
    whole = [(i, np.floor(256 * np.array(v))) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all()]
    want = []
    for q, a in whole:
        if q % 4 == 0:
            scores = sorted((-int(a @ b), i) for i, b in whole if i != q and len(a) == len(b))[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == sorted(want)
    assert top_k(table.where("false"), F.lit(True)).count() == 0


def test_benchmark_items_are_found_whole_and_changed(spark, documents):
    r = random.Random(4)
    words = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    items = [(k, words(n)) for k, n in enumerate([12, 40, 60, 300])] + [(9, None), (None, "lost"), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{words(150)} {items[k][1].upper()}!! {words(99)}") for k in range(4)]
    rows += [(5, words(400)), (6, None), (7, ""), (8, " ".join(items[1][1].split()[:10])), (11, f"{items[0][1]} {items[1][1]}")]
    found = find_benchmark_items(documents(rows), benchmark).collect()
    assert sorted((f.doc_id, f.item_id) for f in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (11, 0), (11, 1)]
    assert find_benchmark_items(documents(rows), benchmark.where("false")).count() == 0


def test_secret_spans(documents):
    # All credentials here are made up for the test.
    random_key = "q7Rk2ZpX9vLw4NtB8sYd3MfH6jGc1Qa5"
    rows = [(1, "é token = 'abcdefgh12' token: ab"), (2, f"key {random_key} end"), (3, "id 123e4567-e89b-12d3-a456-426614174000"),
            (4, None), (5, "0123456789abcdef" * 2), (6, "AKIA" + "Z9" * 6), (7, "an/ordinary-path/of_many-words/without-secrets")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(rows)).collect()}
    assert got == {1: [(2, 21, "assign")], 2: [(4, 4 + len(random_key), "entropy")], 3: [], 4: [], 5: [(0, 32, "hex")],
                   6: [(0, 16, "access")], 7: []}


def test_known_forms_match_a_search_in_plain_python(documents):
    # Made-up fragments, joined at random; the last text holds hundreds of matches.
    r = random.Random(2)
    pieces = ["password: ", "api_key='", "TOKEN=", "AKIA", "Z9" * 6, "0af3" * 8, "x", " ", "é", "\n", "abcdefgh", "q7Rk2ZpX9vLw4NtB8sYd3MfH6j", '"']
    texts = ["".join(r.choices(pieces, k=n)) for n in [*[12] * 150, 300, 3_000]]
    patterns = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 8),
                "access": ("AKIA[A-Z0-9]+", 0, 0, 16), "hex": ("[0-9a-f]+", 0, 0, 32)}
    for row in find_secrets(documents(enumerate(texts))).collect():
        text = texts[row.doc_id]
        known = [(m.start(), m.end(), kind) for kind, (pattern, flags, group, least) in patterns.items()
                 for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        assert [tuple(s) for s in row.spans if s.kind != "entropy"] == sorted(known, key=lambda s: (s[0], list(patterns).index(s[2])))
        taken = np.zeros(len(text) + 1, bool)
        for begin, end, _ in known:
            taken[begin:end] = True
        assert not any(taken[s.start:s.end].any() for s in row.spans if s.kind == "entropy")


def test_random_strings_of_every_alphabet_are_found(documents):
    r = random.Random(1)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower + digits, upper + "234567", digits + "ABCDEF", lower + upper + digits):
        found = find_secrets(documents((i, "".join(r.choices(alphabet, k=24))) for i in range(400))).collect()
        assert sum(bool(row.spans) for row in found) >= 360


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"),
                                      F.lit("x").alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 7_500) < 400 and abs(n["small"] - 22_500) < 900
    assert mixed.exceptAll(mix_sources(docs.repartition(5), weights)).isEmpty()
    many = mix_sources(docs.where("doc_id < 20"), total=40_000)  # a rate of 1,000 a document for the small source
    assert abs(many.where("source = 'small'").count() - 20_000) < 900
    assert mix_sources(docs.where("false")).count() == 0
