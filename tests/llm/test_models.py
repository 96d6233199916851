"""Learned scores on held-out texts, and counting that must agree with a full count."""

import os
import random

import numpy as np
import pytest

from rtspark.llm.language import code_lengths, document_languages, identify_languages, learn_languages
from rtspark.llm.quality import document_quality, marginals, score_quality
from rtspark.llm.token_counts import TokenTree, count_tokens, edit, leaves, recount_edited
from rtspark.llm.toxicity import document_toxicity, score_toxicity, word_evidence
from rtspark.llm.words import PUNCTUATION, word_hashes


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _accuracy(spark, found, table, column, predicted):
    truth = spark.read.parquet(table).select("doc_id", column).where(f"{column} is not null")
    rows = found.where("held_out").join(truth, "doc_id").select(column, predicted).collect()
    return np.mean([r[0] == r[1] for r in rows])


def test_held_out_accuracy(spark, larger_dir):
    labels, docs = f"{larger_dir}/labels.parquet", f"{larger_dir}/documents.parquet"
    assert _accuracy(spark, document_toxicity(spark, larger_dir), labels, "toxic", "predicted") > 0.97
    assert _accuracy(spark, document_quality(spark, larger_dir), labels, "quality", "predicted") > 0.98
    assert _accuracy(spark, document_languages(spark, larger_dir), docs, "lang", "lang_pred") > 0.98


def test_words_with_similar_hashes_keep_their_own_evidence(spark, documents):
    names = "".join(f"w{k:04} " for k in range(8_000)).encode()
    hashes, _ = word_hashes(np.frombuffer(names, np.uint8), np.array([0, len(names)]), PUNCTUATION)
    order = np.argsort(hashes)
    k = np.flatnonzero(np.diff(hashes[order] >> np.uint64(45)) == 0)[0]  # the first 19 bits agree
    clean, toxic = (f"w{order[j]:04}" for j in (k, k + 1))
    rows = [(i, f"{clean if i % 4 else toxic} n{i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in score_toxicity(documents(rows), labels).collect())


def test_word_evidence_matches_a_count_in_plain_python(spark, documents):
    r = random.Random(8)
    words = [f"w{k}" for k in range(30)]
    # Made-up texts: toxic ones hold words 20-29, others 10-19, and both the first ten.
    toxic = {i: int(i % 3 == 0) for i in range(240)}
    texts = {i: " ".join(r.choices(words[:10] + words[10 + 10 * toxic[i]:20 + 10 * toxic[i]], k=r.choice([0, 3, 12]))) for i in toxic}
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 4], "doc_id long, toxic int")
    held = {w: [{i for i, text in texts.items() if w in text.split() and keep(i)}
                for keep in (lambda i: True, lambda i: i % 4 and toxic[i], lambda i: i % 4 and not toxic[i])] for w in words}
    everywhere = sum(len(h[0]) for h in held.values())

    def likelihood(word, c):
        total, kept = sum(len(h[c]) for h in held.values()), sum(max(len(h[c]) - 2, 0) for h in held.values())
        return max(len(held[word][c]) - 2, 0) / total + (1 - kept / total) * len(held[word][0]) / everywhere

    differences = {w: np.log(likelihood(w, 1) / likelihood(w, 2)) for w in words if max(len(held[w][1]), len(held[w][2])) > 2}
    want = {w: d - 2 * np.sign(d) for w, d in differences.items() if abs(d) > 2}
    names = " ".join(words).encode()
    hashes, _ = word_hashes(np.frombuffer(names, np.uint8), np.array([0, len(names)]), PUNCTUATION)
    name = dict(zip(hashes.view(np.int64).tolist(), words, strict=True))
    got = {name[row.word]: row.weight for row in word_evidence(documents(texts.items()), labels).collect()}
    assert got == pytest.approx(want) and min(want.values()) < 0 < max(want.values())


def test_scores_of_odd_tables(spark, documents):
    rows = [(1, None), (2, ""), (2, ""), (None, "a b"), (3, "!!! 12"), (4, "word " * 100_000)]
    for score, column in ((score_toxicity, "toxic"), (score_quality, "quality")):
        for known in ([], [(4, 1)], [(4, 1), (2, 0), (2, 0), (None, 1)]):
            labels = spark.createDataFrame(known, f"doc_id long, {column} int")
            found = score(documents(rows), labels).collect()
            assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
            assert score(documents([]), labels).count() == 0
    model = learn_languages(spark.createDataFrame([("ein wort", "de"), ("a word", "en"), (None, "en")], "text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents(rows), model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", None: "en", 4: "en"}


def test_code_lengths_are_a_distribution():
    counts = np.random.default_rng(1).poisson(0.05, 64**3)
    assert np.allclose((2.0 ** -code_lengths(counts).astype(float)).reshape(-1, 64).sum(1), 1, atol=1e-4)


def test_marginals_match_enumeration():
    r = np.random.default_rng(3)
    scores, transitions, texts = r.normal(size=7), r.normal(size=(2, 2)), np.array([0, 3, 4, 7])
    want = np.zeros(7)
    for a, b in zip(texts[:-1], texts[1:], strict=True):
        weights = {}
        for states in np.ndindex(*[2] * (b - a)):
            weights[states] = np.exp(scores[a:b] @ states + sum(transitions[s, t] for s, t in zip(states, states[1:])))
        for k in range(b - a):
            want[a + k] = sum(w for s, w in weights.items() if s[k]) / sum(weights.values())
    assert np.allclose(marginals(scores, transitions, texts)[0], want)


def test_edited_counts_match_a_full_count(spark, documents):
    r = random.Random(3)
    count = lambda text: len(text.split()) + text.count("\n")  # like tokens, it adds up over parts cut before white space
    pieces = ["a", "b", " ", "  ", "\n", ".", "é", "word ", "\t\n", " x"]
    for _ in range(300):
        text = "".join(r.choices(pieces, k=r.choice([0, 1, 5, 900])))
        parts = leaves(text)
        tree = TokenTree([len(p) for p in parts], [count(p) for p in parts])
        for _ in range(4):
            begin = r.randint(0, len(text) + 2)
            text, _ = edit(text, tree, begin, begin + r.choice([0, 1, 400]), "".join(r.choices(pieces, k=r.choice([0, 3, 300]))), count)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))

    docs = documents([(1, "some words here " * 200), (2, None), (3, "left alone")])
    edits = spark.createDataFrame([(1, 2, 5, 10, "XYZ"), (1, 1, 1000, 1100, None), (2, 1, None, None, "new text"), (9, 1, 0, 0, "x")],
                                  "doc_id long, step int, begin int, end int, inserted string")
    changed = recount_edited(docs, count_tokens(docs), edits)
    again = {row.doc_id: row.n_tokens for row in count_tokens(changed).collect()}
    assert {row.doc_id: row.n_tokens for row in changed.collect()} == again and set(again) == {1, 2}
