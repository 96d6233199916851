"""Every stage from raw documents to the mix, on small tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    """Write small tables; all texts are made up for the test."""
    r = random.Random(6)
    sentence = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    item, lines = sentence(40), [sentence(12) for _ in range(10)]
    common = sentence(40).split()
    texts = {i: " ".join(r.choices(common, k=30)) + (" nastyword" if i % 3 == 0 else "") for i in range(100, 300)}
    texts |= {1: "\n".join(lines), 2: "\n".join(lines), 3: "\n".join([*lines[:9], sentence(2) + lines[9][11:]]),
              4: f"{lines[0]}\n{sentence(50)}", 5: None, 6: "", 7: f"{sentence(20)} {item} {sentence(20)}", None: sentence(9)}

    def write(keep):
        rows = [(i, text, "en", "web" if (i or 0) % 2 else None, len(text or "")) for i, text in texts.items() if keep]
        schema = "doc_id long, text string, lang string, source string, n_chars int"
        spark.createDataFrame([*rows, *rows[-3:]], schema).write.parquet(f"{tmp_path}/{keep}/documents.parquet")
        labels = [(i, int(i % 3 == 0), 1) for i in texts if keep and i and i >= 100]
        spark.createDataFrame([*labels, (5, None, None)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/{keep}/labels.parquet")
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/{keep}/benchmark.parquet")
        return f"{tmp_path}/{keep}"
    return write


def test_stages_drop_what_they_should_and_nothing_else(spark, corpus):
    folder = corpus(True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {row.doc_id for row in df.select("doc_id").collect()}
    everything, columns, gone = ids(docs), docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Each stage reads the written result of the one before.
        after = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert after.columns == columns
        gone[name] = ids(docs) - ids(after)
        docs = after
    toxic = {i for i in everything if i and i >= 100 and i % 3 == 0}
    assert gone == {"toxicity": toxic, "line dedup": {2}, "near dedup": {3}, "decontamination": {7}}
    assert len(docs.where("doc_id = 4").first().text.split()) == 50
    assert ids(corpus_pipeline.mix(spark, docs, folder)) <= everything - toxic - {2, 3, 7}


def test_stages_take_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, corpus(False)).count() == 0


def test_near_copies_are_found_in_texts_as_earlier_stages_left_them(spark, corpus):
    folder = corpus(True)
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IN (1, 3, 4, 7, 100)")
    # Made up for the test: an earlier stage left the same words of documents 4 and 7, and little of document 3.
    left = F.when(F.col("doc_id").isin(4, 7), "one two three four five six seven").when(F.col("doc_id") == 3, "rest").otherwise(F.col("text"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.withColumn("text", left), folder)
    assert {row.doc_id for row in kept.collect()} == {1, 4, 100}


def test_texts_to_compare_are_joined_only_once(spark, corpus, capsys):
    raw = spark.read.parquet(f"{corpus(True)}/documents.parquet").select("doc_id", "text")
    left = raw.withColumn("text", F.when(F.col("doc_id") == 3, "rest").otherwise(F.col("text")))
    texts = corpus_pipeline._texts_to_compare(left, raw)
    assert {row.item for row in texts.where("item % 2 = 1").collect()} == {7}
    texts.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan
