"""What the classifiers of texts learn from."""

from __future__ import annotations

from creditmart.llm import secrets, toxicity


def test_secrets_are_learned_from_every_run(spark):
    # Made-up runs of characters, three in each text, and one that is longer than 64 windows.
    texts = [(i, " ".join(f"some_ordinary_name_{i}_{k}" for k in range(3))) for i in range(1500)] + [(1500, "x" * 3000)]
    runs = secrets.labelled_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert runs.where("secret = 0").count() == 4501
    width = secrets.BEFORE + secrets.INSIDE + secrets.AFTER
    assert runs.selectExpr("max(length(run))").first()[0] == width * len(secrets.pieces(0, 3000))


def test_labelled_texts_are_picked_without_shuffling_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000, 5000)] + [(7, 1), (7, 0), (8, None), (9, 3)], "doc_id long, toxic int")
    whole = toxicity.labelled_texts(docs, labels)
    assert sorted(map(tuple, whole.select("doc_id", "toxic", "text").collect())) == [
        (7, 0, "text 7"), (7, 1, "text 7"), *((i, i % 2, f"text {i}") for i in range(1000, 3000))]
    assert 700 < toxicity.labelled_texts(docs, labels, 1000).count() < 1300
