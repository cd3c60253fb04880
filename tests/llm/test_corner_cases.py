"""Corner cases of the corpus operators, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditmart.llm import decontamination, language_id, near_dedup


def test_texts_without_a_letter_have_no_language(spark):
    labelled = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate([("the cat", "en"), ("die katze", "de")] * 9)], "doc_id long, text string, lang string")
    texts = ["❤️", "❤️ 42 ‼️", "́", "é the", "the", None, ""]
    found = language_id.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language_id.fit(labelled))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en", 5: "und", 6: "und"}


def test_samples_keep_rare_labels(spark):
    rows = spark.range(200_000).selectExpr("id", "if(id % 1000 = 0, 'rare', if(id < 5, 'tiny', 'usual')) label")
    got = {r.label: r["count"] for r in language_id.sample(rows, 5_000, F.col("id"), "label").groupBy("label").count().collect()}
    assert abs(got["usual"] - 5_000) < 350 and abs(got["rare"] - 100) < 40 and got["tiny"] == 4


def test_short_items_with_an_edit_are_found(spark):
    item = "quick brown fox jumps"
    texts = [f"say {item[:i]}#{item[i + 1 :]} now" for i in range(len(item))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == set(range(len(item)))


@pytest.mark.parametrize("at_once", [1, 700, 1 << 20])
def test_ruled_lines_are_counted_in_parts(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", at_once)
    passages = decontamination.Passages([(1, "-" * 60), (2, "an ordinary sentence of words")])
    size = 300 if at_once == 1 else 4000
    text = ("-" * size + " an ordinary sentence of wards").encode()
    found = passages.regions(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert {item for _, item, _ in found.tolist()} == {0, 1} and len(found) > size // 10


def test_stages_judge_documents_without_ids_of_their_own(spark, scratch_dir):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(["ka", "lo", "mi", "tu", "ne", "ra", "so"]) + rng.choice("abcdefg") for _ in range(n))
    item, base, clean, other = say(60), say(200), say(80), say(90)
    near = base.rsplit(" ", 1)[0] + " end"
    docs = spark.createDataFrame([(None, f"x {item} y", 1), (7, f"{item} z", 2), (7, clean, 3), (None, other, 4)], "doc_id long, text string, n int")
    left = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and {r.n for r in left.collect()} == {3, 4}
    docs = spark.createDataFrame([(None, near, 1), (5, base, 2), (5, clean, 3), (None, other, 4), (None, None, 5)], "doc_id long, text string, n int")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.n for r in left.collect()} == {2, 3, 4, 5}
    alone = spark.createDataFrame([(None, near, 1), (None, base, 2)], "doc_id long, text string, n int")
    assert near_dedup.drop_near_duplicates(alone).count() == 1


def test_a_column_named_like_the_score_is_kept(spark, scratch_dir):
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame([(i, "vile words" if i % 2 else "kind words", i) for i in range(20)], "doc_id long, text string, _toxicity long")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir).collect()
    assert {(r.doc_id, r._toxicity) for r in kept} == {(i, i) for i in range(0, 20, 2)}
