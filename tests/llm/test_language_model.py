"""The language model on small texts made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from creditmart.llm import lm_score


def _scores(spark, learned, asked, **options):
    rows = [*((None, text) for text in learned), *enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm_score.score_texts(docs, F.col("doc_id").isNull(), **options)
    return [r.score for r in scored.where("doc_id is not null").orderBy("doc_id").collect()]


@pytest.mark.parametrize("table_words", [0, 1000])
def test_rarer_words_gain_from_their_context(spark, table_words):
    # "apple" and "grapple" are equally frequent and, outside the two most frequent words, of one class.
    learned = ["red apple red", "blue grapple blue"] * 40
    right, wrong, other = _scores(spark, learned, ["red apple", "red grapple", "blue grapple"], frequent_words=2, table_words=table_words)
    assert right > wrong + 0.5 and abs(right - other) < 0.3


@pytest.mark.parametrize("table_words", [0, 1000])
def test_all_texts_have_probability_one(spark, table_words):
    learned = ["the cat"] * 40 + ["dog"] * 30 + ["the"] * 30 + ["hen"] * 2
    words = ["the", "cat", "dog", "hen", "unseen"]
    asked = [" ".join(text) for n in range(6) for text in product(words, repeat=n)]
    total = sum(10**score for score in _scores(spark, learned, asked, frequent_words=1, classes=1, table_words=table_words))
    assert 0.98 < total < 1.001  # longer texts have the rest


def test_an_empty_table_and_one_without_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm_score.score_texts(none, F.lit(True)).count() == 0
    assert all(score < 0 for score in _scores(spark, [], ["one two", None, ""]))
