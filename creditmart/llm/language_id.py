"""Language of a text by its words, backing off to character n-grams for unseen words.

A word that the training texts hold often enough is scored by its log-frequency in each
language. Any other word is cut into character n-grams, the longest first (word edges count
as characters): the longest length at which the model knows some of its n-grams scores it. A
text has the language with the highest sum.

Training reads a bounded sample of labelled rows. Words are runs of letters, lower-cased. A text
that is null or has no letter gets ``und`` with a score of 1. Ties go to the first language in
alphabetical order. Without labelled rows every text is ``und`` with a score of 0. Repeated rows each
get their result, and an empty table an empty one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import arrow_columns, frequent_from, split_words, steps
from creditmart.session import cut_lineage

#: Labelled rows that training reads, about.
SAMPLE_ROWS = 20_000
#: Words and n-grams that the model keeps, the most frequent ones.
MODEL_ENTRIES = 200_000
LONGEST = 4


def _letters(texts: pa.Array) -> pa.Array:
    """Texts with everything but letters and their marks made a space, lower-cased. A mark on anything
    else, as emoji have, doesn't count."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"(?:^\p{M}|[^\p{L}\p{M}])[^\p{L}]*", " ")


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word, with a space at either end; a mark keeps them apart from words."""
    padded = f" {word} " if n > 1 else word
    return [f"{n}{padded[i : i + n]}" for i in range(len(padded) - n + 1)]


def sample(rows: DataFrame, size: int, key: Column, label: str, least: int = 100) -> DataFrame:
    """About ``size`` of the rows, picked by a hash of ``key``: the same ones each time. Of each ``label``
    about ``least`` rows stay, or all if it has fewer."""
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}  # a row per label
    total = sum(counts.values())
    shares = [F.lit(x) for value, n in counts.items() for x in (value, min(1.0, max(size * n / total, least) / n))]
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 53)) / float(1 << 53)
    return rows.where(draw < F.create_map(*shares)[F.col(label)]) if shares else rows


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, entries: int = MODEL_ENTRIES) -> tuple[list[str], dict[str, int], np.ndarray]:
    """Languages, the place of each known word and n-gram, and their log-frequencies by language,
    from ``doc_id, text, lang``."""

    def count(batches):
        for batch in steps(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)
            found = split_words(_letters(batch.column("text")), lower=False)
            which, n = np.unique(found.codes.astype(np.int64) * len(langs.dictionary) + code[found.rows], return_counts=True)
            word, lang = np.divmod(which, len(langs.dictionary))
            columns = [found.distinct.take(pa.array(word)), langs.dictionary.take(pa.array(lang)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "lang", "n"])

    def cut(batches):
        for batch in steps(batches, "word"):
            sums: dict[tuple[str, str], int] = {}
            for word, lang, times in zip(*(column.to_pylist() for column in batch.columns)):
                for gram in [word, *(g for k in range(1, LONGEST + 1) for g in grams(word, k))]:
                    sums[gram, lang] = sums.get((gram, lang), 0) + times
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in sums]), pa.array([x for _, x in sums]), pa.array(sums.values(), pa.int64())], ["gram", "lang", "n"]
            )

    rows = labelled.where("lang is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    words = sample(rows, sample_rows, F.col("doc_id"), "lang").select("text", "lang").mapInArrow(count, "word string, lang string, n long")
    # A word is cut into n-grams once for each language, however often it occurs.
    counted = words.groupBy("word", "lang").agg(F.sum("n").alias("n")).mapInArrow(cut, "gram string, lang string, n long")
    by_gram = counted.groupBy("gram", "lang").agg(F.sum("n").alias("n")).groupBy("gram")
    table = cut_lineage(by_gram.agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")))
    least = max(2, frequent_from(table, F.lit(1), entries))
    kept = table.where(F.col("n") >= least)
    flat = arrow_columns(kept.select("gram", F.explode("by").alias("lang", "n")))
    langs = sorted(set(flat["lang"].to_pylist()))
    known = pc.unique(flat["gram"]).to_pylist()
    places = {gram: i for i, gram in enumerate(known)}
    seen = np.zeros((len(known), len(langs)))
    np.add.at(seen, ([places[g] for g in flat["gram"].to_pylist()], [langs.index(x) for x in flat["lang"].to_pylist()]), flat["n"].to_numpy())
    # Words and each length of n-gram are distributions of their own.
    kinds = np.array([int(g[0]) if g[0].isdigit() else 0 for g in known], int)
    for kind in range(LONGEST + 1):
        own = seen[kinds == kind] + 0.1
        seen[kinds == kind] = np.log(own / own.sum(axis=0))
    return langs, places, seen.astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], dict[str, int], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of each row of ``docs``; the score is the prediction's
    probability among the languages known."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        langs, places, values = shared.value

        @lru_cache(200_000)
        def unseen(word: str) -> np.ndarray:
            for n in range(LONGEST, 0, -1):
                if hits := [places[g] for g in grams(word, n) if g in places]:
                    return values[hits].mean(axis=0)
            return np.zeros(len(langs), np.float32)

        for batch in steps(batches, "text"):
            found = split_words(_letters(batch.column("text")), lower=False)
            words, size = found.distinct.to_pylist(), batch.num_rows
            each = np.zeros((len(words), len(langs)), np.float32)
            for i, word in enumerate(words):
                place = places.get(word)
                each[i] = unseen(word) if place is None else values[place]
            sums = np.stack([np.bincount(found.rows, each[found.codes, k], size) for k in range(len(langs))], axis=1) if langs else np.zeros((size, 0))
            blank = np.bincount(found.rows, minlength=size) == 0
            if langs:
                best = sums.argmax(axis=1)
                chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                names = [None if b else langs[k] for b, k in zip(blank, best)]
            else:
                chance, names = np.zeros(size), [None] * size
            columns = [batch.column("doc_id"), pc.fill_null(pa.array(names, pa.string()), "und"), pa.array(np.where(blank, 1.0, chance))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {ids}, lang_pred string, score double")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document of ``source_dir``, a third of which (by a checksum of the id)
    the model doesn't learn from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    found = predict(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
