"""Tokens per document without tokenizing documents.

A byte-pair tokenizer that splits at white space never merges across it, so a text has as many
tokens as its pre-tokens (its runs of other characters) have. Each distinct pre-token of the
corpus is tokenized once and only its number of pieces is kept. Documents then sum
frequency times pieces: frequent pre-tokens through a broadcast table of bounded size, the
others through a join on the pre-token, whose keys are rare and so can't be hot.

A null text counts as empty and has no tokens. Repeated rows each get their own result, and
an empty table gives an empty result.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditmart.llm.words import arrow_columns, count_words, find_words, frequent_from, hash_words, split_words, steps
from creditmart.session import cut_lineage

#: Pre-tokens in the broadcast table, 12 bytes each.
TABLE_WORDS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file in ``folder``, by default the one in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(content: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads texts, and keeps to the one core that its task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs`` (``doc_id, text``), without special
    tokens around the text. ``tokenizer`` is the content of a tokenizers JSON file whose
    pre-tokenizer splits at white space."""
    spark = docs.sparkSession

    def pieces(batches):
        model = load_tokenizer(tokenizer)
        for batch in batches:
            coded = model.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(x) for x in coded], pa.int32()))

    words = cut_lineage(count_words(docs, lower=False).mapInArrow(pieces, "word string, n long, pieces int"))
    least = frequent_from(words, F.lit(1), table_words)
    frequent = arrow_columns(words.where(F.col("n") >= least).select(F.xxhash64("word").alias("hash"), "pieces"))
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((hashes[order], frequent["pieces"].to_numpy()[order]))

    def known(batches):
        table, pieces = shared.value
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"), lower=False)
            places = find_words(table, hash_words(found.distinct))
            each = np.where(places >= 0, pieces[places] if len(pieces) else 0, 0)
            sums = np.bincount(found.rows, each[found.codes], len(batch)).astype(np.int64)
            rare = places[found.codes] < 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(found.rows[rare], minlength=len(batch)))])
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.distinct.take(pa.array(found.codes[rare])))
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(sums), left], ["doc_id", "n_bytes", "known", "rare"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sums = texts.mapInArrow(known, f"doc_id {ids}, n_bytes long, known long, rare array<string>")
    sums = cut_lineage(sums.withColumn("row", F.monotonically_increasing_id()))
    rest = (
        sums.select("row", F.explode("rare").alias("word"))
        .join(words.where(F.col("n") < least).select("word", "pieces"), "word")
        .groupBy("row")
        .agg(F.sum("pieces").alias("more"))
    )
    return sums.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document of ``source_dir``, and whether it overruns a context of 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
