"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding.

The tokenizer splits at white space and never merges across it, so a text's ids are its words'
ids in turn. Spark splits the texts and counts their words; each word that occurs again is
encoded once, into a broadcast table of bounded size, and its ids are joined back at every
position of the word. A word that occurs once is encoded where it stands, as are those for
which the table has no room. Decoding joins ids with the vocabulary's pieces.

A null text counts as empty: it has no ids and decodes to an empty text. Very long texts are
handled one at a time. A column that has the name of a result is replaced. An empty table gives
an empty result.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from creditmart.llm.token_counts import load_tokenizer, tokenizer_file
from creditmart.llm.words import (
    arrow_columns,
    count_words,
    find_words,
    frequent_from,
    hash_words,
    spans,
    split_words,
    steps,
)
from creditmart.session import cut_lineage

#: Size of the broadcast table in units of 4 bytes: one for each id, and four for each word.
TABLE_SIZE = 10_000_000


def _encode_words(model, words: pa.Array, at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words, one after another, and how many each has."""
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for start in range(0, len(words), at_once):  # the library's results are large
        coded = model.encode_batch_fast(words.slice(start, at_once).to_pylist(), add_special_tokens=False)
        parts = [x.ids for x in coded]
        counts.append(np.fromiter(map(len, parts), np.int64, len(parts)))
        ids.append(np.fromiter(chain.from_iterable(parts), np.int32, int(counts[-1].sum())))
    return np.concatenate(ids), np.concatenate(counts)


def word_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of each distinct word that ``docs`` hold more than once: ``word, n, ids``."""

    def encode(batches):
        model = load_tokenizer(tokenizer)
        for batch in batches:
            ids, counts = _encode_words(model, batch.column("word"))
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield batch.append_column("ids", pa.ListArray.from_arrays(ends, pa.array(ids)))

    words = count_words(docs, lower=False).where("n > 1")
    return words.mapInArrow(encode, "word string, n long, ids array<int>")


def _encoder(docs: DataFrame, tokenizer: str, out: str, table_size: int):
    """A function over record batches that adds the ids of their texts, for the words of ``docs``."""
    words = cut_lineage(word_ids(docs, tokenizer))
    least = frequent_from(words, F.size("ids") + 4, table_size)
    frequent = arrow_columns(words.where(F.col("n") >= least).select(F.xxhash64("word").alias("hash"), "ids"))
    lists = frequent["ids"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    starts, counts = lists.offsets.to_numpy()[:-1][order], pc.list_value_length(lists).to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], starts, counts, lists.values.to_numpy()))

    def join_ids(batches):
        table, starts, counts, pool = shared.value
        model = load_tokenizer(tokenizer)
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"), lower=False)
            places = find_words(table, hash_words(found.distinct))
            old, new = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
            ids, n = _encode_words(model, found.distinct.take(pa.array(new)))
            # The ids of this step's distinct words, those from the table first.
            length = np.empty(len(places), np.int64)
            length[old], length[new] = counts[places[old]], n
            own = np.concatenate([pool[spans(starts[places[old]], length[old])], ids])
            turn = np.concatenate([old, new])
            start = np.empty(len(places), np.int64)
            start[turn] = np.cumsum(length[turn]) - length[turn]
            each = length[found.codes]
            ends = np.concatenate([[0], np.cumsum(each)])[found.bounds()]
            joined = own[spans(start[found.codes], each)]
            yield batch.append_column(out, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined)))

    return join_ids


def _decoder(tokenizer: str, ids: str, out: str):
    """A function over record batches that adds the text of their ids."""
    model = load_tokenizer(tokenizer)
    if model.decoder is not None:
        raise ValueError("this tokenizer has a decoder of its own")
    vocabulary = sorted((i, piece) for piece, i in model.get_vocab(with_added_tokens=True).items())
    if [i for i, _ in vocabulary] != list(range(len(vocabulary))):
        raise ValueError("the vocabulary's ids have gaps")
    pieces = [piece for _, piece in vocabulary]

    def join_pieces(batches):
        table = pa.array(pieces)
        for batch in batches:
            lists = batch.column(ids)
            words = pa.ListArray.from_arrays(lists.offsets, table.take(lists.values))
            yield batch.append_column(out, pc.fill_null(pc.binary_join(words, " "), ""))

    return join_pieces


def _with_column(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode(docs: DataFrame, tokenizer: str, out: str = "token_ids", table_size: int = TABLE_SIZE) -> DataFrame:
    """Add the ids of ``text``, without special tokens around it, as an array column ``out``.
    ``tokenizer`` is the content of a tokenizers JSON file whose pre-tokenizer splits at white
    space. Special tokens written out in a text are encoded as such, the library's default."""
    texts = docs.drop(out).withColumn("text", F.col("text").cast("string"))
    return texts.mapInArrow(_encoder(texts, tokenizer, out, table_size), _with_column(texts, out, ArrayType(IntegerType())))


def decode(coded: DataFrame, tokenizer: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text of an array column of ids as ``out``, special tokens included: ids are
    joined with the vocabulary's pieces, and pieces with one space, as the library does for a
    tokenizer that has no decoder of its own."""
    coded = coded.drop(out)
    return coded.mapInArrow(_decoder(tokenizer, ids, out), _with_column(coded, out, StringType()))


def encode_and_decode(docs: DataFrame, tokenizer: str, table_size: int = TABLE_SIZE) -> DataFrame:
    """Both in one pass over the texts: adds ``token_ids`` and ``decoded``."""
    texts = docs.drop("token_ids", "decoded").withColumn("text", F.col("text").cast("string"))
    add_ids, add_text = _encoder(texts, tokenizer, "token_ids", table_size), _decoder(tokenizer, "token_ids", "decoded")
    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return texts.mapInArrow(lambda batches: add_text(add_ids(batches)), StructType([*texts.schema.fields, *fields]))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to: ``doc_id, n_tokens,
    ids_sha256, decoded_sha256``."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    decoded = encode_and_decode(docs, tokenizer)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
