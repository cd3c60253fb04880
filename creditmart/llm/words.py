"""Words of a text column, a whole Arrow batch at a time, and bounded lookup tables of words.

A word is a run of characters other than ASCII white space. Batches are split and
dictionary-encoded by Arrow, so work per word is array work and work per distinct word
happens once a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that one step holds in a Python worker. A longer single text is a step of its own.
STEP_BYTES = 4 << 20


@dataclass
class BatchWords:
    """Words of some texts: ``rows[i]`` is the text of the i-th word, ``codes[i]`` its place in ``distinct``."""

    n_rows: int
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def bounds(self) -> np.ndarray:
        """Where the words of each text start and end: ``n_rows + 1`` positions."""
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))


def split_words(texts: pa.Array, lower: bool = True) -> BatchWords:
    """Split texts into words, A-Z lower-cased first if asked. A null text has no words."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:  # white space at an end, or an empty text, leaves an empty word
        real = codes != blank
        rows, codes = rows[real], codes[real]
    return BatchWords(len(texts), rows, codes, coded.dictionary)


def steps(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, int(sizes[end - 1])
            pa.default_memory_pool().release_unused()


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words, equal to Spark's ``xxhash64`` of the same strings."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].tolist()
    view, digest = memoryview(data if data is not None else b""), xxhash.xxh64_intdigest
    return np.fromiter((digest(view[a:b], 42) for a, b in zip(ends, ends[1:])), np.uint64, len(words))


def count_words(docs: DataFrame, text_col: str = "text", lower: bool = True) -> DataFrame:
    """How often each word occurs in a text column: ``word, n``. Words are counted within
    each batch before they are shuffled, so a frequent word moves once a batch."""

    def count(batches):
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"), lower)
            n = np.bincount(found.codes, minlength=len(found.distinct))
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([found.distinct.take(pa.array(seen)), pa.array(n[seen])], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_from(words: DataFrame, size: Column, max_size: int) -> int:
    """The smallest power of two c for which the words seen at least c times have a total
    ``size`` of at most ``max_size``. Only a histogram of at most 64 rows reaches the driver."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    total, least = 0, 64
    for row in sorted(words.groupBy(power).agg(F.sum(size).alias("size")).collect(), reverse=True):
        total += row["size"]
        if total > max_size:
            break
        least = row["power"]
    return 1 << min(least, 62)


def find_words(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, its place in ``table`` (ascending hashes of words), or -1 if it isn't there."""
    if not len(table):
        return np.full(len(hashes), -1)
    asked = np.argsort(hashes)  # in order, lookups run through memory once
    places = np.empty(len(hashes), np.int64)
    places[asked] = np.minimum(np.searchsorted(table, hashes[asked]), len(table) - 1)
    return np.where(table[places] == hashes, places, -1)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of spans of an array, one span after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def arrow_columns(df: DataFrame) -> dict[str, pa.ChunkedArray]:
    """A bounded result as Arrow columns on the driver."""
    table = df.toArrow()
    return {name: table.column(name) for name in table.column_names}
