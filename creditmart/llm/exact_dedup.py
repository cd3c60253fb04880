"""Exact de-duplication of texts with a two-pass filter, in Spark SQL functions only.

First pass: every text's digest sets one bit of a Bloom filter that grows with the rows, and bits set by
more than one row form a second filter, of possibly repeated digests (bit numbers are counted,
no rows move). Second pass: rows that
miss the second filter are surely unique and pass straight through. Only the others are
shuffled, by digest, and compared. A false hit of the filter costs a shuffled row, never a
wrong result.

Rows: a null text counts as empty, and empty texts are copies of one another. Of equal texts
the row with the largest doc_id stays (null is the smallest); of rows equal in both, one
stays. An empty table gives an empty result. Other columns pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators.joins import join_checked
from creditmart.session import cut_lineage

#: Bits of the filter for each row, and the least size of the filter, both as powers of two. With 64 bits a
#: row, one unique text in 64 is held for repeated. Only words with repeated bits are kept and broadcast.
BITS_A_ROW, LEAST_POWER = 6, 20


def filter_power(rows: int) -> int:
    """The size of the filter for so many rows, as a power of two."""
    return max(LEAST_POWER, rows.bit_length() + BITS_A_ROW)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def _bit(digest: Column, power: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(1 << power))


def repeated_filter(digests: DataFrame, power: int) -> DataFrame:
    """The filter of bits that more than one row of ``digests`` sets: ``word, bits``, 64 bits a row."""
    hits = digests.select(_bit(F.col("text_sha256"), power).alias("bit")).groupBy("bit").agg(F.count("*").alias("rows"))
    bit = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    return (
        hits.where("rows > 1")
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )


def mark_repeated(rows: DataFrame, repeated: DataFrame, power: int) -> DataFrame:
    """Add ``maybe_repeated``: whether a row's digest hits the filter, which is broadcast if it is small."""
    bit = _bit(F.col("text_sha256"), power)
    marked = rows.withColumn("_bit", bit).withColumn("_word", F.expr("_bit div 64"))
    small = repeated.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    hit = F.expr("coalesce(shiftright(_bits, cast(_bit % 64 as int)) & 1, 0) = 1")
    return join_checked(marked, small, "_word", "left").withColumn("maybe_repeated", hit).drop("_word", "_bit", "_bits")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document, with the row that stays of its group of equal texts:
    ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = cut_lineage(
        docs.select("doc_id", text_digest().alias("text_sha256")).withColumn("row", F.monotonically_increasing_id())
    )
    power = filter_power(digests.count())
    marked = mark_repeated(digests, cut_lineage(repeated_filter(digests, power)), power)
    single = marked.where("not maybe_repeated").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    several = marked.where("maybe_repeated").drop("maybe_repeated")
    groups = several.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size")
    )
    # Groups are stored first, so that both sides of the join are plain shuffles, which
    # adaptive execution splits where one text has very many copies.
    joined = several.join(cut_lineage(groups), "text_sha256").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(joined)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with the columns they came with."""
    digests = cut_lineage(docs.select(text_digest().alias("text_sha256")))
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_digest().alias("text_sha256"))
    power = filter_power(digests.count())
    marked = mark_repeated(row, cut_lineage(repeated_filter(digests, power)), power)
    single = marked.where("not maybe_repeated").select("row.*")
    # One row a group and task leaves the map side, however many copies there are.
    stays = marked.where("maybe_repeated").groupBy("text_sha256").agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    return single.unionByName(stays.select("row.*"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the documents of ``source_dir``."""
    return copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
