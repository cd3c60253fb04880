"""A corpus of documents made ready for training: cleaned, de-duplicated, decontaminated, encoded.

Every stage takes the documents that the one before kept and returns those that it keeps, with
the same columns; the last adds the token ids and the text that they decode to. Between stages
the documents are written as Parquet and read again, so a lost executor costs at most a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.bpe import encode_and_decode
from creditmart.llm.decontamination import drop_contaminated
from creditmart.llm.exact_dedup import drop_copies
from creditmart.llm.near_dedup import drop_near_duplicates
from creditmart.llm.token_counts import tokenizer_file
from creditmart.llm.toxicity import labelled_texts, score, train
from creditmart.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't hold for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    classifier = train(labelled_texts(docs, labels))
    added = "_toxicity"
    while added in docs.columns:
        added += "_"
    return score(docs, classifier, added).where(F.col(added) < 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``token_ids``, the text ``decoded`` from them, and ``n_tokens``."""
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
