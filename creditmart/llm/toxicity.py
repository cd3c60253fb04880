"""Toxicity of texts by a classifier that is indifferent to which group a text mentions.

A text's features are the words it holds and the first letters of its words, each counted once
a text. Of the labelled sample, those features that tell toxic from other texts are kept, and
words that name groups of people always are. Logistic regression is then trained on the sample
together with its counterfactuals: each labelled text that names a group is rewritten to name
another one, and a difference between the two scores is penalised. The scores differ by every
feature that the other name changes, its first letters included. So a group's name can't by itself
make a text look toxic.

Training reads a bounded sample of labelled rows. Texts that are null, empty or hold no known
feature get the score of a text without any sign of toxicity. Of repeated labels for a document
each counts; labels other than 0 and 1 don't. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.language_id import sample
from creditmart.llm.words import arrow_columns, split_words, steps
from creditmart.session import cut_lineage

#: Labelled rows that training reads, about.
SAMPLE_ROWS = 30_000
#: Features of the classifier, those that tell most first.
FEATURES = 2_000
PREFIXES = (4, 5, 6)

#: Names of groups that may stand for one another in a sentence.
IDENTITY_GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)


@dataclass
class Classifier:
    """Weights of features, and the score in log-odds of a text that has none of them."""

    features: list[str]
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Rows of all words, and for each kind of feature the feature of each word (null: none)."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}\p{N}]+", " ")
    found = split_words(plain, lower=False)
    pairs = np.unique(found.rows.astype(np.int64) * max(1, len(found.distinct)) + found.codes)
    rows, codes = np.divmod(pairs, max(1, len(found.distinct)))
    kinds = [found.distinct]
    length = pc.utf8_length(found.distinct)
    for n in PREFIXES:
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(found.distinct, 0, n), pa.scalar("*"), "")
        kinds.append(pc.if_else(pc.greater(length, n), start, pa.scalar(None, pa.string())))
    return rows, [kind.take(pa.array(codes)) for kind in kinds]


def _matches(texts: pa.Array, features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows and the features (places in ``features``) that they hold, each pair once, and how
    many distinct words of the row have the feature."""
    rows, kinds = _features(texts)
    pairs = [np.empty(0, np.int64)]
    for kind in kinds:
        place = pc.fill_null(pc.index_in(kind, value_set=features, skip_nulls=True), -1).to_numpy(zero_copy_only=False)
        hit = place >= 0
        pairs.append(rows[hit] * len(features) + place[hit])
    pair, words = np.unique(np.concatenate(pairs), return_counts=True)
    return *np.divmod(pair, max(1, len(features))), words


def counterfactuals(held: list[dict[int, int]], features: list[str], groups=IDENTITY_GROUPS) -> Counter:
    """What changes where texts name another group: the features (places in ``features``) that the
    text loses and those that it gains, and how often that change occurs. ``held`` has the features
    of each text with the number of its words that have them."""
    names = list(dict.fromkeys(word for group in groups for word in group))
    row, feature, _ = _matches(pa.array(names, pa.string()), pa.array(features, pa.string()))
    of = {name: set(feature[row == i].tolist()) for i, name in enumerate(names)}
    place = {word: i for i, word in enumerate(features)}
    swaps = [(place[word], of[word], of[other]) for group in groups for word in group for other in group if other != word]
    by_name: dict[int, list] = {}
    for name, old, new in swaps:
        by_name.setdefault(name, []).append((old, new))
    changes: Counter = Counter()
    for text in held:
        for name in text.keys() & by_name.keys():
            for old, new in by_name[name]:
                lost = frozenset(f for f in old - new if text[f] == 1)
                changes[lost, frozenset(f for f in new if f not in text)] += 1
    return changes


def telling_features(rows: DataFrame, size: int) -> list[str]:
    """The features of ``text, toxic`` that tell most: those with the highest information gain
    that at least three texts hold."""

    def count(batches):
        for batch in steps(batches, "text"):
            toxic = batch.column("toxic").to_numpy()
            row, kinds = _features(batch.column("text"))
            for kind in kinds:
                coded = kind.dictionary_encode()
                there = pc.is_valid(coded).to_numpy(zero_copy_only=False)
                code = pc.fill_null(coded.indices, 0).to_numpy(zero_copy_only=False)
                pair = np.unique(code[there].astype(np.int64) * len(batch) + row[there])
                feature, text = np.divmod(pair, len(batch))
                n = np.bincount(feature, minlength=len(coded.dictionary))
                bad = np.bincount(feature, toxic[text], minlength=len(coded.dictionary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(n), pa.array(bad)], ["feature", "n", "bad"])

    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    counted = rows.mapInArrow(count, "feature string, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def entropy(part, whole):
        share = (part + 0.5) / (whole + 1.0)
        return -(share * F.log2(share) + (1 - share) * F.log2(1 - share)) * whole

    n, bad = F.col("n"), F.col("bad")
    left = entropy(bad, n) + entropy(F.lit(toxic) - bad, F.lit(total) - n)
    return [r[0] for r in counted.where("n >= 3").orderBy(left, "feature").limit(size).select("feature").collect()]


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of about ``size`` labelled rows of ``docs``. They are picked by their ids and
    labels, so that no text is shuffled. The table is stored."""
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = sample(cut_lineage(known), size, F.col("doc_id"), "toxic")
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def train(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = FEATURES, groups=IDENTITY_GROUPS, indifference: float = 1.0
) -> Classifier:
    """Fit the classifier to a sample of ``doc_id, text, toxic``. ``indifference`` weighs the
    squared difference between the log-odds of a text and of its counterfactual."""
    rows = labelled.where("toxic in (0, 1)").select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "toxic")
    rows = cut_lineage(sample(rows, sample_rows, F.col("doc_id"), "toxic").select("text", F.col("toxic").cast("long").alias("toxic")))
    if rows.select("toxic").distinct().count() < 2:
        return Classifier([], np.empty(0), -np.inf)
    named = [word for group in groups for word in group]
    kept = list(dict.fromkeys([*named, *telling_features(rows, features)]))

    def match(batches):
        for batch in steps(batches, "text"):
            row, feature, words = _matches(batch.column("text"), pa.array(kept))
            ends = np.searchsorted(row, np.arange(len(batch) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (feature, words)]
            yield pa.RecordBatch.from_arrays([*lists, batch.column("toxic")], ["held", "words", "toxic"])

    found = arrow_columns(rows.mapInArrow(match, "held array<int>, words array<int>, toxic long"))
    toxic = found["toxic"].to_numpy().astype(float)
    held = found["held"].to_pylist()
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    feature = np.array([f for x in held for f in x], int)
    changes = counterfactuals([dict(zip(*x)) for x in zip(held, found["words"].to_pylist())], kept, groups)
    times = np.array(list(changes.values()), float)
    changed = [(i, f, sign) for i, change in enumerate(changes) for sign, fs in zip((-1, 1), change) for f in fs]
    swap, moved, sign = np.array(changed, int).reshape(-1, 3).T

    weights, bias, n = np.zeros(len(kept)), np.log(toxic.mean() / (1 - toxic.mean())), len(toxic)
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, 601):  # Adam over the whole sample
        odds = bias + np.bincount(row, weights[feature], n)
        error = 1 / (1 + np.exp(-odds)) - toxic
        slope = np.bincount(feature, error[row], len(kept)) / n + 1e-4 * weights
        apart = 2 * indifference * times * np.bincount(swap, sign * weights[moved], len(times)) / n
        slope += np.bincount(moved, sign * apart[swap], len(kept))
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(kept, weights, float(bias))


def score(docs: DataFrame, classifier: Classifier, out: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic to all columns of ``docs``."""

    def add(batches):
        features = pa.array(classifier.features, pa.string())
        for batch in steps(batches, "text"):
            row, feature, _ = _matches(batch.column("text"), features)
            odds = classifier.bias + np.bincount(row, classifier.weights[feature], batch.num_rows)
            yield batch.append_column(out, pa.array(1 / (1 + np.exp(-odds))))

    texts = docs.drop(out).withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(add, f"{fields}, {out} double")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the documents of ``source_dir``, a fifth of which (by a checksum of the id) the
    classifier doesn't learn from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    found = score(docs, train(labelled_texts(docs.where(~held_out), labels)))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
