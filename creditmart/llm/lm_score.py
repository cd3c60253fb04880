"""Log-probabilities of whole texts under a log-bilinear neural language model.

Tokens are words (runs of characters other than ASCII white space, A-Z lower-cased) and one end
token for each text. A token is predicted from the symbol before it, in two steps. A symbol is
one of the most frequent words, the end, or a class of other words with equal last two
characters. First the model predicts the symbol, then, within a class, the word. So every
possible text has a probability, and those of all next tokens sum to one.

Both steps multiply vectors of contexts with vectors of what is predicted, and both are fitted by
noise-contrastive estimation: the model tells observed pairs from pairs with a word drawn by its
frequency alone. Spark counts all pairs of the training documents, and the expected noise
follows from those counts, so nothing is sampled and every pair is learned from. The vectors of
symbols, whose number is fixed, are fitted on the driver. Those of other words grow with the
vocabulary: every word seen at least :data:`OWN_FROM` times has its own, fitted in tasks, each
for some words of one class. Rarer words have their smoothed share of the class.

Tasks multiply all vectors of a class with all contexts to get the sums that make probabilities
of words add up to one. Counts and vectors of frequent words are broadcast in a table of bounded
size; the others are joined.

A null text counts as empty: it has the end token only. Without training documents every
symbol is equally likely. Repeated rows each get their result, and an empty table an empty one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import (
    BatchWords,
    arrow_columns,
    count_words,
    find_words,
    frequent_from,
    hash_words,
    split_words,
    steps,
)
from creditmart.session import cut_lineage

FREQUENT_WORDS = 1500
WORD_CLASSES = 256
#: Words with vectors of their own have been seen this often.
OWN_FROM = 8
#: Words whose vectors one step of a task fits, and words of one task.
WORDS_AT_ONCE, WORDS_OF_TASK = 256, 4096
#: Words in the broadcast table of counts and vectors, some 90 bytes each.
TABLE_WORDS = 500_000
SMOOTHING = 0.1
#: Noise words for each observed one.
NOISE = 50
WIDTH = 32


@dataclass
class Symbols:
    """Frequent words by hash (ascending), then classes of other words, then the end of a text."""

    hashes: np.ndarray
    numbers: np.ndarray
    classes: int

    @property
    def end(self) -> int:
        return len(self.hashes) + self.classes

    def of(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word."""
        places = find_words(self.hashes, hashes)
        endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
        classes = np.array([zlib.crc32(x.encode()) % self.classes for x in endings.dictionary.to_pylist()], np.int64)
        other = len(self.hashes) + classes[endings.indices.to_numpy(zero_copy_only=False)]
        return np.where(places >= 0, self.numbers[places] if len(self.numbers) else 0, other)


def _in_turn(found: BatchWords, symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a batch, ends included: its row, its symbol and the symbol before it.
    A text begins after an end."""
    bounds = found.bounds()
    rows = np.concatenate([found.rows, np.arange(found.n_rows)])
    order = np.argsort(rows, kind="stable")
    now = np.concatenate([symbols[found.codes], np.full(found.n_rows, end)])[order]
    before = np.roll(now, 1)
    if len(before):
        before[bounds[:-1] + np.arange(found.n_rows)] = end
    return rows[order], now, before


def _contrast(score: np.ndarray, seen: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """How far each score should fall: the slope of the contrastive loss, for scores relative to
    the noise. ``seen`` holds how often a pair is observed, ``drawn`` that and its noise."""
    slope = np.exp(np.minimum(-score, 30))  # beyond it a pair is surely noise
    slope *= NOISE
    slope += 1
    np.divide(drawn, slope, out=slope)
    slope -= seen
    return slope


class _Adam:
    """Steps down a slope, scaled for each value by the slopes seen so far."""

    def __init__(self, *values: np.ndarray):
        self.values, self.n = values, 0
        self.means, self.squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, rate: float, *slopes: np.ndarray) -> None:
        self.n += 1
        for value, mean, square, slope in zip(self.values, self.means, self.squares, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**self.n)) / (np.sqrt(square / (1 - 0.99**self.n)) + 1e-8)


def fit_vectors(
    before: np.ndarray, now: np.ndarray, n: np.ndarray, symbols: int, width: int = WIDTH, rounds: int = 400
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of symbols as contexts and as predictions, and biases, that tell the observed pairs
    (``before, now``, seen ``n`` times) from noise. Each step takes all pairs in."""
    rng = np.random.default_rng(11)
    share = np.bincount(now, n, symbols) + SMOOTHING
    share = (share / share.sum()).astype(np.float32)
    context = rng.normal(0, 0.1, (symbols, width)).astype(np.float32)
    target = rng.normal(0, 0.1, (symbols, width)).astype(np.float32)
    more = np.zeros(symbols, np.float32)
    if not len(n):
        return np.zeros_like(context), target, np.log(share)
    seen = np.zeros((symbols, symbols), np.float32)
    seen[before, now] = n / n.sum()
    drawn = seen + NOISE * seen.sum(axis=1, keepdims=True) * share
    fit = _Adam(context, target, more)
    for step in range(rounds):
        error = _contrast(context @ target.T + more, seen, drawn)
        fit.step(0.03 * (1 - step / rounds), error @ target, error.T @ context, error.sum(axis=0))
    return context, target, np.log(share) + more


def curvature(context: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each class, by the ``usual`` shares of contexts before its words: how curved the loss is
    along its main axes, and those axes."""
    with_bias = np.hstack([context, np.ones((len(context), 1), np.float32)])
    curve, axes = np.linalg.eigh(np.stack([(with_bias * shares[:, None]).T @ with_bias for shares in usual]))
    return np.maximum(curve, 0), axes


def fit_words(
    context: np.ndarray, usual: np.ndarray, curve: np.ndarray, axes: np.ndarray, seen: np.ndarray, rounds: int = 12, hold: float = 2.0
) -> np.ndarray:
    """Vectors (rows) of words of one class, the last entry a bias, that tell after which contexts
    a word is likelier than its share of the class. ``seen`` holds how often each word (row) follows
    each context, ``usual`` the share of each context before words of the class. ``hold`` draws
    vectors to zero, the more so the rarer a word is. Steps follow the axes of :func:`curvature`, so
    that few are enough."""
    hold = hold / seen.sum(axis=1, keepdims=True)
    seen = seen / seen.sum(axis=1, keepdims=True)
    drawn = seen + NOISE * usual
    turned = context @ axes[:-1] + axes[-1]
    vectors = np.zeros((len(seen), len(curve)), np.float32)
    move = np.zeros_like(vectors)
    for _ in range(rounds):
        slope = _contrast(vectors @ turned.T, seen, drawn) @ turned + hold * vectors
        step = slope / (curve + hold)
        length = np.sqrt((step * slope).sum(axis=1, keepdims=True))
        move = 0.5 * move + 0.4 * step / (1 + length)
        vectors -= move
    return (vectors @ axes.T).astype(np.float16)


def lift(vectors: np.ndarray, context: np.ndarray) -> np.ndarray:
    """By how much (natural logarithm) words are likelier after contexts than by their share, row by row."""
    return np.einsum("ij,ij->i", vectors[:, :-1].astype(np.float32), context) + vectors[:, -1]


def log_probabilities(context: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Base-10 log-probability of each symbol (column) after each symbol (row)."""
    scores = context @ target.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def _word_vectors(learned: DataFrame, symbols: Symbols, context: np.ndarray, usual: np.ndarray) -> DataFrame:
    """For words of classes seen at least :data:`OWN_FROM` times: ``word, n, vector``, the last as
    half-precision bytes. Rows without a word hold, for some words of a ``class``, what their
    vectors add to the class's total after each context: ``total``."""

    def contexts(batches):
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"))
            of = symbols.of(found.distinct, hash_words(found.distinct))
            _, now, before = _in_turn(found, of, symbols.end)
            # The end token of a text comes last, so leaving it out gives the words' order again.
            words = np.ones(len(now), bool)
            words[found.bounds()[1:] + np.arange(found.n_rows)] = False
            before, classed = before[words], of[found.codes] >= len(symbols.hashes)
            pair, n = np.unique(found.codes[classed].astype(np.int64) * len(context) + before[classed], return_counts=True)
            code, before = np.divmod(pair, len(context))
            columns = [found.distinct.take(pa.array(code)), pa.array(before.astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "before", "n"])

    pairs = learned.select("text").mapInArrow(contexts, "word string, before int, n long").groupBy("word", "before").agg(F.sum("n").alias("n"))
    words = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("seen"))
    words = cut_lineage(words.where(F.col("n") >= OWN_FROM).withColumn("class", _word_class(symbols.classes)))
    curve, axes = curvature(context, usual)
    largest = words.groupBy("class").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64("word"), F.lit(1 + largest // WORDS_OF_TASK))

    def fit(key, table):
        number = key[0].as_py()
        total, done = np.zeros(len(context)), []
        for start in range(0, len(table), WORDS_AT_ONCE):
            some = table.slice(start, WORDS_AT_ONCE).combine_chunks()
            lists = some.column("seen").chunk(0)
            rows, pairs = np.repeat(np.arange(len(some)), pc.list_value_length(lists).to_numpy()), lists.flatten()
            seen = np.zeros((len(some), len(context)), np.float32)
            seen[rows, pairs.field("before").to_numpy()] = pairs.field("n").to_numpy()
            vectors = fit_words(context, usual[number], curve[number], axes[number], seen)
            single = vectors.astype(np.float32)
            likelier = np.expm1(single[:, :-1] @ context.T + single[:, -1:])
            total += (some.column("n").to_numpy() + SMOOTHING) @ likelier
            done += [v.tobytes() for v in vectors]
        none = pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary())
        names, kinds = ["word", "n", "vector", "class", "total"], (pa.int32(), pa.list_(pa.float64()))
        fitted = pa.table([table.column("word"), table.column("n"), pa.array(done, pa.binary()), *(pa.nulls(len(table), k) for k in kinds)], names)
        return pa.concat_tables([fitted, pa.table([*none, pa.array([number], kinds[0]), pa.array([total], kinds[1])], names)])

    return words.groupBy("class", part.alias("part")).applyInArrow(fit, "word string, n long, vector binary, class int, total array<double>")


def _word_class(classes: int) -> Column:
    """The class of ``word``, as :meth:`Symbols.of` numbers them."""
    return F.expr(f"crc32(encode(right(word, 2), 'UTF-8')) % {classes}").cast("int")


def score_texts(docs: DataFrame, training: Column, frequent_words: int = FREQUENT_WORDS, classes: int = WORD_CLASSES, table_words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of each row of ``docs``
    (``doc_id, text``), learning from the rows for which ``training`` holds. ``score`` is the
    model's log10-probability of the text; ``base_score`` that of single tokens by their smoothed
    counts; ``n_known`` counts tokens that occur in training."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    counts = cut_lineage(count_words(learned))
    n_docs = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_docs, distinct + bool(n_docs)
    base_all = float(np.log10(total + SMOOTHING * (distinct + 1)))

    frequent = arrow_columns(counts.orderBy(F.desc("n"), "word").limit(frequent_words).select(F.xxhash64("word").alias("hash"), "n"))
    hashes, frequent_n = frequent["hash"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(hashes)
    symbols = Symbols(hashes[order], np.arange(len(hashes)), classes)
    n_symbols = symbols.end + 1

    top = spark.createDataFrame([(int(h),) for h in hashes.view(np.int64)], "hash long")
    rarer = counts.withColumn("hash", F.xxhash64("word")).join(F.broadcast(top), "hash", "left_anti").drop("hash")
    in_class = {r[0]: r[1] for r in rarer.groupBy(_word_class(classes)).agg(F.sum(F.col("n") + SMOOTHING)).collect()}

    def pairs(batches):
        seen = np.zeros(n_symbols * n_symbols, np.int32)
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"))
            _, now, before = _in_turn(found, symbols.of(found.distinct, hash_words(found.distinct)), symbols.end)
            which, n = np.unique(before * n_symbols + now, return_counts=True)
            seen[which] += n.astype(np.int32)
        which = np.flatnonzero(seen)
        for start in range(0, len(which), 100_000):
            part = which[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part])], ["pair", "n"])

    seen = arrow_columns(learned.select("text").mapInArrow(pairs, "pair int, n int").groupBy("pair").agg(F.sum("n").alias("n")))
    before, now, n = *np.divmod(seen["pair"].to_numpy(), n_symbols), seen["n"].to_numpy()
    context, target, bias = fit_vectors(before, now, n, n_symbols)

    own = now >= len(hashes)
    usual = np.zeros((classes + 1, n_symbols), np.float32)
    usual[now[own] - len(hashes), before[own]] = n[own]
    usual /= np.maximum(usual.sum(axis=1, keepdims=True), 1)
    fitted = cut_lineage(_word_vectors(learned, symbols, context, usual))
    # What all words of a class come to after each context, an unseen one among them.
    class_all = np.full((classes, n_symbols), SMOOTHING)
    class_all += np.array([in_class.get(i, 0.0) for i in range(classes)])[:, None]
    sums = fitted.where("word is null").select("class", F.posexplode("total").alias("before", "more"))
    sums = arrow_columns(sums.groupBy("class", "before").agg(F.sum("more").alias("more")))
    class_all[sums["class"].to_numpy(), sums["before"].to_numpy()] += sums["more"].to_numpy()
    class_all = np.log10(class_all).astype(np.float32)

    plain = rarer.where(F.col("n") < OWN_FROM).select("word", "n", F.lit(None).cast("binary").alias("vector"))
    words = fitted.where("word is not null").select("word", "n", "vector").unionByName(plain)
    least = frequent_from(words, F.lit(1), table_words)
    known = arrow_columns(words.where(F.col("n") >= least).select(F.xxhash64("word").alias("hash"), "n", "vector"))
    # The table holds the frequent words in any case. Those without a vector share one of zeros.
    has_vector = np.append(known["vector"].is_valid().to_numpy(), np.zeros(len(hashes), bool))
    vectors = np.frombuffer(b"".join(known["vector"].drop_null().to_pylist()) + bytes(2 * (WIDTH + 1)), np.float16)
    which = np.where(has_vector, np.cumsum(has_vector) - 1, has_vector.sum()).astype(np.int32)
    table = np.concatenate([known["hash"].to_numpy().view(np.uint64), hashes])
    table, places = np.unique(table, return_index=True)
    n = np.concatenate([known["n"].to_numpy(), frequent_n])[places]
    shared = spark.sparkContext.broadcast((table, n, which[places], vectors.reshape(-1, WIDTH + 1)))

    def score(batches):
        table, n, which, vectors = shared.value
        after = log_probabilities(context, target, bias)
        share = np.log10(n + SMOOTHING)
        for batch in steps(batches, "text"):
            found = split_words(batch.column("text"))
            hashes = hash_words(found.distinct)
            symbol, places = symbols.of(found.distinct, hashes), find_words(table, hashes)
            rows, now, before = _in_turn(found, symbol, symbols.end)
            size = len(batch)
            model = np.bincount(rows, after[before, now], size)
            own = np.where(places >= 0, share[places] if len(share) else 0.0, 0.0)
            # Words of a class: less the class's total here, plus their own share and lift.
            words = np.ones(len(now), bool)
            words[found.bounds()[1:] + np.arange(size)] = False
            before, place = before[words], places[found.codes]
            classed = np.flatnonzero(symbol[found.codes] >= len(symbols.hashes))
            for start in range(0, len(classed), 100_000):
                some = classed[start : start + 100_000]
                inner = own[found.codes[some]] - class_all[symbol[found.codes[some]] - len(symbols.hashes), before[some]]
                lifted = np.flatnonzero(place[some] >= 0)
                inner[lifted] += lift(vectors[which[place[some[lifted]]]], context[before[some[lifted]]]) / np.log(10)
                model += np.bincount(found.rows[some], inner, size)
            rare = place < 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(found.rows[rare], minlength=size))])
            left = pa.StructArray.from_arrays(
                [found.distinct.take(pa.array(found.codes[rare])), pa.array(before[rare].astype(np.int32))], ["word", "before"]
            )
            n_words = np.bincount(found.rows, minlength=size)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(n_words + 1),
                "n_known": pa.array(n_words - np.diff(ends) + bool(n_docs)),
                "own": pa.array(np.bincount(found.rows, own[found.codes], size) + np.log10(n_docs + SMOOTHING)),
                "model": pa.array(model),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def lifts(batches):
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float16).reshape(-1, WIDTH + 1)
            more = lift(vectors, context[batch.column("before").to_numpy()]) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(more.astype(np.float64))], ["row", "lift"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    sums = texts.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {ids}, n_tokens long, n_known long, own double, model double, rare array<struct<word: string, before: int>>",
    )
    sums = cut_lineage(sums.withColumn("row", F.monotonically_increasing_id()))
    rare = sums.select("row", F.explode("rare").alias("x")).select("row", "x.word", "x.before")
    shares = (
        rare.join(words.where(F.col("n") < least).select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"))
    )
    if least > OWN_FROM:  # the table has no room for all words with vectors
        joined = rare.join(words.where(F.col("n").between(OWN_FROM, least - 1)), "word").select("row", "before", "vector")
        lifted = joined.mapInArrow(lifts, "row long, lift double").groupBy("row").agg(F.sum("lift").alias("lift"))
        shares = shares.join(lifted, "row", "left")
    else:
        shares = shares.withColumn("lift", F.lit(0.0))
    more = F.coalesce("more", F.lit(0.0))
    return sums.join(shares, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") + more - F.col("n_tokens") * F.lit(base_all)).alias("base_score"),
        (F.col("model") + more + F.coalesce("lift", F.lit(0.0))).alias("score"),
    )


def lm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the documents of ``source_dir``, a tenth of which (by a checksum of the id) the
    model doesn't learn from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
