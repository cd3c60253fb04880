"""Passages that repeat one stretch of words over and over, found with a dictionary of basic factors.

A run is a longest possible stretch of words in which words a fixed distance apart, its period,
are the same, and which holds the period several times. Every factor whose length is a power of
two gets a number, equal for equal factors, made from the numbers of its two halves. Inside a run
the factors at least as long as the period return exactly one period later, so their successors
form an arithmetic progression: it proposes the period, and its neighbours with the same distance
extend it to the whole run. Each period is read off the shortest factors that cover it, so no run
is found twice. A text of n words takes O(n log² n) steps, however it repeats.

Texts are handled where they lie, some megabytes at a time, and nothing is shuffled; a longer text
is a step of its own and is read whole. A null text counts as empty: it has no words and no runs.
Repeated rows are handled each. A column that has the name of a result is replaced. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.llm.words import split_words, steps

#: How many times a run holds its period at least, and how many words it has at least.
MIN_EXPONENT, MIN_WORDS = 4, 6

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs in a sequence of word numbers: rows of start, length and smallest period, by start, then
    period. ``min_exponent`` is 3 or more, so that a run outlasts the factors that reveal it."""
    if min_exponent < 3:
        raise ValueError("a run has to hold its period three times or more")
    found = [np.empty((0, 3), np.int64)]
    places, names, width = np.arange(len(words)), words.astype(np.int64), 1
    while len(places) > 1:
        order = np.argsort(names, kind="stable")  # equal factors side by side, in text order
        places, names = places[order], names[order]
        again = names[1:] == names[:-1]
        found.append(_runs_of_width(places, again, width, min_exponent, min_words))
        # Only factors that occur again can be halves of longer ones that do.
        repeated = np.append(again, False) | np.insert(again, 0, False)
        numbers = np.full(len(words), -1)
        numbers[places[repeated]] = np.insert(np.cumsum(~again), 0, 0)[repeated]
        places = np.flatnonzero(numbers[: max(len(words) - width, 0)] >= 0)
        places = places[numbers[places + width] >= 0]
        names = numbers[places] * len(words) + numbers[places + width]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_width(places: np.ndarray, again: np.ndarray, width: int, min_exponent: int, min_words: int) -> np.ndarray:
    """Runs whose period is at most ``width``, but more than half of it, from the places of equal
    factors of that width."""
    distance = places[1:] - places[:-1]
    near = again & (distance <= width) & (2 * distance > width)
    starts, periods = places[:-1][near], distance[near]
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(periods) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    lengths = starts[last] + width + periods[last] - starts[first]
    runs = np.stack([starts[first], lengths, periods[first]], axis=1)
    return runs[lengths >= np.maximum(min_words, min_exponent * periods[first])]


def periodic_runs(
    docs: DataFrame, text_col: str = "text", min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``: the text's words joined by one space, without those that a run repeats after its
    first period."""
    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    carried = [field for field in docs.schema if field.name not in added.names]

    def search(batches):
        for batch in steps(batches, text_col):
            found = split_words(batch.column(text_col), lower=False)
            bounds = found.bounds()
            # Numbers of their own for each text's words: no factor recurs in another text.
            runs = find_runs(found.rows.astype(np.int64) * len(found.distinct) + found.codes, min_exponent, min_words)
            change = np.zeros(len(found.codes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            words = found.distinct.take(pa.array(found.codes[kept]))
            text_of_run = found.rows[runs[:, 0]]
            fields = [runs[:, 0] - bounds[text_of_run], runs[:, 1], runs[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUN_TYPE))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(field.name) for field in carried),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(_offsets(text_of_run, found.n_rows), spans),
                    pc.binary_join(pa.ListArray.from_arrays(_offsets(found.rows[kept], found.n_rows), words), " "),
                ],
                [field.name for field in carried] + added.names,
            )

    return docs.mapInArrow(search, StructType([*carried, *added]))


def _offsets(rows: np.ndarray, n_rows: int) -> pa.Array:
    """Where the items of each row start and end, for items in row order."""
    return pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs its text has, the one that holds its period most often (ties: the
    first, then the shortest period), and SHA-256 digests of all runs and of the text without them.

    The four columns of the strongest run are null where there is none.
    """
    found = periodic_runs(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    # The quotients of two whole numbers below 2^26 are equal as doubles only if they are equal.
    strength = F.array_max(
        F.transform(
            "runs",
            lambda run: F.struct(
                (run.length / run.period).alias("exponent"),
                (-run.start).alias("start"),
                (-run.period).alias("period"),
                run.length.alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("_best", strength).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
        "n_words",
    )
