"""License notices in texts, by an exact set-similarity join with templates.

A template is a phrase or the opening of a license. A text block (a run of words a quarter longer
than the template) matches when it holds at least 80 % of the template's distinct words.
Spark first counts the templates' words in all texts. With words ordered from rare to frequent,
a matching block has to hold one of the template's few rarest words (prefix filter); from
there, only words near enough to share a block count (length and positional filter). So
frequent words never bring up a block, and no matching block is missed.

Every matching block counts, so a notice that offers two licenses gets both labels. Only where one
template nearly contains the words of another (GPL and LGPL), and both match on the same words of
the text, the one that matches less is dropped.

Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. A null text
counts as empty: no words, no labels and a score of 0.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import split_words, steps

CONTAINMENT = 0.8

#: Short notices, whose words have to stand in this order, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Wording that licenses and their notices are known by, and their labels.
TEMPLATES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under the gnu general public license", "gpl"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("creative commons attribution noncommercial license", "cc-by-nc"),
    ("creative commons attribution sharealike license", "cc-by-sa"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("dedicated to the public domain under cc0", "cc0"),
)


def license_words(texts: pa.Array):
    """Words of texts as licenses are compared by."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    return split_words(pc.replace_substring_regex(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), lower=False)


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of the given words occurs in all texts."""

    def count(batches):
        for batch in steps(batches, "text"):
            found = license_words(batch.column("text"))
            asked = np.flatnonzero(pc.is_in(found.distinct, value_set=pa.array(words)).to_numpy(zero_copy_only=False))
            n = np.bincount(found.codes, minlength=len(found.distinct))[asked]
            yield pa.RecordBatch.from_arrays([found.distinct.take(pa.array(asked)), pa.array(n)], ["word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return dict.fromkeys(words, 0) | {word: n for word, n in rows}


class Template:
    """A wording with the rarest of its words, one of which every matching block holds."""

    def __init__(self, wording: str, label: str, ordered: bool, frequency: dict[str, int], containment: float):
        self.words, self.label, self.ordered = wording.split(), label, ordered
        self.own = set(self.words)
        distinct = sorted(self.own, key=lambda w: (frequency[w], w))
        self.size, self.least = len(distinct), ceil(containment * len(distinct) - 1e-9)
        self.rare = distinct[: self.size - self.least + 1]
        self.block = ceil(len(self.words) / containment - 1e-9)

    def places(self, held: dict[int, str], at: int) -> list[int]:
        """Where the phrase stands around the rare word at position ``at``; ``held`` has the
        positions of all templates' words in a text."""
        starts = [at - i for i, word in enumerate(self.words) if word == held[at]]
        return [s for s in starts if all(held.get(s + i) == word for i, word in enumerate(self.words))]

    def blocks(self, held: dict[int, str], ats: list[int]) -> dict[int, set[int]]:
        """The matching blocks around rare words at positions ``ats``: where each starts, and the
        positions of the template's words in it."""
        found: dict[int, set[int]] = {}
        for at in ats:
            near = [p for p in range(at - self.block + 1, at + self.block) if held.get(p) in self.own]
            if len({held[p] for p in near}) < self.least:
                continue
            for start in near:
                if start <= at and start not in found:
                    inside = {p for p in near if start <= p < start + self.block}
                    if len({held[p] for p in inside}) >= self.least:
                        found[start] = inside
        return found

    def nearly_in(self, other: Template) -> bool:
        """Whether the other template, of another label, holds nearly all words of this one."""
        return self.label != other.label and len(self.own & other.own) >= self.least


def labelled_blocks(held: dict[int, str], found: list[tuple[Template, dict[int, set[int]]]], containment: float) -> dict[str, float]:
    """Labels of matching blocks, with the largest share of their template that a block holds."""

    def match(template: Template, places: set[int]) -> tuple[float, int]:
        n = len({held[p] for p in places})
        return n / template.size, n

    best: dict[str, float] = {}
    for template, blocks in found:
        alike = [(other, others) for other, others in found if template.nearly_in(other)]
        for start, places in blocks.items():
            own = match(template, places)
            better = (
                match(other, others[s]) > own and len(places & others[s]) >= containment * len(places)
                for other, others in alike
                for s in range(start - other.block + 1, start + template.block)
                if s in others
            )
            if own[0] > best.get(template.label, 0.0) and not any(better):
                best[template.label] = own[0]
    return best


def find_licenses(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``): ``n_words``; ``phrases``, an array of the places
    (first word, from 0, and label) where a phrase stands; ``blocks``, the labels of blocks
    with the largest share of their template that they hold."""
    wordings = [*((w, label, True) for w, label in phrases), *((w, label, False) for w, label in templates)]
    vocabulary = sorted({word for wording, *_ in wordings for word in wording.split()})
    frequency = word_frequencies(docs, vocabulary)
    sought = [Template(*wording, frequency, containment) for wording in wordings]

    def match(batches):
        for batch in steps(batches, "text"):
            found = license_words(batch.column("text"))
            place = pc.fill_null(pc.index_in(found.distinct, value_set=pa.array(vocabulary)), -1).to_numpy(zero_copy_only=False)
            rare = np.isin(place, [vocabulary.index(w) for t in sought for w in t.rare])
            bounds, word = found.bounds(), place[found.codes]
            phrases, blocks = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for row in np.unique(found.rows[rare[found.codes]]).tolist():
                own = word[bounds[row] : bounds[row + 1]]
                held = {p: vocabulary[own[p]] for p in np.flatnonzero(own >= 0).tolist()}
                by_word: dict[str, list[int]] = {}
                for p, w in held.items():
                    by_word.setdefault(w, []).append(p)
                matching = []
                for template in sought:
                    ats = [p for w in template.rare for p in by_word.get(w, ())]
                    if template.ordered:
                        starts = {s for at in ats for s in template.places(held, at)}
                        phrases[row] += [{"word": s, "label": template.label} for s in sorted(starts)]
                        matching.append((template, {s: set(range(s, s + len(template.words))) for s in starts}))
                    else:
                        matching.append((template, template.blocks(held, ats)))
                best = labelled_blocks(held, matching, containment)
                blocks[row] = [{"label": label, "share": share} for label, share in sorted(best.items())]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "phrases": pa.array(phrases, pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))),
                "blocks": pa.array(blocks, pa.list_(pa.struct({"label": pa.string(), "share": pa.float64()}))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = "phrases array<struct<word: long, label: string>>, blocks array<struct<label: string, share: double>>"
    return texts.mapInArrow(match, f"doc_id {ids}, n_words long, {kinds}")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases and labels of licenses in the documents of ``source_dir``."""
    found = find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.col("blocks.label")).alias("labels"),
        F.coalesce(F.array_max("blocks.share"), F.lit(0.0)).alias("score"),
    )
