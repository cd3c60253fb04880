"""Periodic runs of words, compared with a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from creditmart.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by trying each period from each word on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_row(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (
        len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
        sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)),
    )


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_short_sequences(letters):
    rng = random.Random(letters)
    for _ in range(400):
        base = [rng.randrange(letters) for _ in range(rng.randint(0, 12))]
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 9))] + base * rng.randint(0, 9) + [rng.randrange(letters) for _ in range(9)]
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_documents_of_every_kind(spark):
    rng = random.Random(1)
    said = lambda n: [rng.choice(["la", "lo", "li", "LA", "ö", " "]) for _ in range(n)]
    texts = [" ".join(said(rng.randint(0, 60)) + said(rng.randint(1, 9)) * rng.randint(1, 30)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "a\x0ba\x0ca\ra a\x1fa a", texts[0], texts[0]]
    texts += [" ".join([f"w{i}" for i in range(211)] * 31)]  # a long text with one long period
    rows = [(i, text, -1) for i, text in enumerate(texts)] + [(None, "x y x y x y x y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")  # a column named as a result
    got = {r.doc_id: tuple(r)[1:8] for r in run_digests(docs).collect()}
    assert got == {i: plain_row(text) for i, text, _ in rows}
    kept = periodic_runs(docs)
    assert kept.columns == ["doc_id", "text", "n_words", "runs", "collapsed"] and kept.count() == len(rows)
    assert run_digests(docs.limit(0)).count() == 0
