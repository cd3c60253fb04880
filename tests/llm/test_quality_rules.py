"""Quality verdicts, compared with counts and Jensen-Shannon distances in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from creditmart.llm.quality_rules import CLASSES, COMMON_SHARE, text_profiles, with_verdicts

#: Made-up languages: frequent short words among rarer ones.
SPEECH = {"aa": ["da", "lo", "mi", "tu"], "bb": ["et", "un", "oc"]}


def say(rng: random.Random, language: str, n: int) -> str:
    often = SPEECH[language]
    words = [rng.choice(often) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", ".", ",", "\n"]) for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(say(rng, language, rng.randint(55, 300)), language) for language in SPEECH for _ in range(40)]
    texts += [(say(rng, "aa", 20_000), "aa"), (None, "aa"), ("", "bb"), (" \n\t", "bb"), ("da", "aa")]
    texts += [("x y z x y z " * 40, "aa"), ("one two\n\none two\n one two\none two\n" * 30, None), ("a b c a b c", "aa")]
    texts += [(say(rng, "aa", 90).upper() + " ## $$", "aa"), (" | ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(90)), "bb")]
    texts += [(" ".join(w + "%%&&##**" for w in say(rng, "bb", 90).split()), "bb"), (say(rng, "aa", 90), "zz"), (say(rng, "aa", 90), None)]
    return [(i, text, language) for i, (text, language) in enumerate(texts)] + [(0, *texts[0])]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def distance(p: list[float], q: list[float]) -> float:
    p, q = [*p, max(1 - sum(p), 0)], [*q, max(1 - sum(q), 0)]
    part = lambda a, b: a * math.log2(a / ((a + b) / 2)) if a > 0 else 0
    return math.sqrt(max(sum(part(a, b) + part(b, a) for a, b in zip(p, q)) / 2, 0))


def test_profiles_and_verdicts(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, lang string, profile int").repartition(3)
    got = with_verdicts(text_profiles(docs)).collect()
    assert len(got) == len(rows)
    words = {c: Counter(w.lower() for _, t, l in rows if l == c for w in (t or "").split()) for c in SPEECH}
    shares = {c: {w: n / found.total() for w, n in found.items() if n >= COMMON_SHARE * found.total()} for c, found in words.items()}
    classes = {"upper": "[A-Z]", "digit": "[0-9]", "mark": r"[.,;:!?'\"()\-]", "symbol": r"[#*$%&|<>]", "other": "[^\\s\\w.,;:!?'\"()\\-#*$%&|<>]"}
    assert list(classes) == list(CLASSES)
    spread = lambda text: [*(len(re.findall(c, text)) / max(len(text), 1) for c in classes.values()), len(re.findall(r"\s", text)) / max(len(text), 1)]
    usual = {c: spread("".join(t or "" for _, t, l in rows if l == c)) for c in SPEECH}
    by_id = {i: (text, language) for i, text, language in rows}
    for r in got:
        text, language = by_id[r.doc_id]
        p = r.profile
        assert (p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (p.n_words < 50 or 100 * p.n_repeat_words > 50 * p.n_words)
        if language not in SPEECH:
            assert p.character_distance is None and p.word_distance is None and r.kept == (not r.base_failed)
            continue
        own = Counter((text or "").lower().split())
        common = shares[language]
        want = distance([own[w] / max(own.total(), 1) for w in common], list(common.values()))
        assert p.word_distance == pytest.approx(want, abs=1e-6)
        assert p.character_distance == pytest.approx(distance(spread(text or ""), usual[language]), abs=1e-6)
    kept = {r.doc_id for r in got if r.kept}
    assert kept >= set(range(81)) and not kept & set(range(81, 91)) - {87}


def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert with_verdicts(text_profiles(docs.limit(0))).count() == 0
    nothing = spark.createDataFrame([(None, None, None)], "doc_id long, text string, lang string")
    assert [(r.base_failed, r.kept) for r in with_verdicts(text_profiles(nothing)).collect()] == [(True, False)]
