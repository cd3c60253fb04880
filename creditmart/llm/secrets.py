"""Passwords, tokens and keys in texts: by pattern, and by a character network for other forms.

Three patterns give the findings that are certain by form. Every other run of 16 or more
characters that keys are made of is a candidate. A convolutional network in numpy reads each
candidate whole, in overlapping windows with the characters around them; the highest score
counts, be it with those characters or without. It is trained on every run of the corpus: those
within findings of the patterns, and the others. Tasks learn from their own runs side by side, and
after each pass go on from the mean of their networks. As the findings of one corpus may all
have one form, random keys of many alphabets join them. In training, half of the runs lose
their context, so that the network learns what keys look like, not only what announces them.
On runs kept out of training, its scores are calibrated to probabilities, and the threshold is
the highest one that still finds 99 % of the keys of each form among them with nothing around
them, as keys stand where no pattern matches.

A null or empty text has no findings, nor has an empty table. Repeated rows each get their own.
Positions are characters, the end excluded. If a corpus has fewer than ten ordinary runs to learn
from, only the patterns are used.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import arrow_columns, spans, steps
from creditmart.session import cut_lineage

#: Kinds of findings by pattern; a match counts if the group named has enough characters.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

BEFORE, INSIDE, AFTER = 16, 32, 4
#: From one window of a long run to the next.
STEP = 16
#: Passes over all runs, the first ones only to find what looks like a key.
PASSES, FIRST_PASSES = 8, 2
#: Steps of a pass over few runs.
LEAST_STEPS = 190
#: Random keys that training adds.
GENERATED_KEYS = 4_000
#: What random keys are made of.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
LEAST_RECALL = 0.99


def by_pattern(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the findings by pattern, by start and then by kind as listed."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str, found: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Runs of characters that keys are made of: those within findings, and the others."""
    known, other = [], []
    for m in CANDIDATE.finditer(text):
        inside = any(start < m.end() and m.start() < end for start, end, _ in found)
        (known if inside else other).append(m.span())
    return known, other


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping parts of a run that windows are made for; together they cover it."""
    return [(at, min(end, at + INSIDE)) for at in range(start, max(start + 1, end - INSIDE + STEP), STEP)]


def windows(text: str, parts: list[tuple[int, int]]) -> np.ndarray:
    """Character codes of parts of runs with their context: a row of fixed width each, 0 where
    nothing is."""
    out = np.zeros((len(parts), BEFORE + INSIDE + AFTER), np.uint8)
    for row, (start, end) in zip(out, parts):
        for place, part in (
            (BEFORE - min(BEFORE, start), text[max(0, start - BEFORE) : start]),
            (BEFORE, text[start:end]),
            (BEFORE + INSIDE, text[end : end + AFTER]),
        ):
            codes = np.frombuffer(part.encode("ascii", "replace"), np.uint8)
            row[place : place + len(codes)] = codes & 127
    return out


def bare(rows: np.ndarray) -> np.ndarray:
    """Windows without their context."""
    out = rows.copy()
    out[:, :BEFORE] = out[:, BEFORE + INSIDE :] = 0
    return out


@dataclass
class Network:
    """Embedding of characters, one layer of filters with the maximum over positions, one unit."""

    characters: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    WIDTH = 4

    @classmethod
    def new(cls, rng: np.random.Generator, depth: int = 8, filters: int = 24) -> Network:
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(normal(128, depth), normal(cls.WIDTH * depth, filters), np.zeros(filters, np.float32), normal(filters), 0.0)

    def packed(self) -> np.ndarray:
        """All that is learned, as one row of numbers."""
        return np.concatenate([x.ravel() for x in (self.characters, self.filters, self.shift, self.weights)] + [[self.bias]]).astype(float)

    def copy(self, values: np.ndarray | None = None) -> Network:
        """A network of the same shape with the :meth:`packed` numbers ``values``, or its own."""
        like = (self.characters, self.filters, self.shift, self.weights)
        parts = np.split(self.packed() if values is None else values, np.cumsum([x.size for x in like]))
        return Network(*(part.reshape(x.shape).astype(np.float32) for part, x in zip(parts, like)), float(parts[-1][0]))

    def _read(self, runs: np.ndarray):
        vectors = self.characters[runs]
        n = runs.shape[1] - self.WIDTH + 1
        patches = np.concatenate([vectors[:, i : i + n] for i in range(self.WIDTH)], axis=2)
        seen = patches @ self.filters + self.shift
        best = seen.argmax(axis=1)
        return patches, best, np.maximum(np.take_along_axis(seen, best[:, None], 1)[:, 0], 0)

    def odds(self, runs: np.ndarray) -> np.ndarray:
        """Raw scores of windows."""
        parts = [self._read(runs[i : i + 2048])[2] @ self.weights + self.bias for i in range(0, len(runs), 2048)]
        return np.concatenate([np.empty(0, np.float32), *parts])

    def highest(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Raw scores of runs whose windows begin at ``starts``: their highest, with context or without."""
        return np.maximum.reduceat(np.maximum(self.odds(rows), self.odds(bare(rows))), starts) if len(starts) else np.empty(0)

    def probability(self, odds: np.ndarray) -> np.ndarray:
        """Calibrated probabilities for raw scores."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * odds + self.scale[1], -50, 50)))

    def learn(self, runs: np.ndarray, secret: np.ndarray, rate: float = 0.1) -> None:
        """One step of gradient descent on windows and their labels."""
        patches, best, top = self._read(runs)
        error = (1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -50, 50))) - secret).astype(np.float32) / len(runs)
        back = error[:, None] * self.weights * (top > 0)
        rows = np.arange(len(runs))[:, None]
        chosen = patches[rows, best]  # the patch that each filter answered to most
        slope = np.einsum("nf,nfd->df", back, chosen)
        to_characters = (back[:, :, None] * self.filters.T).reshape(len(runs), len(self.weights), self.WIDTH, -1)
        held = runs[rows[:, :, None], best[:, :, None] + np.arange(self.WIDTH)]
        np.add.at(self.characters, held, -rate * to_characters)
        self.weights -= rate * (top.T @ error)
        self.bias -= rate * float(error.sum())
        self.filters -= rate * slope
        self.shift -= rate * back.sum(axis=0)


def generated_keys(n: int = GENERATED_KEYS) -> tuple[list[np.ndarray], np.ndarray]:
    """Windows and alphabet numbers of random keys of 20 to 64 characters, short ones more often as they are harder to
    tell, in turn from each alphabet; every third key is cut into groups by dashes."""
    rng = np.random.default_rng(11)
    keys = []
    for i in range(n):
        key = "".join(rng.choice(list(ALPHABETS[i % len(ALPHABETS)]), 20 + int(45 * rng.random() ** 2)))
        if i % 3 == 0:
            group = int(rng.integers(4, 13))
            key = "-".join(key[at : at + group] for at in range(0, len(key), group))
        keys.append(bare(windows(key, pieces(0, len(key)))))
    return keys, np.arange(n) % len(ALPHABETS)


def labelled_runs(docs: DataFrame) -> DataFrame:
    """Every run of the texts, equal ones with equal context once: ``run``, the bytes of its windows, and
    ``secret``, 1 for runs within findings and 0 for others. The table is stored."""

    def gather(batches):
        for batch in steps(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                found = by_pattern(text or "")
                known, other = candidates(text or "", found)
                for run in known:  # what lies beside the finding in its run isn't known to be secret
                    parts = [(s, e) for s, e in pieces(*run) if any(start < e and s < end for start, end, _ in found)]
                    rows.append((windows(text, parts).tobytes(), 1))
                rows += [(windows(text, pieces(*run)).tobytes(), 0) for run in other]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.binary()), pa.array([s for _, s in rows], pa.int32())], ["run", "secret"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return cut_lineage(texts.mapInArrow(gather, "run binary, secret int").distinct())


def unpacked(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all runs, one after another, and how many each run has."""
    width = BEFORE + INSIDE + AFTER
    sizes = pc.binary_length(runs).to_numpy(zero_copy_only=False).astype(np.int64) // width
    return np.frombuffer(b"".join(runs.to_pylist()), np.uint8).reshape(-1, width), sizes


def learn_runs(network: Network, rows: np.ndarray, sizes: np.ndarray, forms: np.ndarray, rng: np.random.Generator) -> None:
    """Learn from each run at least once: ordinary ones (form 0), keys found in texts (1) and random keys (2 and
    above). Each step has as many keys as ordinary runs. Of a run, the window with the highest score counts."""
    ordinary, found, made = (np.flatnonzero(np.minimum(forms, 2) == kind) for kind in (0, 1, 2))
    keys = [group for group in (found, made) if len(group)]
    groups = [(ordinary, 64), *((group, 64 // len(keys)) for group in keys)]  # both kinds of keys count alike
    turns = max(LEAST_STEPS, -(-len(ordinary) // 64), -(-len(found) // 32))
    dealt = [np.concatenate([rng.permutation(group) for _ in range(-(-turns * n // len(group)))])[: turns * n].reshape(turns, n) for group, n in groups]
    starts, secret = np.cumsum(sizes) - sizes, (forms > 0).astype(np.float32)
    for picked in np.concatenate(dealt, axis=1):
        which = spans(starts[picked], sizes[picked])
        run = np.repeat(np.arange(len(picked)), sizes[picked])
        shown = np.where(rng.random(len(picked))[run, None] < 0.5, bare(rows[which]), rows[which])
        if len(shown) > len(picked):
            ranked = np.lexsort((network.odds(shown), run))
            shown = shown[ranked[np.cumsum(sizes[picked]) - 1]]
        network.learn(shown, secret[picked])


def learn_pass(runs: DataFrame, network: Network, keys: list[np.ndarray], turn: int) -> Network:
    """One pass over all ``runs``: each task goes on from ``network`` with its own runs and the random ``keys``,
    and the mean of what the tasks have learned, weighted by their runs, is the new network."""

    def learn(batches):
        own, seen, rng = network.copy(), 0, np.random.default_rng(turn)
        more, sizes = np.concatenate(keys), np.array([len(key) for key in keys])
        for batch in steps(batches, "run"):
            forms = batch.column("secret").to_numpy()
            if forms.all():  # nothing here to tell keys from
                continue
            rows, own_sizes = unpacked(batch.column("run"))
            learn_runs(own, np.concatenate([rows, more]), np.concatenate([own_sizes, sizes]), np.concatenate([forms, np.full(len(keys), 2)]), rng)
            seen += len(forms)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.packed().tobytes()])], ["n", "network"])

    learned = arrow_columns(runs.mapInArrow(learn, "n long, network binary"))  # a row per task
    if not len(learned["n"]):
        return network
    values = np.stack([np.frombuffer(x) for x in learned["network"].to_pylist()])
    return network.copy(np.average(values, axis=0, weights=learned["n"].to_numpy()))


def odds_counts(runs: DataFrame, network: Network, context: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many runs have which raw score, in steps of 0.01: ``secret, odds, n``. Runs are scored with nothing
    around them; with ``context``, ordinary ones get their highest score, with context or without."""

    def score(batches):
        for batch in steps(batches, "run"):
            rows, sizes = unpacked(batch.column("run"))
            starts, secret = np.cumsum(sizes) - sizes, batch.column("secret")
            odds = np.maximum.reduceat(network.odds(bare(rows)), starts)
            if context:
                odds = np.where(secret.to_numpy() == 1, odds, network.highest(rows, starts))
            yield pa.RecordBatch.from_arrays([secret, pa.array(np.floor(np.clip(odds, -50, 50) * 100).astype(np.int64))], ["secret", "odds"])

    table = arrow_columns(runs.mapInArrow(score, "secret int, odds long").groupBy("secret", "odds").agg(F.count("*").alias("n")).orderBy("odds"))
    return table["secret"].to_numpy(), table["odds"].to_numpy() / 100, table["n"].to_numpy()


def lowest(odds: np.ndarray, n: np.ndarray, share: float) -> float:
    """The score that ``share`` of the runs lie below, from ascending scores and their counts."""
    return float(odds[np.searchsorted(np.cumsum(n), int(share * n.sum()), side="right")])


def train(runs: DataFrame, least_recall: float = LEAST_RECALL) -> Network | None:
    """Fit the network to all ``runs`` (see :func:`labelled_runs`) and to random keys, calibrate it and set its
    threshold on the quarter of both that it doesn't learn from. None if there are fewer than ten ordinary runs."""
    if runs.where("secret = 0").count() < 10:
        return None
    keys, alphabets = generated_keys()
    tested = np.arange(len(keys)) // len(ALPHABETS) % 4 == 0
    shown = [key for key, out in zip(keys, tested) if not out]
    kept_out = F.pmod(F.xxhash64("run"), F.lit(4)) == 0
    learned = runs.where(~kept_out)

    def alone(network: Network, which: np.ndarray) -> np.ndarray:
        chosen = [key for key, picked in zip(keys, which) if picked]
        sizes = np.array([len(key) for key in chosen])
        return np.maximum.reduceat(network.odds(np.concatenate(chosen)), np.cumsum(sizes) - sizes)

    network = Network.new(np.random.default_rng(5))
    for turn in range(PASSES):
        if turn == FIRST_PASSES:  # ordinary runs may hold keys that no pattern knows: leave out what looks like one
            secret, odds, n = odds_counts(learned, network)
            limit = float(np.quantile(alone(network, ~tested), 0.1))
            if (secret == 1).any():
                limit = min(limit, lowest(odds[secret == 1], n[secret == 1], 0.1))
            if (odds[secret == 0] < limit).any():
                learned = cut_lineage(clear_runs(learned, network, limit))
            network = Network.new(np.random.default_rng(5))  # and forget them
        network = learn_pass(learned, network, shown, turn)
    secret, odds, n = odds_counts(runs.where(kept_out), network, context=True)
    made = alone(network, tested)
    forms = [(np.sort(made[alphabets[tested] == i]), np.ones((alphabets[tested] == i).sum(), int)) for i in range(len(ALPHABETS))]
    if (secret == 1).any():
        forms.append((odds[secret == 1], n[secret == 1]))
    truth, values, weight = np.append(secret, np.ones(len(made))), np.append(odds, made), np.append(n, np.ones(len(made)))
    a, b = 1.0, 0.0
    for _ in range(500):  # calibration by one-dimensional logistic regression
        error = (1 / (1 + np.exp(-np.clip(a * values + b, -50, 50))) - truth) * weight / weight.sum()
        a, b = a - 0.1 * float((error * values).sum()), b - 0.1 * float(error.sum())
    network.scale = (a, b)
    network.threshold = float(network.probability(np.array(min(lowest(*form, 1 - least_recall) for form in forms))))
    return network


def clear_runs(runs: DataFrame, network: Network, limit: float) -> DataFrame:
    """The runs without those ordinary ones that score ``limit`` or more with nothing around them."""

    def clear(batches):
        for batch in steps(batches, "run"):
            rows, sizes = unpacked(batch.column("run"))
            odds = np.maximum.reduceat(network.odds(bare(rows)), np.cumsum(sizes) - sizes)
            yield batch.filter(pa.array((batch.column("secret").to_numpy() == 1) | (odds < limit)))

    return runs.mapInArrow(clear, "run binary, secret int")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, findings`` of each row of ``docs`` (``doc_id, text``); a finding has ``start``,
    ``end`` and ``kind``, and they are ordered by start and then by kind."""
    network = train(labelled_runs(docs))

    def scan(batches):
        for batch in steps(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            certain = [by_pattern(text) for text in texts]
            more = [candidates(text, found)[1] for text, found in zip(texts, certain)]
            if network:
                parts = [[pieces(*run) for run in runs] for runs in more]
                rows = np.concatenate([windows(text, [p for run in runs for p in run]) for text, runs in zip(texts, parts)])
                sizes = np.array([len(run) for runs in parts for run in runs], np.int64)
                chance = network.probability(network.highest(rows, np.cumsum(sizes) - sizes))
                ends = np.cumsum([len(runs) for runs in more])
                for found, runs, end in zip(certain, more, ends):
                    hits = chance[end - len(runs) : end] >= network.threshold
                    found += [(*run, LEARNED) for run, hit in zip(runs, hits) if hit]
                    found.sort(key=lambda x: x[0])
            rows = [[{"start": s, "end": e, "kind": k} for s, e, k in found] for found in certain]
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "findings"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, f"doc_id {ids}, findings array<struct<start: long, end: long, kind: string>>")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings in the documents of ``source_dir``: numbers by pattern, a digest of those, and all."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    written = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = F.expr(written.format(f"filter(findings, x -> x.kind != '{LEARNED}')"))
    counts = [F.expr(f"cast(size(filter(findings, x -> x.kind = '{kind}')) as long) as n_{kind}") for kind, *_ in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), F.expr(written.format("findings")).alias("spans")
    )
