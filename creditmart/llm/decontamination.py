"""Passages of a benchmark in a corpus, also where they were edited slightly.

An item of n bytes that stands in a text with at most k edits shares at least
n - 9 - 10 k of its 10-byte grams with it (the q-gram lemma), and the shared grams lie on
diagonals (position in the text less position in the item) at most k apart. So shared grams
are counted in overlapping bands of diagonals, bands that reach the bound are kept, and each is
verified by aligning the item within the band. The budget is one edit for every 20 bytes.

Texts are compared with A-Z lower-cased; other changes, white space too, are edits. The items are
broadcast in slices of bounded size, each of which meets all texts. Items under 10 bytes are too
short to tell and are left out, as are null items; a null text holds nothing. Grams that repeat,
as in ruled lines, are counted a bounded number at a time. Very long texts are searched whole,
repeated rows each, and an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import arrow_columns, spans, steps

GRAM = 10
BYTES_AN_EDIT = 20
#: Bytes of items that are broadcast at a time.
SLICE_BYTES = 4 << 20
#: Shared grams that are held at a time.
HITS_AT_ONCE = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the gram at each position of a byte array."""
    size = max(0, len(data) - GRAM + 1)
    if not size:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    first = np.ndarray(size, "<u8", data, 0, (1,))
    last = np.ndarray(size, "<u8", data, GRAM - 8, (1,))
    mixed = first * _FACTOR
    mixed ^= mixed >> np.uint64(31)
    return (mixed + last) * _FACTOR


def _add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``keys`` and the sum of ``n`` over each."""
    order = np.lexsort(keys)
    keys, n = keys[:, order], n[order]
    new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if len(n) else order
    return keys[:, new], np.add.reduceat(n, new) if len(n) else n


def align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.
    The alignment keeps to the diagonals 0 to ``width - 1``."""
    far, step = len(item) + len(text) + 1, np.arange(width)
    padded = np.full(len(item) + width, -1, np.int16)
    padded[: min(len(text), len(padded))] = text[: len(padded)]
    outside = len(text) - step
    costs = np.where(outside >= 0, 0, far)
    for i, byte in enumerate(item):
        changed = costs + (padded[i : i + width] != byte)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - step) + step
        costs = np.where(outside >= i + 1, costs, far)
    best = int(costs.argmin())
    return int(costs[best]), len(item) + best


class Passages:
    """Items with the places of their grams, to be searched for in many texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [np.frombuffer(t.encode().lower(), np.uint8) for _, t in items]
        self.edits = np.array([len(t) // BYTES_AN_EDIT for t in self.texts], np.int64)
        self.least = np.array([len(t) - GRAM + 1 for t in self.texts], np.int64) - GRAM * self.edits
        grams = [_grams(t) for t in self.texts]
        sizes = [len(g) for g in grams]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes])[order]
        self.hashes, self.start, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows ``text, item, first diagonal`` of the bands that share enough grams with an item."""
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        found = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        real = self.hashes[found] == grams[at]
        at, found = at[real], found[real]
        bands, shared = np.empty((3, 0), np.int64), np.empty(0, np.int64)
        ends = np.cumsum(self.count[found])
        start = 0
        while start < len(at):
            held = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, held + HITS_AT_ONCE, side="right")))
            more = self._bands(at[start:stop], found[start:stop], bounds)
            bands, shared = _add_up(np.hstack([bands, more[0]]), np.append(shared, more[1]))
            start = stop
        row, item, band = bands[:, shared >= self.least[bands[1]]]
        return np.stack([row, item, band * (self.edits[item] + 1)], axis=1)

    def _bands(self, at: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals (text, item, band) with the grams they share, for grams ``found`` ``at`` places."""
        hits = spans(self.start[found], self.count[found])
        at = np.repeat(at, self.count[found])
        item, row = self.item[hits], np.searchsorted(bounds, at, side="right") - 1
        inside = at + GRAM <= bounds[row + 1]
        at, hits, item, row = at[inside], hits[inside], item[inside], row[inside]
        # A band is two steps of k + 1 diagonals wide and starts at every step.
        band = (at - bounds[row] - self.place[hits]) // (self.edits[item] + 1)
        keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        return _add_up(keys, np.ones(keys.shape[1], np.int64))

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """The best place of each item in each text that holds it: text, item, start, end (in
        bytes) and edits."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and bounds[-1] else np.empty(0, np.uint8)
        bounds -= bounds[0]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, diagonal in self.regions(data, bounds).tolist():
            known, budget = self.texts[item], int(self.edits[item])
            from_ = max(0, diagonal)
            text = data[bounds[row] + from_ : min(bounds[row + 1], bounds[row] + diagonal + len(known) + 3 * budget + 2)]
            exact = text.tobytes().find(known.tobytes())
            if exact >= 0:
                edits, start, end = 0, exact, exact + len(known)
            else:
                edits, end = align(known, text, 3 * budget + 2)
                if edits > budget:
                    continue
                start = max(0, end - align(known[::-1], text[:end][::-1], 3 * budget + 2)[1])
            found = (edits, from_ + start, from_ + end)
            best[row, item] = min(best.get((row, item), found), found)
        return [(row, item, start, end, edits) for (row, item), (edits, start, end) in sorted(best.items())]


def item_slices(benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> list[DataFrame]:
    """The items to search for, in tables of about ``slice_bytes`` of text."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(F.octet_length("text") >= GRAM)
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-total // slice_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    return [items.where(part == i) for i in range(slices)]


def find_passages(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each text of ``docs`` (``doc_id, text``) and each
    item of ``benchmark`` (``item_id, text``) that stands in it. Positions are characters, the
    end excluded."""
    parts = item_slices(benchmark, slice_bytes)
    ids, item_ids = (df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (benchmark, "item_id")))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def found_in(part: DataFrame) -> DataFrame:
        rows = arrow_columns(part)
        shared = docs.sparkSession.sparkContext.broadcast(list(zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())))

        def search(batches):
            passages = Passages(shared.value) if shared.value else None
            for batch in steps(batches, "text") if passages else ():
                lower = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
                found = passages.search(lower)
                if not found:
                    continue
                row, item, start, end, edits = zip(*found)
                raw = [lower[r].as_py().encode() for r in row]
                count = [len(t[:n].decode(errors="ignore")) for side in (start, end) for t, n in zip(raw, side)]
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "item_id": pa.array([passages.ids[i] for i in item], rows["item_id"].type),
                    "start": pa.array(count[: len(row)], pa.int64()),
                    "end": pa.array(count[len(row) :], pa.int64()),
                    "edits": pa.array(edits, pa.int64()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        return texts.mapInArrow(search, f"doc_id {ids}, item_id {item_ids}, start long, end long, edits long")

    return reduce(DataFrame.unionByName, [found_in(part) for part in parts])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark, with the columns they came with. Each is judged by
    its own text, where it lies: ids may be missing or shared, and nothing is shuffled."""
    for part in item_slices(benchmark):
        rows = arrow_columns(part)
        shared = docs.sparkSession.sparkContext.broadcast(list(zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())))

        def clean(batches, shared=shared):
            passages = Passages(shared.value) if shared.value else None
            for batch in steps(batches, "text"):
                kept = np.ones(batch.num_rows, bool)
                if passages:
                    kept[[found[0] for found in passages.search(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the documents of ``source_dir`` hold items of its benchmark."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(docs, benchmark)
