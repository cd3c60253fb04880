"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set is its distinct 4-word shingles; two documents are linked when their sets
have a Jaccard similarity of 0.8 or more, and linked documents form components.

1. Documents with equal sets form one class, so copies are handled once, however many.
2. A class has a signature of 64 MinHash values of 16 bits. Linked classes differ in few of
   them: the chance that sets at similarity 0.8 differ in over 27 is about one in 100,000.
3. The signature is cut into 14 chunks. Of two signatures that differ in at most 27 values,
   some chunk differs in at most one (27 < 14 * 2), so they agree on it once the differing
   value is left out. Each class is therefore filed under every chunk with every one of its
   values left out, and all pairs within the distance share a file.
4. Classes of a file are compared in three rounds, so that a large group of near copies never
   emits all its pairs. First each class is compared with one other of its files, the one that
   shares files with most classes. Then the classes outside a file's largest component are
   compared with one class of that component, another one in each file. The links found join
   most copies. Last, in files that still hold several components, the classes outside the
   largest are compared with those of every other component.
5. The last round makes a pair only if the sets can be similar enough: ``parity`` tells for 512
   bits whether an odd number of a set's hashes fall on them, and two sets differ in at least
   as many shingles as their parities differ in bits. No link is lost by that.
6. Every link is confirmed on the full sets.

Words are runs of characters other than ASCII white space, A-Z lower-cased. A text of one to
three words is a single shingle. A text without words, or null, has an empty set and is linked
with nothing. Rows that share a doc_id count as one document where they fall in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.components import connected_components
from creditmart.llm.words import hash_words, split_words, steps
from creditmart.operators.joins import join_checked
from creditmart.session import cut_lineage

SHINGLE_WORDS = 4
SIGNATURE_VALUES = 64
MOST_DIFFERENT = 27
CHUNKS = 14
PARITY_LONGS = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, in ascending order, and where each text's start
    and end."""
    found = split_words(texts)
    words, bounds = hash_words(found.distinct)[found.codes], found.bounds()
    sizes = np.diff(bounds)
    hashed, rows = np.empty(0, np.uint64), np.empty(0, np.int64)
    for n in range(1, width + 1):  # texts of fewer words are one shingle of all their words
        own = sizes >= n if n == width else sizes == n
        starts = np.flatnonzero(own[found.rows] & (np.arange(len(words)) + n <= bounds[found.rows + 1]))
        value = np.full(len(starts), n, np.uint64)
        for i in range(n):
            value = _mixed(value * _MIX + words[starts + i])
        hashed, rows = np.concatenate([hashed, value]), np.concatenate([rows, found.rows[starts]])
    order = np.lexsort((hashed, rows))
    hashed, rows = hashed[order], rows[order]
    first = np.ones(len(hashed), bool)
    first[1:] = (hashed[1:] != hashed[:-1]) | (rows[1:] != rows[:-1])
    return hashed[first], np.searchsorted(rows[first], np.arange(len(texts) + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray, values: int = SIGNATURE_VALUES) -> np.ndarray:
    """16-bit MinHash values of sets that aren't empty: a row of ``values`` for each."""
    low = (sets >> np.uint64(32)).astype(np.uint32) ^ sets.astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 32, values, dtype=np.uint32) | np.uint32(1)
    masks = rng.integers(0, 1 << 32, values, dtype=np.uint32)
    out = np.empty((len(bounds) - 1, values), np.uint16)
    for i in range(values):
        x = (low ^ masks[i]) * factors[i]
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(x, bounds[:-1])
        out[:, i] = (least ^ (least >> np.uint32(16))).astype(np.uint16)
    return out


def digests(signature: np.ndarray) -> np.ndarray:
    """The lowest four bits of each value of signatures, 16 values to a long."""
    low = (signature & 15).astype(np.uint64).reshape(len(signature), -1, 16)
    return (low << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def parities(sets: np.ndarray, starts: np.ndarray, longs: int = PARITY_LONGS) -> np.ndarray:
    """For each bit of ``longs`` longs, whether an odd number of a set's hashes fall on it. The
    sets aren't empty and begin at ``starts``."""
    place, bit = (sets >> np.uint64(6)) % np.uint64(longs), np.uint64(1) << (sets & np.uint64(63))
    odd = [np.bitwise_xor.reduceat(np.where(place == i, bit, np.uint64(0)), starts) for i in range(longs)]
    return np.stack(odd, axis=1).view(np.int64)


def chunk_keys(signature: np.ndarray, chunks: int = CHUNKS) -> np.ndarray:
    """Keys under which signatures are filed: one for each chunk and value of it left out."""
    keys = []
    for chunk, places in enumerate(np.array_split(np.arange(signature.shape[1]), chunks)):
        for left_out in places:
            key = np.full(len(signature), chunk * 1000 + int(left_out), np.uint64)
            for place in places:
                if place != left_out:
                    key = _mixed(key * _MIX + signature[:, place])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _lists(rows: np.ndarray) -> np.ndarray:
    """The rows of a matrix as an array of lists."""
    lists = np.empty(len(rows), object)
    lists[:] = rows.tolist()
    return lists


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, signature, digest, parity`` of each document. Equal
    sets have equal ``set_id``, the sum and the mixed sum of their hashes; an empty set has none."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            set_id, packed, digest, parity = (np.full(len(sizes), None, object) for _ in range(4))
            if len(full):
                edges = np.append(bounds[full], len(sets))
                sums = np.stack([np.add.reduceat(sets, edges[:-1]), np.add.reduceat(_mixed(sets), edges[:-1])], axis=1)
                marks = signatures(sets, edges)
                set_id[full] = [x.tobytes() for x in sums]
                packed[full] = [x.tobytes() for x in marks]
                digest[full] = _lists(digests(marks))
                parity[full] = _lists(parities(sets, edges[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_id, pa.binary()),
                    pa.array(packed, pa.binary()),
                    pa.array(digest, pa.list_(pa.int64())),
                    pa.array(parity, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_id", "signature", "digest", "parity"],
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    kinds = f"doc_id {ids}, text_hash long, n_shingles long, set_id binary, signature binary, digest array<long>, parity array<long>"
    return texts.mapInArrow(describe, kinds)


def _filed(classes: DataFrame) -> DataFrame:
    """``key, node`` for every key of every class."""

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
                keys = chunk_keys(marks.reshape(batch.num_rows, -1))
                nodes = batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), nodes], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(file, "key long, node long")


def _digests_differ(one: str, other: str) -> Column:
    """In how many of their 64 values two digests differ: at most as many as the signatures.
    A digest holds four bits of each value, 16 values to a long."""
    parts = []
    for i in range(SIGNATURE_VALUES // 16):
        apart = f"({one}[{i}] ^ {other}[{i}])"
        any_bit = f"({apart} | shiftright({apart}, 1) | shiftright({apart}, 2) | shiftright({apart}, 3))"
        parts.append(f"bit_count({any_bit} & {0x1111111111111111}L)")
    return F.expr(" + ".join(parts))


def _may_be_similar(one: str, other: str) -> Column:
    """False only for sets (``n_shingles, parity``) with a similarity below 0.8: sets at 0.8 or
    more differ in at most a ninth as many shingles as both hold together."""
    apart = " + ".join(f"bit_count({one}.parity[{i}] ^ {other}.parity[{i}])" for i in range(PARITY_LONGS))
    return F.expr(f"9 * ({apart}) <= {one}.n_shingles + {other}.n_shingles")


def _close(pairs: DataFrame, classes: DataFrame, most: int = MOST_DIFFERENT) -> DataFrame:
    """The pairs ``a, b`` whose signatures differ in at most ``most`` values."""

    def near(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("x", "y"))
                yield batch.select(["a", "b"]).filter(pa.array((x != y).sum(axis=1) <= most))

    marks = classes.select("node", "signature")
    both = pairs.join(marks.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a").join(
        marks.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(near, "a long, b long")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes whose full sets have a similarity of 0.8 or more."""

    def gather(batches):
        for batch in steps(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "items"])

    def similar(batches):
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            keep = []
            for i in range(batch.num_rows):
                one, other = x[i].values.to_numpy(), y[i].values.to_numpy()
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= 80 * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One document of each class in question is read again for its full set.
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").alias("member"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    members = asked.join(classes.select("node", "member", "text_hash"), "node")
    sets = cut_lineage(
        texts.join(members, texts["member"].eqNullSafe(members["member"]) & (texts["text_hash"] == members["text_hash"]))
        .select("node", "text")
        .mapInArrow(gather, "node long, items array<long>")
        .dropDuplicates(["node"])
    )
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` after links between classes (``a, b``) have joined their components."""
    one = parts.select(F.col("node").alias("a"), F.col("component").alias("x"))
    other = parts.select(F.col("node").alias("b"), F.col("component").alias("y"))
    joined = connected_components(links.join(one, "a").join(other, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    return cut_lineage(
        parts.join(joined.toDF("component", "final"), "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    )


def _open_files(filed: DataFrame, parts: DataFrame) -> DataFrame:
    """``key, node, component, main, pick`` of the files that hold classes of several components:
    their largest component, and one class of it, drawn anew for each file."""
    placed = cut_lineage(filed.join(parts, "node").select("key", "node", "component"))
    drawn = F.max(F.struct(F.xxhash64("key", "node").alias("lot"), "node")).alias("drawn")
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("size"), drawn)
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "component", "drawn")).alias("most"), F.count("*").alias("components"))
    main = main.where("components > 1").selectExpr("key", "most.component main", "most.drawn.node pick")
    return placed.join(main, "key")


def link_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, component`` of classes of equal sets, as :func:`near_duplicates` makes them."""

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        return cut_lineage(_linked(cut_lineage(_close(pairs, classes)), classes, docs))

    filed = cut_lineage(_filed(classes))
    files = filed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    filed = cut_lineage(filed.join(files, "key"))
    # First round: each class with the one that shares most files with others, of those it shares
    # a file with. In a group of copies of one text, that is the text they were made from.
    weights = filed.groupBy("node").agg(F.sum("size").alias("weight"))
    weighted = cut_lineage(filed.join(weights, "node").select("key", F.struct("weight", "node").alias("one")))
    hubs = weighted.groupBy("key").agg(F.max("one").alias("hub"))
    nearest = weighted.join(hubs, "key").where("hub != one").groupBy("one.node").agg(F.max("hub").alias("hub"))
    parts = _merged(classes.selectExpr("node", "node component"), links(nearest.selectExpr("node x", "hub.node y")))
    # Second round: classes outside a file's largest component with one class of it.
    outside = _open_files(filed, parts).where("component != main")
    parts = _merged(parts, links(outside.selectExpr("node x", "pick y")))
    # Last round: what is left, in files that hold several components.
    sets = classes.select("node", "digest", F.struct("n_shingles", "parity").alias("set"))
    still_open = cut_lineage(_open_files(filed, parts).join(sets, "node"))
    outside = still_open.where("component != main").selectExpr("key", "node x", "component x_part", "digest x_digest", "set x_set")
    rest = (
        outside.join(still_open.selectExpr("key", "node y", "component y_part", "digest y_digest", "set y_set", "main"), "key")
        # Two classes outside the main component meet twice; one of the two is enough. Most
        # classes that merely share a passage are told apart here, before a pair is made.
        .where("x_part != y_part and (y_part = main or x < y)")
        .where(_may_be_similar("x_set", "y_set"))
        .where(_digests_differ("x_digest", "y_digest") <= MOST_DIFFERENT)
    )
    return _merged(parts, links(rest))


def _placed_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The set of every document, and the component of every set that has words: ``set_id, component,
    component_id``, with the smallest doc_id of the component, and the document that stands for it."""
    sets = cut_lineage(document_sets(docs))
    one = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("one")
    marks = F.first(F.struct("signature", "digest", "n_shingles", "parity")).alias("marks")
    grouped = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"), one, marks)
    classes = cut_lineage(
        grouped.select("set_id", "least", "one", "one.text_hash", F.col("one.doc_id").alias("member"), "marks.*").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    placed = cut_lineage(classes.select("node", "set_id", "least", "one").join(link_classes(classes.drop("one"), docs), "node"))
    # Stored first, so that adaptive execution can split a component with very many sets.
    smallest = cut_lineage(placed.groupBy("component").agg(F.min("least").alias("component_id"), F.min("one").alias("stays")))
    return sets, placed.join(smallest, "component").select("set_id", "component_id", "stays")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).
    ``component_id`` is the smallest doc_id that links lead to, the row's own included."""
    sets, ids = _placed_sets(docs)
    # A set without copies or links is its own component; hot sets are split by adaptive execution.
    return sets.join(ids.drop("stays"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest doc_id (one without an id only if all are),
    with the columns they came with. Documents are told apart by id and text, so ids may be missing or
    shared."""
    sets, ids = _placed_sets(docs)
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    dropped = sets.join(ids, "set_id").where(~own.eqNullSafe(F.col("stays")))
    dropped = cut_lineage(dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs["text"].cast("string")) == dropped["_hash"])
    return join_checked(docs, dropped, same, "left_anti")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``source_dir``."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
