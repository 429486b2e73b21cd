"""Join of near-equal texts by the Jaccard similarity of their word n-grams, exactly.

The hashes of a set are cut into ranges, more of them than the elements in which a similar set can differ. So
two similar sets have at least one range with the same elements, and each set is entered under the
content of every range. A range holds several elements, which sets that aren't similar seldom share, however frequent
each of them is. How many ranges there are depends on the size, so a set is entered with those of each class of
sizes in which a similar set may lie. Candidates are verified on the whole sets.

Equal sets are one node of the join, so groups of copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.candidates import linked_classes, sent_if_small
from fieldops.llm.words import mix, shingle_set
from fieldops.session import new_run_dir

WORDS = 3
SIMILARITY_PERCENT = 90
# The largest size of each class of sizes is so many times that of the class before.
CLASS_RATIO = 1.5

# 64 parities each; sets of thousands of elements need many to tell how much they differ.
PARITY_WORDS = 16
PARITIES = [f"p{i}" for i in range(PARITY_WORDS)]

# For larger sets 1024 parities say little: they have a sketch of at least as many parities as elements.
SKETCH_FROM = 512

NODE_SCHEMA = f"doc_id long, node long, size int, {' long, '.join(PARITIES)} long, sketch binary"


def set_node(elements: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(elements + np.uint64(elements.size)).sum().astype("i8"))


def parities(elements: np.ndarray) -> np.ndarray:
    """1024 bits, each the parity of the elements it stands for: sets differ in no fewer elements
    than their parities differ in bits."""
    bits = 64 * PARITY_WORDS
    counts = np.bincount((elements & np.uint64(bits - 1)).astype("i8"), minlength=bits) & 1
    return np.packbits(counts.astype("u1")).view("i8")


def sketch(elements: np.ndarray) -> bytes | None:
    """As many parities as elements, or up to twice as many; None for small sets."""
    if elements.size <= SKETCH_FROM:
        return None
    bits = 1 << int(elements.size - 1).bit_length()
    counts = np.bincount((elements & np.uint64(bits - 1)).astype("i8"), minlength=bits) & 1
    return np.packbits(counts.astype("u1")).tobytes()


def bits_apart(x: bytes, y: bytes) -> int:
    """In how many parities two sketches differ; the longer one is folded to the length of the other."""
    x, y = sorted((np.frombuffer(v, "u8") for v in (x, y)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, x.size)) ^ x).sum())


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities allow the similarity; never false for sets that have it."""
    x, y = f"cast({a}_size as long)", f"cast({b}_size as long)"
    apart = " + ".join(f"bit_count({a}_{p} ^ {b}_{p})" for p in PARITIES)
    return F.expr(f"least({x}, {y}) * 100 >= greatest({x}, {y}) * {percent} and ({apart}) * {100 + percent} <= ({x} + {y}) * {100 - percent}")


def size_classes(size: int, percent: int) -> list[int]:
    """The largest sizes of the classes in which the larger of two similar sets may lie, if one has ``size`` elements."""
    found, low, high = [], 0, 1
    while low < size * 100 // percent:
        if high >= size:
            found.append(high)
        low, high = high, max(high + 1, int(high * CLASS_RATIO))
    return found


def entries(elements: np.ndarray, percent: int) -> np.ndarray:
    """The buckets of one set of sorted hashes: the content of each range, for each class of sizes."""
    size, found = elements.size, []
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(mix(elements))))
    for high in size_classes(size, percent):
        most = 2 * high * (100 - percent) // (100 + percent)  # elements in which two similar sets of this class differ
        if not most:  # only equal sets are similar enough
            continue
        ranges = most + 2 + most // 32
        ends = np.searchsorted(elements, np.arange(1, ranges, dtype="u8") * np.uint64((1 << 64) // ranges))
        bounds = np.concatenate(([0], ends, [size]))
        content = mix(mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.uint64(high)) + np.arange(ranges, dtype="u8"))
        filled = bounds[1:] > bounds[:-1]
        # Equal ranges may be empty ones, which say little. They are needed only if all others can differ.
        differ = (size + min(high, size * 100 // percent)) * (100 - percent) // (100 + percent)
        found.append(content[filled] if np.count_nonzero(filled) > differ else content)
    return np.concatenate(found) if found else np.empty(0, "u8")


def join_similar(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two texts link when the distinct word n-grams they share are at least ``percent`` of those
    they have together; ``component_id`` is the least doc_id that links reach. A text of fewer words
    is one n-gram. Null, empty and blank texts have none and link with nothing, not even each other.
    Repeated rows are kept; rows with a null doc_id link, but don't name a component unless it has
    no other. Distinct sets are told apart by 64-bit hashes. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "set-join")
    texts = docs.select("doc_id", "text")

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in NODE_ARROW]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                s = shingle_set(text.as_py(), words)
                bits = parities(s).tolist()
                for column, value in zip(columns, (doc_id, set_node(s) if s.size else None, s.size, *bits, sketch(s))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE_ARROW.types)], schema=NODE_ARROW)

    texts.mapInArrow(nodes_of, NODE_SCHEMA).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # one number for each text of a task: copies are entered once
        for batch in batches:
            buckets, own = [], []
            for text in batch["text"]:
                s = shingle_set(text.as_py(), words)
                if s.size and (node := set_node(s)) not in seen:
                    seen.add(node)
                    buckets.append(entries(s, percent))
                    own.append(np.full(buckets[-1].size, node))
            if buckets:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(buckets).view("i8")), pa.array(np.concatenate(own))],
                                                 names=["bucket", "node"])

    rounds = count()

    def verify(pairs: DataFrame) -> DataFrame:
        k = next(rounds)
        stored = f"{path}/ids_{k}"
        # Whole sets are sent only for pairs that their much smaller sketches leave.
        sketched = nodes.where("node is not null").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi").select(
            "node", "size", "sketch").dropDuplicates(["node"])
        for side, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(sketched.select(F.col("node").alias(side), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(name)), side)
        pairs.mapInArrow(near_enough, "a long, b long").write.parquet(f"{path}/near_{k}")
        pairs = spark.read.parquet(f"{path}/near_{k}")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        nodes.join(wanted, "node", "left_semi").groupBy("node").agg(
            F.min("doc_id").alias("_id")).select("_id").distinct().write.parquet(stored)
        ids = sent_if_small(spark.read.parquet(stored))
        own = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").mapInArrow(
            sets_of, "node long, elements binary").dropDuplicates(["node"])
        both = pairs.join(own.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(
            own.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
        return both.mapInArrow(linked, "a long, b long")

    def near_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            together = (x + y for x, y in zip(batch["x_size"].to_pylist(), batch["y_size"].to_pylist()))
            keep = [x is None or y is None or bits_apart(x, y) * (100 + percent) <= size * (100 - percent)
                    for x, y, size in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), together)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for text in batch["text"] if (s := shingle_set(text.as_py(), words)).size]
            yield pa.RecordBatch.from_arrays([pa.array([set_node(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "elements"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), "u8") for v in (x, y))
                common = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * common >= percent * (x.size + y.size - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Dealt by bucket before repeats go, the rows need no second shuffle to meet in their buckets.
    members = texts.mapInArrow(members_of, "bucket long, node long").repartition("bucket").distinct()
    features = nodes.where("node is not null").select("node", "size", *PARITIES).dropDuplicates(["node"])
    classes = linked_classes(members, lambda open_nodes: features.join(open_nodes, "node", "left_semi"),
                             lambda a, b: may_link(a, b, percent), verify, path)

    rooted = nodes.select("doc_id", "node", "size").join(classes, "node", "left").withColumn("root", F.coalesce("component", "node"))
    least_ids = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least_ids, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


NODE_ARROW = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("size", pa.int32()),
                        *[(p, pa.int64()) for p in PARITIES], ("sketch", pa.binary())])
