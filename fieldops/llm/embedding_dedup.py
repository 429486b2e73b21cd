"""Near-duplicate embeddings by random-hyperplane hashing with exact cosines.

Every vector is hashed in several tables to the signs of its products with random directions, so
near ones meet in some table. Within a bucket all cosines are computed at once on arrays; what
leaves the task is each vector's number of links and one link to its group, never the pairs. A pair
that meets in several tables counts in the first only. Large buckets are split into blocks that
meet pair by pair in different tasks. Equal vectors are hashed once, with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.graph import connected_components
from fieldops.llm.vectors import finite_vector
from fieldops.llm.words import mix
from fieldops.session import new_run_dir

SIMILARITY = 0.9
RECALL = 0.995
BLOCK_ROWS = 2048
MEAN_BUCKET = 8


def table_plan(vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """(bits, tables) so that buckets stay small and a pair at ``similarity`` meets with ``recall``."""
    bits = max(4, min(30, math.ceil(math.log2(max(vectors, 1) / MEAN_BUCKET + 1))))
    same = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def sign_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The hash of each vector in each table."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def link_groups(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items the least item that the links (i, j) connect it to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def bucket_links(nodes: np.ndarray, weights: np.ndarray, blocks: np.ndarray, vectors: np.ndarray, table: int,
                 bits: int, tables: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, root) of the vectors of one bucket that link to others first met in ``table``.

    With two blocks only pairs across them are compared.
    """
    found_i, found_j = [], []
    codes = None
    across = blocks.min() != blocks.max()
    for at in range(0, len(vectors), 512):
        i, j = np.nonzero(vectors[at:at + 512] @ vectors[at:].T >= similarity)
        i, j = i + at, j + at
        ok = (i < j) & ((blocks[i] != blocks[j]) if across else True)
        i, j = i[ok], j[ok]
        if table and i.size:
            codes = sign_codes(vectors, bits, tables)[:, :table] if codes is None else codes
            new = np.ones(i.size, bool)
            for t in range(table):
                new &= codes[i, t] != codes[j, t]
            i, j = i[new], j[new]
        found_i.append(i)
        found_j.append(j)
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    links = np.bincount(i, weights[j], len(nodes)) + np.bincount(j, weights[i], len(nodes))
    linked = np.flatnonzero(links)
    return nodes[linked], links[linked].astype("i8"), nodes[link_groups(i, j, len(nodes))[linked]] if linked.size else nodes[linked]


def link_embeddings(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding).

    Vectors link at a cosine of ``similarity`` or more, in doubles; ``n_links`` counts the rows that
    one links to, ``component_id`` is the least vec_id reachable by links, and ``kept`` marks it.
    Null, zero, null-holding and non-finite vectors link with nothing, nor do vectors of different
    length with each other. Of repeated rows each counts. An empty table gives no rows.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "embedding-links")

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = [], []
            for value in batch["embedding"]:
                x = finite_vector(value)
                largest = np.abs(x).max() if x is not None else 0
                if largest:
                    x = x / largest  # squares neither overflow nor vanish
                    x = x / np.sqrt(x @ x)
                    nodes.append(int(mix(mix(np.append(x, x.size).view("u8")) + np.arange(x.size + 1, dtype="u8")).sum().astype("i8")))
                    units.append(x.tobytes())
                else:
                    nodes.append(None)
                    units.append(None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(units, pa.binary())],
                                             names=["vec_id", "node", "unit"])

    rows.select("vec_id", "embedding").mapInArrow(nodes_of, "vec_id long, node long, unit binary").write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    valid = stored.where("node is not null")
    weights = valid.groupBy("node").agg(F.count("*").alias("weight"))
    distinct = valid.select("node", "unit").dropDuplicates(["node"])
    bits, tables = table_plan(weights.count(), similarity)

    def buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            sizes = np.array([len(u.as_buffer()) for u in batch["unit"]], "i8")
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = np.frombuffer(b"".join(batch["unit"][int(k)].as_py() for k in own)).reshape(own.size, -1)
                codes = sign_codes(units, bits, tables)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.tile(np.arange(tables, dtype="i4"), own.size)), pa.array(codes.ravel().astype("i8")),
                    pa.array(np.full(codes.size, size, "i4")), pa.array(np.repeat(nodes[own], tables))],
                    names=["table", "code", "bytes", "node"])

    key = ["table", "code", "bytes"]
    distinct.mapInArrow(buckets_of, "table int, code long, bytes int, node long").write.parquet(f"{path}/buckets")
    members = spark.read.parquet(f"{path}/buckets")
    sizes = members.groupBy(*key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A block meets itself and each other block: pairs (low, high) with the own block on one side.
    met = members.join(sizes, key).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node")
    group = [*key, "low", "high"]
    dealt = met.join(distinct.join(weights, "node"), "node").repartition(*group).sortWithinPartitions(*group)

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ready(last: bool) -> pa.RecordBatch:
            """Finish all groups, but for the last one if more of it may follow."""
            nonlocal held
            table = pa.Table.from_batches(held).combine_chunks()
            columns = {c: table[c].to_numpy() for c in (*group, "block", "node", "weight")}
            change = np.any([np.diff(columns[c]) != 0 for c in group], axis=0) if table.num_rows > 1 else np.zeros(0, bool)
            starts = [0, *(np.flatnonzero(change) + 1).tolist(), table.num_rows]
            if not last:
                starts.pop()
            held = table.slice(starts[-1]).to_batches() if not last else []
            units = table["unit"].chunk(0) if table.num_rows else None
            out = []
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    data = b"".join(u.as_py() for u in units.slice(a, b - a))
                    if columns["low"][a] == columns["high"][a] or np.ptp(columns["block"][a:b]):
                        out.append(bucket_links(columns["node"][a:b], columns["weight"][a:b], columns["block"][a:b],
                                                np.frombuffer(data).reshape(b - a, -1), int(columns["table"][a]), bits, tables, similarity))
            parts = [np.concatenate(x) if out else np.empty(0, "i8") for x in (zip(*out) if out else ((), (), ()))]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in parts], names=["node", "links", "root"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 2 * BLOCK_ROWS:
                yield ready(last=False)
        if held:
            yield ready(last=True)

    dealt.mapInArrow(links_of, "node long, links long, root long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(links, "node", "root")
    rooted = stored.select("vec_id", "node").join(classes, "node", "left").withColumn("root", F.coalesce("component", "node"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    return rooted.join(least, "root", "left").join(counts, "node", "left").join(weights, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.lit(True)).alias("kept"))
