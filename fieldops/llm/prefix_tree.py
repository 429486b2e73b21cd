"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node; what conversations below it share needs to be read, stored
or computed once only. Turns are ordered in Spark, and a sequence is known by 128 bits of hashes combined
over its turns, so that texts are shuffled once and a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.tree_sums import subtree_sums
from fieldops.session import new_run_dir

_WORD = r"[^\x20\x09-\x0D]+"
_BLOCK = 4096  # turns of a conversation that one window combines
_IDS = 10_000
_KEY = ["depth", "key_1", "key_2"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, turn_1, turn_2, n_words) of each row of ``conversations`` (conv_id, turn, role, text).

    Positions count from 1 in the order of ``turn``, null first; equal turns are ordered by role and text, where
    null counts as empty. turn_1 and turn_2 are hashes of role and text. Repeated rows are turns of their own.
    """
    spark, path = conversations.sparkSession, new_run_dir(conversations.sparkSession, "turns")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Rows are dealt out by their order, so a conversation may stretch over many tasks.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    placed.select("conv_id", F.xxhash64(F.lit(1), "role", "text").alias("turn_1"), F.xxhash64(F.lit(2), "role", "text").alias("turn_2"),
                  F.size(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).cast("long").alias("n_words"),
                  F.monotonically_increasing_id().alias("place")).write.parquet(f"{path}/placed")
    turns = spark.read.parquet(f"{path}/placed").withColumn("part", F.shiftright("place", 33))
    # Places rise by one within a part, so the first place and the turns in earlier parts give the position.
    pieces = turns.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    turns.join(pieces, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") - F.col("first") + F.col("before") + 1).alias("position"), "turn_1", "turn_2", "n_words"
    ).write.parquet(f"{path}/numbered")
    return spark.read.parquet(f"{path}/numbered")


def _beginnings(turns: DataFrame, path: str) -> DataFrame:
    """Each turn with the key of the sequence that it ends (key_1, key_2) and of the one before it (up_1, up_2)."""
    spark = turns.sparkSession
    own = [F.xxhash64("position", f"turn_{k}").alias(f"own_{k}") for k in (1, 2)]
    block = F.floor(F.col("position") / _BLOCK).alias("block")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    local = turns.select("conv_id", F.col("position").alias("depth"), "n_words", *own, block)
    local.withColumns({f"key_{k}": F.bit_xor(f"own_{k}").over(so_far) for k in (1, 2)}).write.parquet(f"{path}/local")
    local = spark.read.parquet(f"{path}/local")
    # Only later blocks of long conversations need what lies before them.
    long = local.groupBy("conv_id").agg(F.max("block").alias("last")).where("last > 0").select("conv_id")
    whole = local.join(long, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{k}").alias(f"all_{k}") for k in (1, 2)])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"all_{k}").over(before), F.lit(0)).alias(f"all_{k}") for k in (1, 2)])
    joined = local.join(whole, ["conv_id", "block"], "left")
    keys = {f"key_{k}": F.col(f"key_{k}").bitwiseXOR(F.coalesce(f"all_{k}", F.lit(0))) for k in (1, 2)}
    return joined.withColumns(keys).select("conv_id", *_KEY, "n_words", *[F.col(f"key_{k}").bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in (1, 2)])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """(key, from, to) of the runs of rows with one key."""
    keys = np.stack([batch[c].to_numpy() for c in _KEY], 1)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(keys)]):
        yield tuple(map(int, keys[start])), int(start), int(end)


def _listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted conversation ids of one key, joined by commas."""
    for batch in batches:
        if batch.num_rows:
            ids = batch["conv_id"].to_pylist()
            rows = [(*key, ids[a], ",".join(map(str, ids[a:b]))) for key, a, b in _runs(batch)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], [*_KEY, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its lists of ids, which come in order; only the hash is held in memory."""
    current, state = None, None
    for batch in batches:
        done, ids = [], batch["ids"]
        for key, start, end in _runs(batch) if batch.num_rows else ():
            if key != current:
                if current:
                    done.append((*current, state.hexdigest()))
                current, state, comma = key, hashlib.sha256(), b""
            for k in range(start, end):
                state.update(comma + ids[k].as_py().encode())
                comma = b","
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])
    if current:
        yield pa.record_batch([pa.array([x]) for x in (*current, state.hexdigest())], [*_KEY, "ends_sha256"])


def _hashes_of_ends(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) over the ids of the conversations that end at each key.

    A hash must see its ids in order, so a frequent end is one task's work, but lists are made beforehand
    and that task reads one row for thousands of ids.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = "depth long, key_1 long, key_2 long"
    order = [*_KEY, "conv_id"]
    lists = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_listed_ids, f"{key}, first long, ids string")
    return lists.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_hashed_ids, f"{key}, ends_sha256 string")


def build_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0 on.

    ``turns`` is as ``number_turns`` gives it, with positions from 1 without gaps; ``conversations`` lists every
    conv_id (long) once, also those without turns. Columns: conv_id, the smallest that begins so, which together with
    ``depth`` names the node; parent_conv_id, null for the root; n_convs that begin so; n_children, the ways in which they
    go on; n_leaves, the ends below; saved_tokens, the words that the subtree's nodes save if each is kept once;
    ends_sha256, over the sorted ids of the conversations that end here. Without conversations there are no rows.
    """
    spark, path = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-tree")
    _beginnings(turns, path).write.parquet(f"{path}/beginnings")
    begun = spark.read.parquet(f"{path}/beginnings")
    zero = lambda *names: [F.lit(0).cast("long").alias(c) for c in names]
    root = conversations.select("conv_id", *zero(*_KEY, "n_words", "up_1", "up_2"))
    begun.unionByName(root).groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"),
        F.max("up_1").alias("up_1"), F.max("up_2").alias("up_2")).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    top = nodes.where("depth = 0").first()
    # The root's children know their parent. Other crowded parents are skewed keys, which adaptive execution splits.
    parents = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("up_1"), F.col("key_2").alias("up_2"),
                                              F.col("conv_id").alias("parent_conv_id"))
    deep = nodes.where("depth > 1").join(parents, ["depth", "up_1", "up_2"])
    high = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(top.conv_id if top else None).cast("long")))
    deep.unionByName(high).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")

    children = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    placed = placed.join(children, ["conv_id", "depth"], "left").fillna({"n_children": 0})
    sums = subtree_sums(placed.select(
        F.col("conv_id").alias("node_1"), F.col("depth").alias("node_2"), F.col("parent_conv_id").alias("up_1"),
        F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_2"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])

    lengths = begun.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = begun.join(lengths, ["conv_id", "depth"], "left_semi").select("conv_id", *_KEY).unionByName(
        root.join(lengths, "conv_id", "left_anti").select("conv_id", *_KEY))
    none = hashlib.sha256(b"").hexdigest()
    return placed.join(_hashes_of_ends(ends), _KEY, "left").join(
        sums.select(F.col("node_1").alias("conv_id"), F.col("node_2").alias("depth"), "n_leaves", "saved_tokens"), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
