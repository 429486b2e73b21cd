"""Token-id files: every document compressed on its own with one shared zstandard dictionary.

A shard is one row of a Parquet table that Spark writes and commits: the compressed documents one
after the other (``frames``), where each one ends (``ends``), which document it is (``doc_ids``),
and the hash of the dictionary that opens them. A reader opens a short document from its offsets
alone, without its neighbours. The dictionary is a table of one row beside the shards.

Shards follow ascending document id over all partitions. Rows with a null id come first, a null
or empty text has only the end id, repeated rows are stored as often as they occur, and an empty
table gives an empty file set that reads back as no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.encoding import word_encoder

SHARD_BYTES = 4_000_000
SHARD_DOCS = 4096
SAMPLE_DOCS = 500
SAMPLE_CHARS = 8_000
DICTIONARY_BYTES = 64_000

SHARD_SCHEMA = (
    "part int, shard int, dictionary_hash string, n_tokens long, doc_ids array<long>, "
    "tokens array<int>, ends array<int>, frames binary"
)


def narrow(ids: bytes) -> bytes:
    """Ids as 16-bit numbers if they fit after a zero mark, else as they are after a one."""
    wide = np.frombuffer(ids, "<u4")
    return b"\1" + ids if wide.size and wide.max() > 0xFFFF else b"\0" + wide.astype("<u2").tobytes()


def widen(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "<u4" if stored[0] else "<u2", offset=1).astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary from the ids of SAMPLE_DOCS documents; it only affects the files' size.

    Too little text to train on gives an empty dictionary, which zstandard takes as none.
    """
    texts = docs.where("text != ''").select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_DOCS).collect()
    encoder = word_encoder(tokenizer_path)
    samples = [narrow(encoder.encode(t)) for (t,) in texts]
    if len(samples) < 50 or sum(map(len, samples)) < 4 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every ``text`` and ``end_id`` after it, in ascending ``doc_id`` order."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary").write.parquet(
        f"{path}/dictionary")
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, tokens, frames, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            row = {
                "part": part, "shard": shard, "dictionary_hash": digest, "n_tokens": sum(tokens), "doc_ids": doc_ids,
                "tokens": tokens, "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                frame = press.compress(narrow(ids))
                if frames and (size + len(frame) > SHARD_BYTES or len(frames) == SHARD_DOCS):
                    yield full()
                    shard, doc_ids, tokens, frames, size = shard + 1, [], [], [], 0
                doc_ids.append(doc_id)
                tokens.append(len(ids) // 4)
                frames.append(frame)
                size += len(frame)
        if frames:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "uncompressed").parquet(f"{path}/shards")


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("dictionary_hash", pa.string()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
    ("frames", pa.binary()),
])


def open_frame(frames: memoryview, ends: list[int], k: int, reader: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids of a shard's ``k``-th document, read by its offsets alone."""
    return widen(reader.decompress(frames[ends[k - 1] if k else 0:ends[k]]))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ``ids`` are little-endian 32-bit.

    ``start`` counts the ids of all documents before it. The running total needs one small row for
    each written partition; within a partition it follows from the shards' offsets.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"), F.collect_list(F.struct("shard", "n_tokens")).alias("own"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.withColumn("before", before).select(
        "part", F.explode("own").alias("s"), "before", "own"
    ).select(
        "part", F.col("s.shard").alias("shard"),
        (F.col("before") + F.aggregate(F.filter("own", lambda o: o["shard"] < F.col("s.shard")), F.lit(0).cast("long"),
                                       lambda total, o: total + o["n_tokens"])).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("dictionary_hash", "start", "doc_ids", "tokens", "ends")}
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"shard needs dictionary {row['dictionary_hash']}, found {digest}")
                frames = memoryview(batch["frames"][i].as_buffer())
                starts = row["start"] + np.concatenate(([0], np.cumsum(row["tokens"], dtype="i8")[:-1]))
                for at in range(0, len(starts), 256):
                    some = range(at, min(at + 256, len(starts)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["doc_ids"][k] for k in some], pa.int64()), pa.array(starts[at:at + 256]),
                        pa.array([row["tokens"][k] for k in some], pa.int64()),
                        pa.array([open_frame(frames, row["ends"], k, reader).tobytes() for k in some], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return shards.join(starts, ["part", "shard"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
