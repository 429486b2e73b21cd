"""Exact top-k search by inner product over buckets of similar vector length.

Candidates are dealt to partitions by descending length and scanned in buckets. The k-th best score
that a query has so far, over the bucket's greatest length, is the cosine a better candidate must
reach there. If no cosine can, the bucket is skipped (length pruning). If the cosine is high, the
query's largest coordinate bounds the same coordinate of any candidate (coordinate pruning).
Products are computed for what is left, so the result is that of comparing everything.

Queries are broadcast in blocks of a fixed number, and every block is compared with all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.vectors import finite_vector
from fieldops.session import new_run_dir

BLOCK_QUERIES = 10_000
BUCKET_ROWS = 1024
# From this cosine on, one coordinate rules out enough candidates to be worth a look.
COORDINATE_FROM = 0.7


class Best:
    """The k highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.vec = (np.empty(0, "i8") for _ in range(3))
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, vec: np.ndarray) -> None:
        query, score, vec = (np.concatenate(x) for x in ((self.query, query), (self.score, score.astype("i8")), (self.vec, vec)))
        order = np.lexsort((vec, -score, query))
        query = query[order]
        rank = np.arange(query.size) - np.searchsorted(query, query)
        keep = order[rank < self.k]
        self.least[query[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.query, self.score, self.vec = query[rank < self.k], score[keep], vec[keep]


def scan_bucket(best: Best, q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
    """Compare the queries with one bucket, whose vectors have similar lengths."""
    q_len, lengths = np.sqrt((q * q).sum(1)), np.sqrt((x * x).sum(1))
    reach = q_len * lengths.max()
    # Rounding must not rule out a candidate that ties, so bounds are a little wide.
    open_ = np.flatnonzero(reach * (1 + 1e-9) + 1e-9 >= best.least)
    if not open_.size:
        return
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(reach[open_] > 0, best.least[open_] / reach[open_], -1.0)
    narrow = open_[cosine >= COORDINATE_FROM]
    if narrow.size:
        t = np.clip(cosine[cosine >= COORDINATE_FROM] - 1e-9, -1, 1)
        focus = np.abs(q[narrow]).argmax(1)
        sign = np.where(q[narrow, focus] < 0, -1.0, 1.0)
        own = q[narrow, focus] * sign / q_len[narrow]
        low = own * t - np.sqrt(np.clip((1 - own * own) * (1 - t * t), 0, None)) - 1e-9
        there = (x / np.where(lengths > 0, lengths, 1)[:, None])[:, focus] * sign
        i, j = np.nonzero((there >= low).T)
        score = np.einsum("nd,nd->n", q[narrow[i]], x[j])
        ok = (score >= best.least[narrow[i]]) & (q_ids[narrow[i]] != ids[j])
        best.add(narrow[i][ok], score[ok], ids[j][ok])
    wide = open_[cosine < COORDINATE_FROM]
    for at in range(0, wide.size, 2048):
        some = wide[at:at + 2048]
        score = q[some] @ x.T
        score[q_ids[some][:, None] == ids] = -np.inf
        if x.shape[0] > best.k:  # only the k best of this bucket can enter
            floor = np.partition(score, -best.k, axis=1)[:, -best.k]
            i, j = np.nonzero((score >= np.maximum(floor, best.least[some])[:, None]) & (score > -np.inf))
        else:
            i, j = np.nonzero((score >= best.least[some][:, None]) & (score > -np.inf))
        best.add(some[i], score[i, j], ids[j])


def top_k(rows: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows by integer inner product.

    Components x of ``embedding`` count as floor(scale * x). Queries are the rows of ``rows`` that
    the SQL condition ``is_query`` holds for; rows with the query's own vec_id are no candidates of
    it. Ties go to the smaller vec_id. Null vectors and those with null or non-finite parts take no
    part, and vectors of different length don't meet. With fewer candidates there are fewer ranks.
    Products must stay below 2^53. An empty table or query set gives no rows.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "top-k")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(v, np.floor(scale * x), q) for v, e, q in zip(batch["vec_id"].to_pylist(), batch["embedding"], batch["asks"].to_pylist())
                     if v is not None and (x := finite_vector(e)) is not None]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], pa.int64()), pa.array([f[1].size for f in found], pa.int32()),
                pa.array([float(np.sqrt(f[1] @ f[1])) for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_()),
                pa.array([f[1].tobytes() for f in found], pa.binary())], names=["vec_id", "size", "length", "asks", "parts"])

    asks = F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    rows.select("vec_id", "embedding", asks).mapInArrow(
        whole, "vec_id long, size int, length double, asks boolean, parts binary").write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    queries = vectors.where("asks")
    by_length = vectors.select("vec_id", "size", "length", "parts").repartitionByRange("size", F.desc("length"), "vec_id").sortWithinPartitions(
        "size", F.desc("length"))
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "size", "parts").dropDuplicates(["vec_id"])
        sent = spark.sparkContext.broadcast([(r[0], r[1], bytes(r[2])) for r in own.collect()])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked: dict[int, tuple[np.ndarray, np.ndarray, Best]] = {}
            for size in {q[1] for q in sent.value}:
                same = [q for q in sent.value if q[1] == size]
                asked[size] = (np.array([q[0] for q in same]), np.frombuffer(b"".join(q[2] for q in same)).reshape(-1, size), Best(len(same), k))
            for batch in batches:
                sizes, ids = batch["size"].to_numpy(), batch["vec_id"].to_numpy()
                for size in set(sizes.tolist()) & set(asked):
                    q_ids, q, best = asked[size]
                    at = np.flatnonzero(sizes == size)
                    for start in range(0, at.size, BUCKET_ROWS):
                        some = at[start:start + BUCKET_ROWS]
                        x = np.frombuffer(b"".join(batch["parts"][int(i)].as_py() for i in some)).reshape(-1, size)
                        scan_bucket(best, q_ids, q, ids[some], x)
            for q_ids, _, best in asked.values():
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[best.query]), pa.array(best.vec), pa.array(best.score)],
                                                 names=["query_id", "vec_id", "score"])

        part = by_length.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
