"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, sf_dir) and works on what the stage before it kept. All but the last
return the columns of ``documents``. ``run`` stores each stage's result below the shared folder of
``spark.checkpoint.dir``, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm import line_dedup, mixing, packing, quality, set_join
from fieldops.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on ``labels`` finds poor."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= quality.ACCEPT_FROM).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated line in one place; a document that has no other lines goes."""
    left = line_dedup.dedup_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word runs.

    The first is the one with the least doc_id, a null id after all others; then a hash of id and
    text decides. Of rows equal in both, one stays. Texts without words all stay.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = set_join.join_similar(keyed.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    rows = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_row")).agg(
        F.min("component_id").alias("group"), F.count("*").alias("copies"))
    placed = rows.join(keyed.select("_row", "doc_id").distinct(), "_row")
    first = placed.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    others = placed.join(first, "group").where(F.col("_row") != F.col("first._row")).select("_row")
    left = keyed.join(others, "_row", "left_anti")
    repeated = rows.where("copies > 1").select("_row")
    once = left.join(repeated, "_row", "left_anti")
    return once.unionByName(left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin out large ones, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 1024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
