"""The operators applied to the tables of a folder: each job takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm import (
    embedding_dedup, language, license_scan, line_dedup, mixing, packing, page_text, quality, set_join, token_files,
    topk_search, whitening,
)
from fieldops.session import new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document written to token files and read back: place, length and checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, in random order."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=0, with_ids=False)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with each line that is repeated or nearly repeated left in one place only."""
    return line_dedup.dedup_lines(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of texts that share nearly all their three-word runs."""
    return set_join.join_similar(_table(spark, base_dir, "documents"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates and the one that stands for its group."""
    return embedding_dedup.link_embeddings(_table(spark, base_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    return topk_search.top_k(_table(spark, base_dir, "embeddings"), "vec_id % 100 = 0")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(_table(spark, base_dir, "pages"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", _id_remainder(4) == 2)
    model = language.learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _table(spark, base_dir, "labels").where(_id_remainder(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(_id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.ACCEPT_FROM).cast("int").alias("predicted"))


def _id_remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and where every document names three common licenses, and all licenses that it states."""
    found = license_scan.scan_licenses(_table(spark, base_dir, "documents"), {
        "mit license": "mit", "apache license": "apache", "general public license": "gpl"})
    named, starts = F.col("phrases.label"), F.col("phrases.first_word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("licenses.label"))), ",").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.sure", "licenses.sure")), F.lit(0.0)).alias("score"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable vector along each of the first 16 whitened components."""
    rows, model = whitening.whiten(_table(spark, base_dir, "embeddings"))
    explained = F.lit(model.explained.tolist() if model else []).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
