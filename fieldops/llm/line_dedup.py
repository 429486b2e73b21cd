"""Removal of lines that occur in another place word for word or nearly so.

Lines are compared by their character shingles. MinHash values of all shingles put
similar lines into common buckets; the exact Jaccard similarity decides. Linked
lines form components by a distributed union-find, and of each component only the first line in
order of document and position stays. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.candidates import linked_classes, sent_if_small
from fieldops.llm.set_join import PARITY_WORDS, may_link
from fieldops.session import new_run_dir

SHINGLE_CHARS = 8
SIMILARITY_PERCENT = 80
# 12 buckets of 4 values each: 99.8 % of the pairs at similarity 0.8 share one, and more above.
# Shingles are dealt to 4 parts by their hash, and each part has 3 of the buckets: a shingle then counts for 12 values, not 48.
PARTS = 4
PART_BANDS = 3
BAND_VALUES = 4
VALUES = tuple(f"m{i}" for i in range(PART_BANDS * BAND_VALUES))
# Each value is the least hash after some bits of all hashes are turned over, which orders them as another hash function would.
# Multiples of the golden ratio spread these orders evenly.
TURNED = tuple((i * 0x9E3779B9 + (1 << 31)) % (1 << 32) - (1 << 31) for i in range(len(VALUES)))


def lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, pos, line, key) of every line that isn't blank; case and outer spaces don't count.

    ``version``, a hash of the whole text, tells rows of one doc_id apart.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return rows.withColumn("line", F.lower(F.trim("line"))).where("line != ''").withColumn("key", F.xxhash64("line"))


def _shingles(rows: DataFrame) -> DataFrame:
    """(key, h): a hash of each shingle of the lines of ``rows`` (key, line)."""
    # At four bytes a character a shingle is cut out by its place, without a search from the start.
    wide = rows.select("key", F.encode("line", "UTF-32").alias("wide"))
    last = F.greatest(F.lit(0), (F.length("wide") / 4).cast("int") - SHINGLE_CHARS)
    return wide.select("key", "wide", F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "key", F.xxhash64(F.substring("wide", F.col("i") * 4 + 1, F.lit(4 * SHINGLE_CHARS))).alias("h"))


def _min_hashes(rows: DataFrame) -> DataFrame:
    """(key, part, m0, m1, ...): the MinHash values of each part of the shingles of each distinct line of ``rows`` (key, line)."""
    hashes = _shingles(rows).select("key", F.col("h").bitwiseAND(F.lit(PARTS - 1)).alias("part"), F.shiftright("h", 32).cast("int").alias("h"))
    return hashes.groupBy("key", "part").agg(*[F.min(F.col("h").bitwiseXOR(F.lit(turned))).alias(name) for name, turned in zip(VALUES, TURNED)])


def _buckets(docs: DataFrame) -> DataFrame:
    """(bucket, node): each distinct line under a hash of every band of its MinHash values."""
    bands = [F.xxhash64("part", F.lit(b), *VALUES[b * BAND_VALUES:(b + 1) * BAND_VALUES]) for b in range(PART_BANDS)]
    return _min_hashes(lines(docs)).select(F.explode(F.array(*bands)).alias("bucket"), F.col("key").alias("node"))


def _shingle_set(line: Column) -> Column:
    """Hashes of the distinct runs of 8 characters; a shorter line is one run itself."""
    def runs(wide: Column) -> Column:
        last = F.greatest(F.lit(0), (F.length(wide) / 4).cast("int") - SHINGLE_CHARS)
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.substring(wide, i * 4 + 1, F.lit(4 * SHINGLE_CHARS))))

    # At four bytes a character a run is cut out by its place, without a search from the start.
    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-32")), runs)))


def _parities(rows: DataFrame) -> DataFrame:
    """(key, size, p0, p1, ...): the number of distinct shingles of each line, and 1024 parities of them."""
    hashes = rows.select("key", F.explode(_shingle_set(F.col("line"))).alias("h")).select(
        "key", F.expr("shiftleft(1L, cast(h & 63 as int))").alias("bit"), F.shiftright("h", 6).bitwiseAND(F.lit(PARITY_WORDS - 1)).alias("word"))
    return hashes.groupBy("key").agg(F.count("*").cast("int").alias("size"), *[
        F.bit_xor(F.when(F.col("word") == k, F.col("bit")).otherwise(F.lit(0))).alias(f"p{k}") for k in range(PARITY_WORDS)])


def _similar(x: Column, y: Column) -> Column:
    """Whether two lines are similar; each set is bound to a name, so that it is made once."""
    sets = F.array(F.struct(_shingle_set(x).alias("x"), _shingle_set(y).alias("y")))
    return F.exists(sets, lambda s: F.size(F.array_intersect(s["x"], s["y"])) * (100 + SIMILARITY_PERCENT)
                    >= (F.size(s["x"]) + F.size(s["y"])) * SIMILARITY_PERCENT)


def similar_lines(docs: DataFrame, path: str) -> DataFrame:
    """(node, component) of the keys of lines that are linked to a different line."""
    def texts() -> DataFrame:
        return docs.sparkSession.read.parquet(f"{path}/texts")

    def parities_of(nodes: DataFrame) -> DataFrame:
        keys = sent_if_small(nodes.withColumnRenamed("node", "key"))
        lines(docs).join(keys, "key", "left_semi").select("key", "line").dropDuplicates(["key"]).write.parquet(f"{path}/texts")
        return _parities(texts()).withColumnRenamed("key", "node")

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts().select(F.col("key").alias("a"), F.col("line").alias("x")), "a").join(
            texts().select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
        return both.where(_similar(F.col("x"), F.col("y")))

    return linked_classes(_buckets(docs).repartition("bucket"), parities_of, lambda a, b: may_link(a, b, SIMILARITY_PERCENT), verify, path)


def _with_repeated_rows_marked(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``_again``: whether another row equal in doc_id and text stands for this one.

    Only such rows are written down, with a number each, so that one of them can be told from the others.
    """
    spark = docs.sparkSession
    docs.groupBy(F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_version")).count().where("count > 1").drop(
        "count").write.parquet(f"{path}/repeated_rows")
    repeated = sent_if_small(spark.read.parquet(f"{path}/repeated_rows"))
    if repeated.isEmpty():
        return docs.withColumn("_again", F.lit(False))
    own = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    docs.join(repeated, own, "left_semi").withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/equal_rows")
    equal = spark.read.parquet(f"{path}/equal_rows")
    first = equal.groupBy("doc_id", F.xxhash64("text")).agg(F.min("_row").alias("_row")).select("_row", F.lit(False).alias("_again"))
    marked = equal.join(first, "_row", "left").select(*docs.columns, F.coalesce("_again", F.lit(True)).alias("_again"))
    return docs.join(repeated, own, "left_anti").withColumn("_again", F.lit(False)).unionByName(marked)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line left in one place only.

    Adds ``n_lines``, the lines that aren't blank, and ``n_removed`` of them. Of equal or similar
    lines the first one in order of doc_id stays, a null id before all others; then a hash of the text
    and the position decide. Of rows equal in doc_id and text one keeps its lines and the others lose
    all of theirs. Blank lines stay, a null text stays null, other columns are passed on, and an empty table gives no rows. Columns that are named like
    the two added ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    path = new_run_dir(docs.sparkSession, "line-dedup")
    classes = similar_lines(docs, path)
    # One number for (doc_id, 31 bits of the version, pos), whose least value is found without sorting.
    within = F.col("version").bitwiseAND(F.lit((1 << 31) - 1)) * F.lit(1 << 31) + F.col("pos")
    place = F.coalesce("doc_id", F.lit(-(1 << 63))).cast("decimal(20,0)") * F.lit(1 << 62).cast("decimal(19,0)") + within
    # Both tables joined below have one narrow row for each key: hashing them saves sorting all lines.
    placed = lines(docs).select("doc_id", "version", "pos", "key", place.alias("place")).join(
        classes.withColumnRenamed("node", "key").hint("shuffle_hash"), "key", "left").withColumn("root", F.coalesce("component", "key"))
    first = placed.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    repeats = placed.join(first.hint("shuffle_hash"), "root").where("place != first").groupBy(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).agg(F.collect_set("pos").alias("_repeats"))
    repeats.write.parquet(f"{path}/repeats")
    repeats = sent_if_small(docs.sparkSession.read.parquet(f"{path}/repeats"))
    parts = F.split("text", "\n")
    kept = F.array_join(F.filter(parts, lambda line, i: F.when(
        F.col("_again"), F.trim(line) == "").otherwise(~F.coalesce(F.array_contains("_repeats", i), F.lit(False)))), "\n")
    full = F.size(F.filter(parts, lambda line: F.trim(line) != ""))
    own = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    return _with_repeated_rows_marked(docs, path).join(repeats, own, "left").select(
        *[F.when(F.col("_repeats").isNull() & ~F.col("_again"), F.col(c)).otherwise(kept).alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.when(F.col("text").isNull(), 0).otherwise(full), F.lit(0)).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).when(F.col("_again"), full).otherwise(F.coalesce(F.size("_repeats"), F.lit(0))).alias("n_removed"))
