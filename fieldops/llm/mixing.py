"""Mixing of sources to target weights by Poisson replication.

Each source gets the mean number of copies that brings it to its share of the mixture. A document's
own number is drawn by inverting the Poisson distribution at a uniform number hashed from the seed
and the document, so a rerun or a lost task draws the same. Copies are then dealt over all
partitions and ordered by a second hash: a global shuffle that needs no row numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Larger means are split, because the terms of the distribution get too many and too small.
MEAN_AT_MOST = 8.0


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def poisson_quantile(u: Column, mean: Column, most: float) -> Column:
    """The least k whose Poisson distribution function exceeds ``u``, for means up to ``most``.

    Adds up the terms mean^k e^-mean / k! until they pass u. The sum runs far enough for ``most``
    that the rest of the distribution is below the resolution of u.
    """
    terms = math.ceil(most + 10 * math.sqrt(most) + 20)
    start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("term"), F.exp(-mean).alias("below"))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), start,
        lambda s, i: F.when(u < s["below"], s).otherwise(F.struct(
            i.alias("k"), (s["term"] * mean / i).alias("term"), (s["below"] + s["term"] * mean / i).alias("below"))))
    return end["k"]


def poisson_copies(mean: Column, *key: Column) -> Column:
    """A Poisson number of any mean, the same for the same key: the sum of numbers of small means."""
    parts = F.greatest(F.lit(1), F.ceil(mean / MEAN_AT_MOST).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + poisson_quantile(
        uniform(*key, part), mean / parts, MEAN_AT_MOST))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, most: float | None) -> DataFrame:
    """(source, rate): the mean number of copies that gives each source its share of all text.

    ``weights`` names each source's share; those it leaves out get none. Without it, shares are the
    sources' sizes to the power of ``temperature``. The mixture is as large as ``docs``. If that would repeat
    a source more than ``most`` times, all rates are lowered alike: the mixture is smaller, its shares hold.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(temperature))
    else:
        entries = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        share = F.coalesce(F.create_map(*entries)[F.coalesce("source", F.lit(""))], F.lit(0.0)) if entries else F.lit(0.0)
    shares = sizes.withColumn("share", share)
    total = shares.agg(F.sum("size").alias("all_size"), F.sum("share").alias("all_shares"))
    rate = F.col("share") * F.col("all_size") / F.col("all_shares") / F.col("size")
    rates = shares.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    if most is None:
        return rates
    highest = rates.agg(F.max("rate").alias("highest"))
    return rates.join(F.broadcast(highest)).select(
        "source", (F.col("rate") * F.lit(float(most)) / F.greatest("highest", F.lit(float(most)))).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                most: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated as often as drawn, in random order over all partitions.

    Keeps the columns of ``docs``; needs ``doc_id``, ``source`` and ``text``. Rows of a null source
    count as one source. Rows equal in doc_id and text draw the same number, each for itself. An
    empty table gives no rows.
    """
    rates = repetition_rates(docs, weights, temperature, most).select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    key = [F.col("doc_id"), F.xxhash64("text")]
    drawn = poisson_copies(F.col("_rate"), F.lit(seed), *key)
    copies = docs.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", drawn).where("_copies > 0")
    dealt = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).withColumn(
        "_place", F.xxhash64(F.lit(seed + 1), *key, F.col("_copy")))
    return dealt.repartition("_place").sortWithinPartitions("_place").select(*docs.columns)
