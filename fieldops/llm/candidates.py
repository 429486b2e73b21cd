"""From buckets of similar items to classes of linked items, without writing out all pairs.

Two items are candidates if a bucket holds both. Comparing all pairs of a bucket would grow with the
square of a group of copies, so each member is first compared with one hub: the member that has the most
company in all its buckets. Variants of one text often resemble that text more than each other, and the text itself,
or the variant nearest to it, shares the most buckets with the others. This joins nearly all of a group.
If there are few pairs to begin with, no hubs are sought. Then the pairs come that a bucket holds but that are in different classes still, without those
that a few features rule out. A bucket's largest class is never paired with itself there.
Every candidate pair is then compared or already connected, as if all had been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.graph import connected_components


# Rows of a key and a few numbers that a join sends to every executor: some tens of megabytes.
BROADCAST_ROWS = 1_000_000
# With so many pairs for each member of a bucket, or fewer, comparing them all costs less than a round of hubs.
FEW_PAIRS = 6


def sent_if_small(stored: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for a broadcast join, unless it has more than ``most`` rows."""
    return F.broadcast(stored) if stored.count() <= most else stored


def _with_hubs(shared: DataFrame, company: DataFrame) -> DataFrame:
    """(a, b): each member of a bucket with the one that meets the most others in all its buckets."""
    hubs = shared.join(company, "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", "node")).alias("hub"))
    return shared.join(hubs, "bucket").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def linked_classes(members: DataFrame, features_of: Callable[[DataFrame], DataFrame], near: Callable[[str, str], Column],
                   verify: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """(node, component) of each node that a verified link joins to another.

    ``members`` has a row (bucket, node) for each bucket of a node, dealt by bucket. ``features_of`` takes nodes (node) and returns
    them with size and parities (size, p0, p1, ...), which ``near(a, b)`` compares under the prefixes ``a`` and ``b`` to
    rule out pairs. ``verify`` takes pairs (a, b) and returns those that link. Intermediate tables go below ``path``.
    """
    spark = members.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def side(name: str) -> DataFrame:
        return features.select(*[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in features.columns])

    counts = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(members.join(counts, "bucket"), "shared")
    company = stored(shared.groupBy("node").agg(F.sum("members").alias("company")), "company")
    features = stored(features_of(company.select("node")), "features")

    many = shared.agg(F.sum(F.col("members") - 1) > 2 * FEW_PAIRS * F.count("*")).first()[0]
    if many:
        to_hubs = _with_hubs(shared, company).join(side("a"), "a").join(side("b"), "b").where(near("a", "b"))
        pairs = stored(to_hubs.select("a", "b"), "hub_pairs")
        classes = connected_components(stored(verify(pairs).select("a", "b"), "hub_links"))
        # A bucket of two has been compared, and one that holds a single class is done.
        placed = shared.where("members > 2").join(classes, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
        left = stored(placed.join(mixed, "bucket").select("bucket", "node", "component", (F.col("component") == F.col("main")).alias("largest")), "open")
    else:
        left = shared.select("bucket", "node", F.col("node").alias("component"), F.lit(False).alias("largest"))

    full = left.join(features, "node")
    sides = [full.select("bucket", *[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in full.columns if c != "bucket"]) for name in "ab"]
    found = sides[0].where("not a_largest").join(sides[1], "bucket").where("b_largest or a < b").where(
        (F.col("a_component") != F.col("b_component")) & near("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(verify(stored(found.join(pairs, ["a", "b"], "left_anti") if many else found, "open_pairs")).select("a", "b"), "open_links")
    if not many:
        return connected_components(links)
    if links.isEmpty():
        return classes
    return connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))
