"""Connected components of a link table as a distributed union-find.

Alternating star contraction: every node hangs its larger neighbours below its smallest one, then
its smaller neighbours and itself below the smallest, until nothing changes. Each round is two
grouped minima and joins, its result is checkpointed in the shared folder, and only a count and a
checksum reach the driver. A node with very many links is a skewed join key, which adaptive
execution splits; its minimum is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import ensure_checkpoint_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(u, m): the smallest of u and its linked nodes, for each node u that has links."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hung = both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them (edges: u > v)."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return hung.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``: the smallest node that links reach from it.

    ``links`` has one row per undirected link in columns ``a`` and ``b`` of any ordered type.
    Repeated links, both directions and self-links are allowed; a self-linked node without other
    links has no row, nor have links with a null end. An empty table gives no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    edges = links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
