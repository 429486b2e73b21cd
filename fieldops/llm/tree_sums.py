"""Sums over every subtree of a forest by parallel tree contraction.

Rounds of joins alternate two steps. Rake removes all leaves and adds their values to their parents.
Compress removes nodes that have one child left, none of them neighbours, and hangs the child below the
node's parent, which takes over the node's value. Each round takes a constant share off every long branch,
so the number of rounds grows with the logarithm of the table even if one branch holds most of it.
Going back through the rounds, a leaf's total is its value then, and a compressed node's total is its
value plus the total of the child that it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.session import new_run_dir


def _named(prefix: str) -> list[str]:
    return [f"{prefix}_1", f"{prefix}_2"]


def _same(name: str, other: str) -> Column:
    return (F.col(f"{name}_1") == F.col(f"{other}_1")) & (F.col(f"{name}_2") == F.col(f"{other}_2"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node_1, node_2, *values) with each value summed over the node and all nodes below it.

    ``nodes`` has one row for each node: its two-part integer key (node_1, node_2), the key of its parent
    (up_1, up_2; null for a root), and integer columns ``values``. Parents must exist, and keys must be unique
    and not null. An empty table gives no rows.
    """
    spark, path = nodes.sparkSession, new_run_dir(nodes.sparkSession, "tree-sums")
    node, up, kid = _named("node"), _named("up"), _named("kid")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    # The keys of a node's children are kept as their exclusive or, which is the last child's key in the end.
    children = nodes.where("up_1 is not null").groupBy(*[F.col(c).alias(n) for c, n in zip(up, node)]).agg(
        F.count("*").alias("n_kids"), *[F.bit_xor(c).alias(k) for c, k in zip(node, kid)])
    zero = {c: 0 for c in ["n_kids", *kid]}
    live = stored(nodes.select(*node, *up, *values).join(children, node, "left").fillna(zero), "live-0")
    removed, rounds = [], 0
    while not live.isEmpty():
        leaves = live.where("n_kids = 0")
        raked = leaves.where("up_1 is not null").groupBy(*[F.col(c).alias(f"to_{n}") for c, n in zip(up, node)]).agg(
            F.count("*").alias("less"), *[F.bit_xor(c).alias(f"gone_{k}") for c, k in zip(node, kid)],
            *[F.sum(v).alias(f"more_{v}") for v in values])
        inner = live.where("n_kids > 0").join(raked, _same("node", "to_node"), "left")
        inner = stored(inner.select(
            *node, *up, (F.col("n_kids") - F.coalesce("less", F.lit(0))).alias("n_kids"),
            *[F.col(k).bitwiseXOR(F.coalesce(f"gone_{k}", F.lit(0))).alias(k) for k in kid],
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]), f"inner-{rounds}")

        # A node goes if chance puts it before both neighbours, so that two neighbours never go at once.
        chance = {name: F.xxhash64(*[F.col(c).cast("long") for c in _named(name)], F.lit(rounds)) for name in ("node", "up", "kid")}
        goes = F.coalesce((F.col("n_kids") == 1) & (chance["node"] > chance["up"]) & (chance["node"] > chance["kid"])
                          & F.col("up_1").isNotNull(), F.lit(False))
        chains = inner.where(goes)
        to_parent = chains.select(*[F.col(c).alias(f"to_{n}") for c, n in zip(up, node)],
                                  *[F.col(c).bitwiseXOR(F.col(k)).alias(f"swap_{k}") for c, k in zip(node, kid)],
                                  *[F.lit(None).cast("long").alias(f"new_{c}") for c in up], *[F.col(v).alias(f"more_{v}") for v in values])
        to_child = chains.select(*[F.col(k).alias(f"to_{n}") for k, n in zip(kid, node)], *[F.lit(0).cast("long").alias(f"swap_{k}") for k in kid],
                                 *[F.col(c).alias(f"new_{c}") for c in up], *[F.lit(0).alias(f"more_{v}") for v in values])
        news = to_parent.unionByName(to_child).groupBy(*[f"to_{n}" for n in node]).agg(
            *[F.bit_xor(f"swap_{k}").alias(f"swap_{k}") for k in kid], *[F.max(f"new_{c}").alias(f"new_{c}") for c in up],
            *[F.sum(f"more_{v}").alias(f"more_{v}") for v in values])
        removed.append((leaves, chains))
        rounds += 1
        live = stored(inner.where(~goes).join(news, _same("node", "to_node"), "left").select(
            *node, *[F.coalesce(f"new_{c}", c).alias(c) for c in up], "n_kids",
            *[F.col(k).bitwiseXOR(F.coalesce(f"swap_{k}", F.lit(0))).alias(k) for k in kid],
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]), f"live-{rounds}")

    totals = live.select(*node, *values)
    for k, (leaves, chains) in reversed(list(enumerate(removed))):
        below = totals.select(*[F.col(n).alias(f"to_{n}") for n in node], *[F.col(v).alias(f"below_{v}") for v in values])
        expanded = chains.join(below, _same("kid", "to_node")).select(*node, *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        done = leaves.select(*node, *values).unionByName(expanded)
        done.write.parquet(f"{path}/totals/round={k}")
        totals = spark.read.schema(done.schema).parquet(*[f"{path}/totals/round={i}" for i in range(k, len(removed))])
    return totals
