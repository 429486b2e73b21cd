"""Numbering rows in one total order without funnelling them through a single task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one partition. Instead the
rows are range-partitioned on the order, sorted within each partition and tagged with their
partition and local position. The tagged rows are checkpointed to the shared checkpoint folder,
so the partition assignment is fixed once and every later read sees the same one (a range
partitioning recomputed from unordered shuffle output could draw other bounds). The
per-partition counts (one small row per partition) are then turned into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[str | Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order on the rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row for each partition, so the broadcast is as small as the cluster's task list.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1)) \
        .drop("_mid", "_part", "_pos", "_offset")


def prefix_max_before(df: DataFrame, order: str, value: str, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value`` over all rows strictly earlier in ``order`` (unique).

    Computed as a running maximum inside range partitions plus the maximum of all earlier
    partitions, so no single task sees the whole table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    maxima = parted.groupBy("_part").agg(F.max(value).alias("_max"))
    earlier = maxima.select("_part", F.max("_max").over(before).alias("_earlier"))
    local = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.withColumn("_local_max", F.max(value).over(local)).join(F.broadcast(earlier), "_part")
        .withColumn(name, F.greatest("_local_max", "_earlier"))
        .drop("_part", "_local_max", "_earlier")
    )
