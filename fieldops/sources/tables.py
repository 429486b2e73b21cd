"""Readers for the operational tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldops.schemas import TABLES
from fieldops.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{base_dir}/{name}.parquet`` with its declared schema.

    Column pruning and filters written later on the DataFrame reach the Parquet scan.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, d).interventions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = use_utc(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """Read an operational table over JDBC, split into ``partitions`` ranges of ``id``.

    Each partition issues its own range query, so the read is spread over the executors; the
    result is cast to the declared schema (decimal coordinates, timestamps) by column name.
    """
    use_utc(spark)
    raw = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                          numPartitions=partitions, properties=properties)
    schema = TABLES[name]
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
