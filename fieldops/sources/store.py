"""Versioned Parquet tables: the sinks behind the stored views and the updated tables.

Each write goes to a new version folder and becomes visible only once a commit marker for it
is written after the data job succeeded, so a reader never sees half a table and a job never
overwrites a path that its own plan reads. Upsert, range replacement and overwrite are plain
DataFrame compositions written as a new version.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

_COMMIT = StructType([StructField("version", LongType(), False)])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder on any store; callers pass only folders that they wrote themselves."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


class TableStore:
    """A folder of named tables, each a sequence of committed versions ``name/vNNNNNNNNN``.

    A version becomes visible when its commit marker ``name/commits/vNNNNNNNNN`` (one row
    holding the version number) is written, which happens only after its data job succeeded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, set[int]] = {}
        self._own: dict[str, list[int]] = {}
        self._lock = threading.Lock()

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:09d}"

    def _marker(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/commits/v{version:09d}"

    def versions(self, name: str, refresh: bool = False) -> list[int]:
        """Committed versions of a table, oldest first (empty when it was never written).

        The folder is listed once per table; later commits made through this store are
        remembered, so a long-running job does not list the folder before every step.
        """
        if refresh or name not in self._known:
            try:
                rows = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/{name}/commits/v*").collect()
                self._known[name] = {r.version for r in rows}
            except AnalysisException:
                self._known[name] = set()
        return sorted(self._known[name])

    def latest_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def read(self, name: str, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The newest committed version (or the given one); an empty frame or None when absent."""
        if version is None:
            version = self.latest_version(name)
        if version is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or exactly ``version``, replacing it) and commit it.

        Rewriting a given version makes replays of the same step idempotent.
        """
        if version is None:
            last = self.latest_version(name)
            version = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(self.path(name, version))
        self.spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("overwrite").parquet(
            self._marker(name, version))
        with self._lock:
            self._known.setdefault(name, set()).add(version)
            self._own.setdefault(name, []).append(version)
        return version

    def remove_old(self, name: str, keep: int) -> None:
        """Remove the versions written through this store, but for the newest ``keep``."""
        for version in self._own.get(name, [])[:-keep]:
            remove_folder(self.spark, self._marker(name, version))
            remove_folder(self.spark, self.path(name, version))
            self._own[name].remove(version)
            self._known[name].discard(version)

    def write_many(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write independent tables concurrently (one Spark job each) and commit them all."""
        for name in tables:
            self.versions(name)
        with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}


def upsert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace rows by key: rows of ``delta`` win over ``target`` rows with equal keys."""
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def replace_where(target: DataFrame, fresh: DataFrame, covered: Column) -> DataFrame:
    """Replace every target row matching ``covered`` by ``fresh``; other rows stay.

    Groups that vanished inside the covered range disappear, unlike a keyed upsert.
    """
    return target.where(~F.coalesce(covered, F.lit(False))).unionByName(fresh.select(*target.columns))


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove target rows whose key appears in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), keys, "left_anti")
