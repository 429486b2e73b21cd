"""A keyed table kept as sorted runs: changes are appended, merged on reading and compacted now and then.

``append`` writes only the rows that changed, as a new run. Reading merges the runs: of each key
the row of the newest run counts, and a row marked as gone hides the older ones. When the newest
runs together reach half the size of the run before them they are merged into one, so there are
few runs and each row is rewritten a number of times that grows with the logarithm of the table.

A run counts once its marker is written, after its data. The marker of a merged run makes those
it replaces obsolete in the same step, so a reader sees each change whole. Replaced runs are
removed one merge later, which leaves their readers time to finish; runs written by an earlier
process stay on disk.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fieldops.sources.store import remove_folder

GONE = "_gone"
_MARKER = "name string, first long, last long, rows long"


class MergeTable:
    """Rows of ``schema`` under ``path``, one for each ``key``; steps are numbered by the caller."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self._stored = StructType([*schema.fields, StructField(GONE, BooleanType())])
        self._known: list[Row] | None = None
        self._own: set[str] = set()
        self._replaced: list[Row] = []

    def runs(self) -> list[Row]:
        """The runs that count, oldest first: those that no other one contains."""
        if self._known is None:
            try:
                self._known = self.spark.read.schema(_MARKER).parquet(f"{self.path}/runs/*").collect()
            except AnalysisException:
                self._known = []
        kept: list[Row] = []
        for run in sorted(self._known, key=lambda r: (r.first, -r.last, r.name)):
            if not kept or run.last > kept[-1].last:
                kept.append(run)
        return kept

    def append(self, changes: DataFrame, step: int) -> None:
        """Add the changed rows of ``step``, at most one for a key; a true ``_gone`` removes its key.

        A step that is already part of the table is left out, so repeating one changes nothing.
        """
        runs = self.runs()
        if runs and runs[-1].last >= step:
            return
        self._write(changes, step, step)
        runs = self.runs()
        first, rows = len(runs) - 1, runs[-1].rows
        while first and runs[first - 1].rows <= 2 * rows:
            first -= 1
            rows += runs[first].rows
        if first < len(runs) - 1:
            merged = self._merge(runs[first:])
            if not first:  # nothing older is left for removed keys to hide
                merged = merged.where(~F.col(GONE))
            self._write(merged.repartitionByRange(self.key).sortWithinPartitions(self.key), runs[first].first, step)
            self._remove(self._replaced)
            self._replaced = runs[first:]

    def read(self, low: int | None = None, high: int | None = None) -> DataFrame:
        """The current rows, with keys from ``low`` to ``high`` if given, which skips other parts of sorted runs."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self._merge(runs, low, high).where(~F.col(GONE)).drop(GONE)

    def _merge(self, runs: list[Row], low: int | None = None, high: int | None = None) -> DataFrame:
        def rows(run: Row) -> DataFrame:
            found = self.spark.read.schema(self._stored).parquet(f"{self.path}/data/{run.name}")
            return found if low is None else found.where(F.col(self.key).between(low, high))

        oldest, *later = runs
        if not later:
            return rows(oldest)
        row = F.struct(*self._stored.fieldNames())
        newest = reduce(DataFrame.unionByName, [rows(r).withColumn("_step", F.lit(r.last)) for r in later]) \
            .groupBy(F.col(self.key).alias("_key")).agg(F.max_by(row, "_step").alias("_row")).select("_row.*")
        return rows(oldest).join(newest.select(self.key), self.key, "left_anti").unionByName(newest)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"{first:09d}-{last:09d}-{uuid.uuid4().hex[:12]}"
        data = f"{self.path}/data/{name}"
        rows.select(*self._stored.fieldNames()).write.parquet(data)
        n_rows = self.spark.read.schema(self._stored).parquet(data).count()
        marker = self.spark.range(1).select(
            F.lit(name).alias("name"), F.lit(first).cast("long").alias("first"), F.lit(last).cast("long").alias("last"),
            F.lit(n_rows).cast("long").alias("rows"))
        marker.write.parquet(f"{self.path}/runs/{name}")
        self._own.add(name)
        self._known.append(Row(name=name, first=first, last=last, rows=n_rows))

    def _remove(self, runs: list[Row]) -> None:
        """Remove replaced runs that this object wrote, each marker before its data."""
        for run in runs:
            if run.name in self._own:
                for part in ("runs", "data"):
                    remove_folder(self.spark, f"{self.path}/{part}/{run.name}")
                self._known.remove(run)
