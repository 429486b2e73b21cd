"""Incremental maintenance of the current jobs table and the dashboard views from the stream.

Per micro-batch the work is proportional to the batch, not to the whole state:

* The newest image per job lives in the streaming state store; each batch delivers only the
  jobs whose image changed.
* The stored current table and the map points take only the changed rows, as new runs that are
  merged on reading and compacted now and then (``sources.merge_table``).
* Daily metrics and technician load are kept as exact running sums (counts, summed seconds,
  numbers of durations) updated by signed deltas: +1 for each new image, -1 for the image it
  replaces. The published views are projections of these small state tables.
* The newest event time of a day or technician can only rise while its jobs stay; it can fall
  only when the job holding it leaves the group (a moved planned day, a reassignment). Only
  then is that group's maximum recomputed from the current table.

Replays are idempotent: the old images of a batch are staged under the batch id before
anything is applied, the state tables are versioned by batch id, and the merged tables leave out
a batch that they already hold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from fieldops.functions.exprs import is_done, is_open, mean_seconds_2dp, ratio_2dp, whole_seconds_between
from fieldops.operators.changelog import EVENT_COLUMNS
from fieldops.schemas import GEO_VIEW
from fieldops.session import day_range, to_instant, ts
from fieldops.sources.merge_table import GONE, MergeTable
from fieldops.sources.store import TableStore, remove_folder

# Versions of the running sums left for readers that have just looked one up.
KEPT_VERSIONS = 3
ALL_VIEWS = ("daily_metrics", "technician_load", "map_points")

_IMAGE_COLUMNS = ["id", "status", "technician_id", "planned_at", "started_at", "completed_at", "created_at",
                  "event_ts"]


class IncrementalViews:
    """State and views under ``root``: the merged tables ``current/`` and ``geo/``, ``stage/`` (per
    batch) and a versioned ``store/`` of the running sums. ``views`` names those kept current."""

    def __init__(self, spark: SparkSession, root: str, current_schema: StructType, as_of=None,
                 views: tuple[str, ...] = ALL_VIEWS, clock=None):
        self.spark = spark
        self.views = views
        self.root = root.rstrip("/")
        self.as_of = to_instant(as_of)
        # ``clock`` (a callable returning the current time) moves "today" between batches.
        self.clock = clock
        self.current = MergeTable(spark, f"{self.root}/current", current_schema, "id")
        self.geo = MergeTable(spark, f"{self.root}/geo", GEO_VIEW, "intervention_id")
        self.store = TableStore(spark, f"{self.root}/store")
        self._staged: str | None = None

    # -- per-image features ---------------------------------------------------------------------

    def _features(self, prefix: str) -> list[Column]:
        def c(name):
            return F.col(prefix + name)
        lo, hi = day_range(self.as_of.date(), self.as_of.date())
        secs = whole_seconds_between(c("started_at"), c("completed_at"))
        return [
            F.to_date(F.coalesce(c("planned_at"), c("started_at"), c("created_at"), c("event_ts"))).alias("day"),
            c("status").alias("status"), c("technician_id").alias("tech"), c("event_ts").alias("ets"),
            secs.cast("decimal(38,0)").alias("secs"), secs.isNotNull().cast("long").alias("timed"),
            is_open(c("status")).cast("long").alias("open"),
            (is_done(c("status")) & (c("completed_at") >= ts(lo)) & (c("completed_at") < ts(hi)))
            .cast("long").alias("today"),
        ]

    def _sides(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(new image features, old image features) of the changed jobs, keyed by id."""
        new = pairs.select("id", *self._features(""))
        old = pairs.where(F.col("has_old")).select("id", *self._features("old_"))
        return new, old

    # -- one micro-batch ------------------------------------------------------------------------

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        if self.clock is not None:
            self.as_of = to_instant(self.clock())
        stage = TableStore(self.spark, f"{self.root}/stage/b{batch_id:09d}")
        if self._staged not in (None, stage.root):  # a new batch begins once the one before is committed
            remove_folder(self.spark, self._staged)
            self._staged = None
        if stage.latest_version("pairs") is None:
            changed = changed.select(*EVENT_COLUMNS).persist()
            low, high = changed.agg(F.min("id"), F.max("id")).first()
            if low is None:
                changed.unpersist()
                return
            old = self.current.read(low, high).select(
                "id", *[F.col(c).alias("old_" + c) for c in _IMAGE_COLUMNS if c != "id"],
                F.lit(True).alias("has_old"))
            stage.write("pairs", changed.join(old, "id", "left").withColumn(
                "has_old", F.coalesce("has_old", F.lit(False))))
            self._staged = stage.root
            changed.unpersist()
        pairs = stage.read("pairs")
        self.current.append(pairs.select(*EVENT_COLUMNS, F.lit(False).alias(GONE)), batch_id)
        new, old = self._sides(pairs)
        # Both sides are read by several views: keep them for the batch.
        new, old = new.persist(), old.persist()
        steps = {"map_points": lambda: self._apply_geo(pairs, batch_id),
                 "daily_metrics": lambda: self._apply_daily(new, old, batch_id),
                 "technician_load": lambda: self._apply_load(new, old, batch_id)}
        # The views are independent: run their (small) jobs concurrently.
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for done in [pool.submit(steps[name]) for name in self.views]:
                done.result()
        new.unpersist()
        old.unpersist()
        for state in ("daily_state", "load_state"):
            self.store.remove_old(state, KEPT_VERSIONS)

    def _apply_geo(self, pairs: DataFrame, batch_id: int) -> None:
        """Put in the changed jobs that are located and take out those that are not."""
        self.geo.append(pairs.select(
            F.col("id").alias("intervention_id"),
            F.round("latitude", 6).try_cast("decimal(9,6)").alias("latitude"),
            F.round("longitude", 6).try_cast("decimal(9,6)").alias("longitude"),
            "status", "technician_id", "planned_at", F.coalesce("updated_at", "event_ts").alias("updated_at"),
            (F.col("latitude").isNull() | F.col("longitude").isNull()).alias(GONE)), batch_id)

    def _previous(self, name: str, schema: StructType, batch_id: int) -> DataFrame:
        earlier = [v for v in self.store.versions(name) if v <= batch_id]
        if earlier:
            return self.store.read(name, schema, version=earlier[-1])
        return self.spark.createDataFrame([], schema)

    def _merge_sums(self, state: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
        cond = None
        for k in keys:
            c = F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}"))
            cond = c if cond is None else cond & c
        joined = state.alias("s").join(delta.alias("d"), cond, "full_outer")
        cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in keys]
        cols += [(F.coalesce(F.col(f"s.{m}"), F.lit(0)) + F.coalesce(F.col(f"d.{m}"), F.lit(0))).alias(m)
                 for m in measures]
        cols.append(F.col("s.last_ts").alias("_stored_last"))
        return joined.select(*cols)

    def _new_maxima(self, merged: DataFrame, group: str, new: DataFrame, old: DataFrame,
                    full_recompute) -> DataFrame:
        """Per group: the newest event time after the batch (exact)."""
        risen = new.where(F.col(group).isNotNull()).groupBy(group).agg(F.max("ets").alias("_risen"))
        stored = merged.select(group, "_stored_last").where(F.col(group).isNotNull()).distinct() \
            .groupBy(group).agg(F.max("_stored_last").alias("_stored_last"))
        leavers = old.join(new.select("id", F.col(group).alias("_to")), "id") \
            .where(F.col(group).isNotNull() & ~F.col(group).eqNullSafe(F.col("_to"))) \
            .join(stored, group).where(F.col("ets") >= F.col("_stored_last")).select(group).distinct()
        lost = [r[group] for r in leavers.collect()]
        base = stored.join(risen, group, "full_outer").select(
            group, F.greatest("_stored_last", "_risen").alias("last_ts"))
        if lost:
            exact = full_recompute(lost)
            base = base.join(F.broadcast(exact.select(group).distinct()), group, "left_anti").unionByName(exact)
        return base

    def _apply_daily(self, new: DataFrame, old: DataFrame, batch_id: int) -> None:
        measures = ["total_count", "sum_secs", "timed"]
        delta = new.select("day", "status", F.lit(1).alias("total_count"), F.col("secs").alias("sum_secs"),
                           "timed").unionByName(
            old.select("day", "status", F.lit(-1).alias("total_count"), (-F.col("secs")).alias("sum_secs"),
                       (-F.col("timed")).alias("timed"))) \
            .groupBy("day", "status").agg(*[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in measures]) \
            .withColumnRenamed("day", "metric_date")
        state = self._previous("daily_state", DAILY_STATE, batch_id)
        merged = self._merge_sums(state, delta, ["metric_date", "status"], measures).persist()

        def recompute(days):
            cur = self.current.read().select(*self._features("")).where(F.col("day").isin(days))
            return cur.groupBy(F.col("day").alias("metric_date")).agg(F.max("ets").alias("last_ts"))

        maxima = self._new_maxima(merged, "metric_date", new.withColumnRenamed("day", "metric_date"),
                                  old.withColumnRenamed("day", "metric_date"), recompute)
        out = merged.where(F.col("total_count") > 0).drop("_stored_last").join(maxima, "metric_date", "left")
        self.store.write("daily_state", out.select(*DAILY_STATE.fieldNames()), version=batch_id + 1)
        merged.unpersist()

    def _apply_load(self, new: DataFrame, old: DataFrame, batch_id: int) -> None:
        measures = ["jobs", "open_count", "completed_today", "sum_secs", "timed"]
        state = self._previous("load_state", LOAD_STATE, batch_id)
        today = self.as_of.date()
        stored_days = [r.for_day for r in state.select("for_day").distinct().collect()]
        if stored_days and stored_days != [today]:
            # The date moved on: "completed today" of every technician changes, so the load
            # sums are rebuilt once from the current table.
            self.store.write("load_state", self._load_from_current(), version=batch_id + 1)
            return

        def signed(df, sign):
            s = F.lit(sign)
            return df.where(F.col("tech").isNotNull()).select(
                F.col("tech").alias("technician_id"), s.alias("jobs"), (s * F.col("open")).alias("open_count"),
                (s * F.col("today")).alias("completed_today"), (s * F.col("secs")).alias("sum_secs"),
                (s * F.col("timed")).alias("timed"))

        delta = signed(new, 1).unionByName(signed(old, -1)).groupBy("technician_id").agg(
            *[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in measures])
        merged = self._merge_sums(state.drop("for_day"), delta, ["technician_id"], measures).persist()

        def recompute(techs):
            cur = self.current.read().where(F.col("technician_id").isin(techs))
            return cur.groupBy("technician_id").agg(F.max("event_ts").alias("last_ts"))

        maxima = self._new_maxima(merged, "technician_id", new.withColumnRenamed("tech", "technician_id"),
                                  old.withColumnRenamed("tech", "technician_id"), recompute)
        out = merged.where(F.col("jobs") > 0).drop("_stored_last").join(maxima, "technician_id", "left") \
            .withColumn("for_day", F.lit(today))
        self.store.write("load_state", out.select(*LOAD_STATE.fieldNames()), version=batch_id + 1)
        merged.unpersist()

    def _load_from_current(self) -> DataFrame:
        rows = self.current.read().select(*self._features(""))
        return rows.where(F.col("tech").isNotNull()).groupBy(F.col("tech").alias("technician_id")).agg(
            F.count(F.lit(1)).alias("jobs"), F.sum("open").alias("open_count"),
            F.sum("today").alias("completed_today"), F.sum("secs").alias("sum_secs"), F.sum("timed").alias("timed"),
            F.max("ets").alias("last_ts"),
        ).withColumn("for_day", F.lit(self.as_of.date())).select(*LOAD_STATE.fieldNames())

    # -- published views ------------------------------------------------------------------------

    def daily_metrics(self) -> DataFrame:
        state = self.store.read("daily_state", DAILY_STATE)
        day = Window.partitionBy("metric_date")
        v = F.sum(F.when(F.col("status") == "VALIDATED", F.col("total_count"))).over(day)
        c = F.sum(F.when(F.col("status") == "COMPLETED", F.col("total_count"))).over(day)
        with_counts = state.withColumn("_v", v).withColumn("_c", c)
        done = F.coalesce(F.col("_v"), F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0))
        return with_counts.select(
            "metric_date", "status", "total_count",
            mean_seconds_2dp(F.col("sum_secs") * F.lit(1_000_000), F.col("timed")).alias("avg_completion_seconds"),
            F.when(F.col("status") == "VALIDATED", ratio_2dp(F.col("_v"), done)).alias("validation_ratio"),
            F.col("last_ts").alias("last_refreshed_at"))

    def technician_load(self) -> DataFrame:
        state = self.store.read("load_state", LOAD_STATE)
        return state.select(
            "technician_id", "open_count", "completed_today",
            mean_seconds_2dp(F.col("sum_secs") * F.lit(1_000_000), F.col("timed")).alias("avg_completion_seconds"),
            F.col("last_ts").alias("last_refreshed_at"))

    def status_trends(self) -> DataFrame:
        """Current jobs per day and status, all days."""
        return self.store.read("daily_state", DAILY_STATE).select("metric_date", "status", "total_count")

    def geo_view(self) -> DataFrame:
        return self.geo.read()

    def current_table(self) -> DataFrame:
        return self.current.read()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Running sums behind the published daily metrics and technician load.
DAILY_STATE = _schema(("metric_date", DateType()), ("status", StringType()), ("total_count", LongType()),
                      ("sum_secs", DecimalType(38, 0)), ("timed", LongType()), ("last_ts", TimestampType()))
LOAD_STATE = _schema(("technician_id", LongType()), ("jobs", LongType()), ("open_count", LongType()),
                     ("completed_today", LongType()), ("sum_secs", DecimalType(38, 0)), ("timed", LongType()),
                     ("last_ts", TimestampType()), ("for_day", DateType()))
