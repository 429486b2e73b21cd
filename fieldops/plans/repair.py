"""Nightly repair of the dashboard views that the change stream keeps.

A stream that missed or misread changes leaves stale rows. The views are computed again from the
jobs table, every row that disagrees is reported, and the recomputed views are stored.

Daily metrics and technician load have few rows and are compared whole. Map points are as many as
jobs: both sides are first summed up in a checksum for each range of ids, and only the ranges whose
checksums differ are joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.schemas import JOB_COLUMNS
from fieldops.session import new_run_dir, to_instant, ts
from fieldops.sources.store import TableStore
from fieldops.streaming.changelog import daily_metrics_of, geo_view_of, technician_load_of

CHECKSUM_RANGE = 10_000
# When a row was last refreshed says nothing about whether it is right.
FRESHNESS = ("last_refreshed_at", "updated_at")


def images_of(jobs: DataFrame, as_of=None) -> DataFrame:
    """The jobs table as current images: times cut to milliseconds, as the change log carries them."""
    times = [name for name in JOB_COLUMNS if name.endswith("_at")]
    cut = jobs.select(*[F.date_trunc("millisecond", c).alias(c) if c in times else F.col(c) for c in JOB_COLUMNS])
    return cut.withColumn("event_ts", F.coalesce("updated_at", "completed_at", "started_at", "created_at",
                                                 ts(to_instant(as_of))))


def _row(df: DataFrame, keys: list[str]) -> Column:
    return F.struct(*[c for c in df.columns if c not in (*keys, *FRESHNESS)])


def drifted_ranges(true: DataFrame, kept: DataFrame, key: str, range_size: int = CHECKSUM_RANGE) -> DataFrame:
    """(range): the ranges of ``key`` in which the two tables differ in any row."""
    def checksums(df: DataFrame, side: str) -> DataFrame:
        columns = [c for c in df.columns if c not in FRESHNESS]
        # A hash passes over nulls, so where they stand is hashed as well.
        row = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
        return df.groupBy(F.floor(F.col(key) / range_size).alias("range")).agg(
            F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)"))).alias(side))

    return checksums(true, "true").join(checksums(kept, "kept"), "range", "full_outer").where(
        ~F.col("true").eqNullSafe(F.col("kept"))).select("range")


def drift(true: DataFrame, kept: DataFrame, keys: list[str], view: str, label: Column) -> DataFrame:
    """(view, key, drift): the keys on which the two tables disagree; nulls are equal."""
    both = true.select(*keys, _row(true, keys).alias("_true")).alias("t").join(
        kept.select(*keys, _row(kept, keys).alias("_kept")).alias("k"),
        [F.col(f"t.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys], "full_outer")
    kind = F.when(F.col("_kept").isNull(), "missing").when(F.col("_true").isNull(), "extra").otherwise("differs")
    return both.where(~F.col("_true").eqNullSafe(F.col("_kept"))).select(
        *[F.coalesce(f"t.{k}", f"k.{k}").alias(k) for k in keys], kind.alias("drift")).select(
        F.lit(view).alias("view"), label.alias("key"), "drift")


def repair_views(jobs: DataFrame, daily_metrics: DataFrame, technician_load: DataFrame, map_points: DataFrame,
                 store: TableStore, as_of=None, range_size: int = CHECKSUM_RANGE) -> DataFrame:
    """Compare the kept views with those of ``jobs``, store the right ones and return every stale row.

    The right views go to ``daily_metrics``, ``technician_load`` and ``map_points`` of ``store``. A row of
    the result names the view, the key (day and status, technician or job) and the drift:
    ``missing`` from the kept view, ``extra`` in it, or ``differs``.
    """
    spark = jobs.sparkSession
    images = images_of(jobs, as_of)
    store.write_many({"daily_metrics": daily_metrics_of(images), "technician_load": technician_load_of(images, as_of),
                      "map_points": geo_view_of(images)})
    points = store.read("map_points")
    path = f"{new_run_dir(spark, 'drifted-ranges')}/ranges"
    drifted_ranges(points, map_points, "intervention_id", range_size).write.parquet(path)

    def suspect(df: DataFrame) -> DataFrame:
        ranged = df.withColumn("range", F.floor(F.col("intervention_id") / range_size))
        return ranged.join(spark.read.parquet(path), "range", "left_semi").drop("range")

    day = F.concat_ws(" ", F.coalesce(F.col("metric_date").cast("string"), F.lit("null")),
                      F.coalesce("status", F.lit("null")))
    return drift(store.read("daily_metrics"), daily_metrics, ["metric_date", "status"], "daily_metrics", day).unionByName(
        drift(store.read("technician_load"), technician_load, ["technician_id"], "technician_load",
              F.col("technician_id").cast("string"))).unionByName(
        drift(suspect(points), suspect(map_points), ["intervention_id"], "map_points",
              F.col("intervention_id").cast("string")))


# -- reference SQL (DuckDB) over the same tables ------------------------------------------------

def _views_sql(images: str) -> str:
    """(view, key, row) of all three views over current images."""
    seconds = "CAST(trunc((epoch_us(completed_at) - epoch_us(started_at)) / 1000000) AS BIGINT)"
    return f"""
SELECT 'daily_metrics' AS view, coalesce(CAST(day AS VARCHAR), 'null') || ' ' || coalesce(status, 'null') AS key,
       CAST(struct_pack(n := count(*), mean := round(sum({seconds}) / count({seconds}), 2), ratio := CASE
         WHEN status = 'VALIDATED' THEN round(100.0 * count(*) / any_value(done), 2) END) AS VARCHAR) AS content
FROM (SELECT *, count(*) FILTER (WHERE status IN ('COMPLETED', 'VALIDATED')) OVER (PARTITION BY day) AS done
      FROM (SELECT *, CAST(coalesce(planned_at, started_at, created_at, event_ts) AT TIME ZONE 'UTC' AS DATE) AS day
            FROM {images}))
GROUP BY day, status
UNION ALL
SELECT 'technician_load', CAST(technician_id AS VARCHAR),
       CAST(struct_pack(open := count(*) FILTER (WHERE status IN ('SCHEDULED', 'IN_PROGRESS')),
         today := count(*) FILTER (WHERE status IN ('COMPLETED', 'VALIDATED')
                                   AND CAST(completed_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-02-29'),
         mean := round(sum({seconds}) / count({seconds}), 2)) AS VARCHAR)
FROM {images} WHERE technician_id IS NOT NULL GROUP BY technician_id
UNION ALL
SELECT 'map_points', CAST(id AS VARCHAR),
       CAST(struct_pack(lat := CAST(latitude AS DECIMAL(9, 6)), lon := CAST(longitude AS DECIMAL(9, 6)),
                        status := status, tech := technician_id, planned := epoch_ms(planned_at)) AS VARCHAR)
FROM {images} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


_EVENT_TIME = "coalesce({}updated_at, completed_at, started_at, created_at, TIMESTAMPTZ '2024-02-29 23:59:59+00')"

REPAIR_VIEWS_SQL = f"""
WITH log AS (
  SELECT * FROM (SELECT *, {_EVENT_TIME.format('source_ts_ms, ')} AS event_ts
                 FROM intervention_changes WHERE coalesce(op, '') <> 'd')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ts DESC, source_ts_ms DESC NULLS LAST, seq DESC) = 1
), jobs AS (
  SELECT * REPLACE (date_trunc('milliseconds', planned_at) AS planned_at, date_trunc('milliseconds', started_at) AS started_at,
                    date_trunc('milliseconds', completed_at) AS completed_at, date_trunc('milliseconds', created_at) AS created_at),
         {_EVENT_TIME.format('')} AS event_ts
  FROM interventions
), kept AS ({_views_sql('log')}), fresh AS ({_views_sql('jobs')})
SELECT coalesce(f.view, k.view) AS view, coalesce(f.key, k.key) AS key,
       CASE WHEN k.key IS NULL THEN 'missing' WHEN f.key IS NULL THEN 'extra' ELSE 'differs' END AS drift
FROM fresh f FULL OUTER JOIN kept k ON f.view = k.view AND f.key = k.key
WHERE f.content IS DISTINCT FROM k.content
"""
