"""Refresh and backfill of the three stored dashboard views.

``refresh_analytics`` rebuilds the views from one snapshot of the jobs table under a single
refresh time: daily metrics are replaced for the refreshed day range only (days outside it
stay, emptied groups inside it go), technician load and map points are overwritten.
``backfill_analytics`` computes the views for a list of imported references and upserts them.
Every write is a new committed version in a ``TableStore``, so reruns are idempotent and a
reader never sees a half-written view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.exprs import (
    is_done,
    is_open,
    job_reporting_day,
    mean_seconds_2dp,
    micros_between,
    sum_micros,
)
from fieldops.operators import views
from fieldops.operators.imports import restrict_to_references
from fieldops.schemas import DAILY_METRICS, GEO_VIEW, TECHNICIAN_LOAD
from fieldops.session import day_range, to_instant, ts
from fieldops.sources.store import TableStore, replace_where, upsert


def refresh_analytics(jobs: DataFrame, store: TableStore, as_of: datetime | str | None = None,
                      history_days: int = 14, snapshot: bool = False) -> DataFrame:
    """Rebuild daily metrics (for the refreshed days), technician load and map points.

    With ``snapshot`` the jobs are first checkpointed to the shared folder so that the three
    views read one consistent copy of a source that may change underneath (JDBC, a live table).
    Returns the stored daily metrics of the refreshed range.
    """
    as_of = to_instant(as_of)
    if snapshot:
        jobs = jobs.checkpoint(eager=True)
    start, today = views.history_window(as_of, history_days)
    fresh = views.daily_metrics_between(jobs, start, today, as_of)
    current = store.read("daily_metrics", DAILY_METRICS)
    covered = F.col("metric_date").between(F.lit(start), F.lit(today))
    store.write_many({
        "daily_metrics": replace_where(current, fresh, covered),
        "technician_load": views.technician_load(jobs, as_of),
        "geo_view": views.geo_view(jobs, as_of),
    })
    return store.read("daily_metrics", DAILY_METRICS).where(covered)


def backfill_daily_metrics(listed: DataFrame) -> DataFrame:
    """Daily metrics of listed jobs: reporting day, mean on COMPLETED rows only, ratio on
    VALIDATED rows, freshness = latest updated_at of the group."""
    rows = listed.select(
        job_reporting_day().alias("metric_date"), "status",
        micros_between("started_at", "completed_at").alias("_us"), "updated_at",
    )
    grouped = rows.groupBy("metric_date", "status").agg(
        F.count(F.lit(1)).alias("total_count"),
        sum_micros(F.col("_us")).alias("_sum_us"),
        F.count("_us").alias("_n_us"),
        F.max("updated_at").alias("last_refreshed_at"),
    )
    return views.status_counts_with_ratio(grouped, ["metric_date"]).select(
        "metric_date", "status", "total_count",
        F.when(F.col("status") == "COMPLETED", mean_seconds_2dp(F.col("_sum_us"), F.col("_n_us")))
        .cast("decimal(12,2)").alias("avg_completion_seconds"),
        "validation_ratio", "last_refreshed_at",
    )


def backfill_technician_load(listed: DataFrame, as_of: datetime) -> DataFrame:
    """Technician load over listed jobs with freshness from their latest updated_at."""
    lo, hi = day_range(as_of.date(), as_of.date())
    today = is_done() & (F.col("completed_at") >= ts(lo)) & (F.col("completed_at") < ts(hi))
    us = micros_between("started_at", "completed_at")
    return (
        listed.where(F.col("technician_id").isNotNull()).groupBy("technician_id").agg(
            F.count_if(is_open()).alias("open_count"),
            F.count_if(today).alias("completed_today"),
            sum_micros(us).alias("_sum_us"), F.count(us).alias("_n_us"),
            F.max("updated_at").alias("last_refreshed_at"),
        ).select("technician_id", "open_count", "completed_today",
                 mean_seconds_2dp(F.col("_sum_us"), F.col("_n_us")).alias("avg_completion_seconds"),
                 "last_refreshed_at")
    )


def backfill_analytics(jobs: DataFrame, references: DataFrame, store: TableStore,
                       as_of: datetime | str | None = None) -> DataFrame:
    """Compute the three views for jobs whose reference is listed (exact match) and upsert.

    The upsert replaces whole (day, status) groups with totals of the listed jobs only, which
    makes this an initial load rather than an incremental update. Returns the computed daily
    metric rows.
    """
    as_of = to_instant(as_of)
    listed = restrict_to_references(jobs, references)
    metrics = backfill_daily_metrics(listed)
    store.write_many({
        "daily_metrics": upsert(store.read("daily_metrics", DAILY_METRICS), metrics, ["metric_date", "status"]),
        "technician_load": upsert(store.read("technician_load", TECHNICIAN_LOAD),
                                  backfill_technician_load(listed, as_of), ["technician_id"]),
        "geo_view": upsert(store.read("geo_view", GEO_VIEW), views.geo_view(listed, as_of), ["intervention_id"]),
    })
    return metrics


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

BACKFILL_ANALYTICS_SQL = f"""
WITH l AS (SELECT * FROM interventions WHERE reference IN (SELECT reference FROM job_imports)),
j AS (SELECT CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE) AS metric_date, status,
             CAST(epoch_us(completed_at) - epoch_us(started_at) AS HUGEINT) AS us, updated_at FROM l),
g AS (SELECT metric_date, status, count(*) AS total_count, sum(us) AS s, count(us) AS n,
             max(updated_at) AS last_refreshed_at FROM j GROUP BY ALL),
d AS (SELECT metric_date, coalesce(sum(total_count) FILTER (WHERE status = 'VALIDATED'), 0) AS v,
             coalesce(sum(total_count) FILTER (WHERE status = 'COMPLETED'), 0) AS c FROM g GROUP BY metric_date)
SELECT g.metric_date, g.status, g.total_count,
       CASE WHEN g.status = 'COMPLETED' THEN {views.sql_mean_2dp('g.s', 'g.n')} END AS avg_completion_seconds,
       CASE WHEN g.status = 'VALIDATED' THEN {views.sql_ratio_2dp('d.v', '(d.v + d.c)')} END AS validation_ratio,
       g.last_refreshed_at
FROM g JOIN d USING (metric_date)
"""
