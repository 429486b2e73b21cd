"""The whole dashboard for a date, for many callers at once.

A caller sees either everything (ADMIN, DISPATCHER, or an email matching no user) or one
technician's jobs (TECH). Instead of computing one dashboard per caller, the job computes the
global dashboard once and the per-technician dashboards for all technicians in one grouped
pass, then joins each caller to the row of its scope. Output: one row per caller with the
summary of the day, the day-over-day trend, validation and SLA insights, the next-day
forecast, the daily totals of the last 14 days, the open jobs in their load table and the
number of map points they may see (capped like the map).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.exprs import (
    is_open,
    job_reporting_day,
    jround,
    mean_seconds_2dp,
    micros_between,
    ratio_2dp,
    sum_micros,
)
from fieldops.operators import dashboard, search, timeseries
from fieldops.session import DEFAULT_AS_OF, to_day

SCOPE_ALL = -1  # scope key of the unscoped dashboard
TREND_DAYS = 14  # days of job totals in the trend series, ending on the dashboard date


def _day_stats(rows: DataFrame, day: date) -> DataFrame:
    """Per scope: counts per status on ``day``, total of ``day - 1``, COMPLETED mean, ratio."""
    prev = day - timedelta(days=1)
    on_day = F.col("_day") == F.lit(day)
    us = F.when(on_day & (F.col("status") == "COMPLETED"), F.col("_us"))
    stats = rows.groupBy("_scope").agg(
        *[F.count_if(on_day & (F.col("status") == s)).alias(s.lower()) for s in dashboard.STATUSES],
        F.count_if(F.col("_day") == F.lit(prev)).alias("previous_total"),
        sum_micros(us).alias("_sum_c"), F.count(us).alias("_n_c"),
    )
    total = sum((F.col(s.lower()) for s in dashboard.STATUSES[1:]), F.col("scheduled"))
    done = F.col("completed") + F.col("validated")
    trend, direction, rounded = timeseries.trend_columns(total, F.col("previous_total"))
    ratio = F.when(F.col("validated") > 0, ratio_2dp(F.col("validated"), done))
    mean = mean_seconds_2dp(F.col("_sum_c"), F.col("_n_c"))
    # The global figures come from the stored daily metrics, rounded there; a technician's don't.
    stored = F.col("_scope") == SCOPE_ALL
    exact_ratio = F.when(F.col("validated") > 0, F.lit(100.0) * F.col("validated") / done)
    rate = F.coalesce(F.when(stored, ratio.cast("double")).otherwise(exact_ratio), F.lit(0.0))
    exact_mean = F.col("_sum_c").cast("double") / F.nullif(F.col("_n_c"), F.lit(0)) / F.lit(1_000_000.0)
    judged_mean = F.when(stored, mean.cast("double")).otherwise(exact_mean)
    return stats.select(
        "_scope", *[F.col(s.lower()) for s in dashboard.STATUSES], total.alias("total"),
        mean.alias("avg_completion_seconds"), ratio.alias("validation_ratio"),
        rounded.alias("trend_percent"), direction.alias("direction"),
        jround(rate, 1).alias("validation_rate"), timeseries.sla_assessment(judged_mean).alias("sla_assessment"),
    )


def dashboard_snapshot(jobs: DataFrame, users: DataFrame, callers: DataFrame, day=None) -> DataFrame:
    """One dashboard row per caller email for ``day`` (default the reference day)."""
    d = to_day(day, DEFAULT_AS_OF.date())
    window_start = d - timedelta(days=timeseries.WINDOW_DAYS - 1)
    scope = search.scope_by_role(callers, users).withColumn(
        "_scope", F.coalesce(F.col("scope_technician_id"), F.lit(SCOPE_ALL)))
    base = jobs.select(
        "technician_id", "status", "latitude", "longitude",
        F.to_date("planned_at").alias("_planned_day"), job_reporting_day().alias("_reporting_day"),
        micros_between("started_at", "completed_at").alias("_us"),
    )
    # Global dashboards count by planned day, technician dashboards by reporting day.
    everyone = base.select(F.lit(SCOPE_ALL).cast("long").alias("_scope"), "status", "_us",
                           F.col("_planned_day").alias("_day"), "technician_id", "latitude", "longitude")
    per_tech = base.where(F.col("technician_id").isNotNull()).select(
        F.col("technician_id").alias("_scope"), "status", "_us", F.col("_reporting_day").alias("_day"),
        "technician_id", "latitude", "longitude")
    rows = everyone.unionByName(per_tech).where(
        F.col("_day").between(F.lit(window_start), F.lit(d)) | is_open()
        | (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    stats = _day_stats(rows.where(F.col("_day").between(F.lit(d - timedelta(days=1)), F.lit(d))), d)
    extras = rows.groupBy("_scope").agg(
        F.count_if(is_open() & F.col("technician_id").isNotNull()).alias("open_jobs"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("map_points"),
    )
    series = rows.where(F.col("_day").between(F.lit(window_start), F.lit(d))).groupBy("_scope", "_day").agg(
        F.count(F.lit(1)).alias("n"))
    dense = scope.select("_scope").distinct().select(
        "_scope", F.explode(F.sequence(F.lit(0), F.lit(timeseries.WINDOW_DAYS - 1))).alias("_off")
    ).withColumn("_day", F.date_sub(F.lit(d), F.lit(timeseries.WINDOW_DAYS - 1) - F.col("_off")))
    arrays = dense.join(series, ["_scope", "_day"], "left").groupBy("_scope").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_off", F.coalesce("n", F.lit(0)).cast("long").alias("n")))),
                    lambda s: s["n"]).alias("_x"))
    e = timeseries._level_exprs(F.col("_x"))
    forecast = arrays.select(
        "_scope", F.element_at(timeseries._forecast_steps(e["level"], e["last_observed"]), 1).alias("forecast_next_day"),
        F.slice("_x", timeseries.WINDOW_DAYS - TREND_DAYS + 1, TREND_DAYS).alias("trend_totals"))
    return (
        scope.join(stats, "_scope", "left").join(extras, "_scope", "left").join(forecast, "_scope", "left")
        .select(
            "actor_email", "role", "scope_technician_id", F.lit(d).alias("metric_date"),
            *[F.coalesce(F.col(s.lower()), F.lit(0)).alias(s.lower()) for s in dashboard.STATUSES],
            F.coalesce("total", F.lit(0)).alias("total"), "avg_completion_seconds", "validation_ratio",
            F.coalesce("trend_percent", F.lit(0.0)).alias("trend_percent"),
            F.coalesce("direction", F.lit("FLAT")).alias("direction"),
            F.coalesce("validation_rate", F.lit(0.0)).alias("validation_rate"),
            F.coalesce("sla_assessment", F.lit(timeseries.SLA_LABELS[0])).alias("sla_assessment"),
            F.coalesce("forecast_next_day", F.lit(0)).alias("forecast_next_day"),
            F.coalesce("trend_totals", F.array_repeat(F.lit(0).cast("long"), TREND_DAYS)).alias("trend_totals"),
            F.coalesce("open_jobs", F.lit(0)).alias("open_jobs"),
            F.coalesce("map_points", F.lit(0)).alias("map_points"),
        )
    )
