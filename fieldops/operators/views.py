"""The three stored dashboard views and the live per-technician metrics.

* ``daily_metrics``: count, mean completion time and validation ratio per UTC planned day and
  status over the last ``history_days`` days.
* ``technician_load``: open jobs, completions today and mean completion time per technician.
* ``geo_view``: one map point per located job.

All are grouped aggregates that Spark runs as partial + final aggregation, so a technician or
day holding a large share of the jobs is pre-aggregated on every map task before the shuffle.
The validation ratio is a window over the already aggregated (day, status) rows, not a
self-join.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.exprs import (
    is_done,
    is_open,
    job_last_activity,
    job_reporting_day,
    mean_seconds_2dp,
    micros_between,
    ratio_2dp,
    sum_micros,
    whole_seconds_between,
)
from fieldops.session import day_range, to_instant, ts

VALIDATED = "VALIDATED"
COMPLETED = "COMPLETED"


def history_window(as_of: datetime | str | None, history_days: int = 14) -> tuple[date, date]:
    """First and last UTC day covered by a refresh: ``max(history_days, 1)`` days to today."""
    today = to_instant(as_of).date()
    return today - timedelta(days=max(int(history_days), 1) - 1), today


def status_counts_with_ratio(grouped: DataFrame, day_keys: list[str], rounded: bool = True) -> DataFrame:
    """Add ``validation_ratio`` on VALIDATED rows from per-status counts of the same day.

    ``grouped`` has one row per ``day_keys`` + status with ``total_count``. The ratio is
    ``100 * validated / (completed + validated)`` of the day.
    """
    day = Window.partitionBy(*day_keys)
    with_sums = grouped.withColumn(
        "_v", F.sum(F.when(F.col("status") == VALIDATED, F.col("total_count"))).over(day)
    ).withColumn("_c", F.sum(F.when(F.col("status") == COMPLETED, F.col("total_count"))).over(day))
    v = F.col("_v")
    done = F.coalesce(v, F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0))
    if rounded:
        ratio = ratio_2dp(v, done)
    else:
        ratio = F.lit(100.0) * v.cast("double") / done.cast("double")
    return with_sums.withColumn("validation_ratio", F.when(F.col("status") == VALIDATED, ratio)).drop("_v", "_c")


def validation_ratio(jobs: DataFrame) -> DataFrame:
    """Per UTC planned day and status: job count, and on VALIDATED rows the share of finished
    jobs that are validated (2 decimals), from per-status counts joined to their day."""
    grouped = jobs.groupBy(F.to_date("planned_at").alias("metric_date"), "status").agg(
        F.count(F.lit(1)).alias("total_count"))
    return status_counts_with_ratio(grouped, ["metric_date"])


def daily_metrics(jobs: DataFrame, as_of: datetime | str | None = None, history_days: int = 14) -> DataFrame:
    """Daily status metrics for the last ``history_days`` UTC days up to the day of ``as_of``."""
    as_of = to_instant(as_of)
    start, today = history_window(as_of, history_days)
    return daily_metrics_between(jobs, start, today, as_of)


def daily_metrics_between(jobs: DataFrame, start: date, end: date, refreshed_at: datetime) -> DataFrame:
    """Daily status metrics for planned UTC days ``start``..``end``.

    Jobs count when ``start 00:00 <= planned_at < (end + 1) 00:00``; the bound is on the raw
    column so it reaches the Parquet scan. The mean is over jobs with both start and completion
    times (fractional seconds, negatives kept); mean and ratio are rounded half away from zero
    to 2 decimals.
    """
    lo, hi = day_range(start, end)
    rows = jobs.where((F.col("planned_at") >= ts(lo)) & (F.col("planned_at") < ts(hi))).select(
        F.to_date("planned_at").alias("metric_date"),
        "status",
        micros_between("started_at", "completed_at").alias("_us"),
    )
    grouped = rows.groupBy("metric_date", "status").agg(
        F.count(F.lit(1)).alias("total_count"),
        sum_micros(F.col("_us")).alias("_sum_us"),
        F.count("_us").alias("_n_us"),
    )
    return status_counts_with_ratio(grouped, ["metric_date"]).select(
        "metric_date",
        "status",
        "total_count",
        mean_seconds_2dp(F.col("_sum_us"), F.col("_n_us")).alias("avg_completion_seconds"),
        "validation_ratio",
        ts(refreshed_at).alias("last_refreshed_at"),
    )


def technician_load(jobs: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Per technician found on any job: open jobs, done jobs completed today, mean duration.

    The mean covers every job with both times, whatever its status, rounded to 2 decimals.
    """
    as_of = to_instant(as_of)
    lo, hi = day_range(as_of.date(), as_of.date())
    completed_today = is_done() & (F.col("completed_at") >= ts(lo)) & (F.col("completed_at") < ts(hi))
    us = micros_between("started_at", "completed_at")
    return (
        jobs.where(F.col("technician_id").isNotNull())
        .groupBy("technician_id")
        .agg(
            F.count_if(is_open()).alias("open_count"),
            F.count_if(completed_today).alias("completed_today"),
            sum_micros(us).alias("_sum_us"),
            F.count(us).alias("_n_us"),
        )
        .select(
            "technician_id",
            "open_count",
            "completed_today",
            mean_seconds_2dp(F.col("_sum_us"), F.col("_n_us")).alias("avg_completion_seconds"),
            ts(as_of).alias("last_refreshed_at"),
        )
    )


def geo_view(jobs: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """One map point per job with both coordinates; a null ``updated_at`` takes ``as_of``."""
    as_of = to_instant(as_of)
    return jobs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("intervention_id"),
        "latitude",
        "longitude",
        "status",
        "technician_id",
        "planned_at",
        F.coalesce(F.col("updated_at"), ts(as_of)).alias("updated_at"),
    )


def completion_durations(jobs: DataFrame) -> DataFrame:
    """Each job's time from start to completion: fractional seconds and whole seconds
    (truncated toward zero); null unless both times exist; negative values kept."""
    return jobs.select(
        "id",
        (micros_between("started_at", "completed_at") / F.lit(1_000_000.0)).alias("completion_seconds"),
        whole_seconds_between("started_at", "completed_at").alias("completion_whole_seconds"),
    )


def activity_dates(jobs: DataFrame) -> DataFrame:
    """Each job's reporting day, latest activity and completion time in seconds."""
    return jobs.select(
        "id",
        job_reporting_day().alias("reporting_date"),
        job_last_activity().alias("last_activity"),
        (micros_between("started_at", "completed_at") / F.lit(1_000_000.0)).alias("completion_seconds"),
    )


def technician_daily_metrics(jobs: DataFrame) -> DataFrame:
    """Live status metrics per technician, reporting day and status, unrounded.

    Freshness is the latest activity of the technician's whole day, all statuses.
    """
    us = micros_between("started_at", "completed_at")
    grouped = (
        jobs.where(F.col("technician_id").isNotNull())
        .select(
            "technician_id",
            job_reporting_day().alias("metric_date"),
            "status",
            us.alias("_us"),
            job_last_activity().alias("_last"),
        )
        .groupBy("technician_id", "metric_date", "status")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            sum_micros(F.col("_us")).alias("_sum_us"),
            F.count("_us").alias("_n_us"),
            F.max("_last").alias("_last"),
        )
    )
    keys = ["technician_id", "metric_date"]
    day = Window.partitionBy(*keys)
    return status_counts_with_ratio(grouped, keys, rounded=False).select(
        "technician_id",
        "metric_date",
        "status",
        "total_count",
        (F.col("_sum_us").cast("double") / F.nullif(F.col("_n_us"), F.lit(0)) / F.lit(1_000_000.0)).alias(
            "avg_completion_seconds"
        ),
        "validation_ratio",
        F.max("_last").over(day).alias("last_refreshed_at"),
    )


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

def sql_mean_2dp(total: str, n: str) -> str:
    """DuckDB text: mean total/n (microseconds) in seconds, halves away from zero, 2 decimals."""
    d = f"(10000 * CAST({n} AS HUGEINT))"
    q = f"((2 * abs({total}) + {d}) // (2 * {d}))"
    return (f"CASE WHEN {n} > 0 THEN CAST((CASE WHEN {total} < 0 THEN -{q} ELSE {q} END) * 0.01 "
            f"AS DECIMAL(12,2)) END")


def sql_ratio_2dp(part: str, whole: str) -> str:
    """DuckDB text: 100 * part / whole, halves away from zero, 2 decimals."""
    q = f"((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * CAST({whole} AS HUGEINT)))"
    return f"CASE WHEN {whole} > 0 THEN CAST({q} * 0.01 AS DECIMAL(5,2)) END"


UTC_DAY = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"
MICROS = "(epoch_us(completed_at) - epoch_us(started_at))"

DAILY_METRICS_SQL = f"""
WITH j AS (
  SELECT CAST(planned_at AT TIME ZONE 'UTC' AS DATE) AS metric_date, status,
         CAST({MICROS} AS HUGEINT) AS us
  FROM interventions
  WHERE planned_at >= TIMESTAMPTZ '2024-02-16 00:00:00+00' AND planned_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
), g AS (
  SELECT metric_date, status, count(*) AS total_count, sum(us) AS s, count(us) AS n
  FROM j GROUP BY metric_date, status
), d AS (
  SELECT metric_date,
         coalesce(sum(total_count) FILTER (WHERE status = 'VALIDATED'), 0) AS v,
         coalesce(sum(total_count) FILTER (WHERE status = 'COMPLETED'), 0) AS c
  FROM g GROUP BY metric_date
)
SELECT g.metric_date, g.status, g.total_count,
       {sql_mean_2dp('g.s', 'g.n')} AS avg_completion_seconds,
       CASE WHEN g.status = 'VALIDATED' THEN {sql_ratio_2dp('d.v', '(d.v + d.c)')} END AS validation_ratio,
       TIMESTAMP '2024-02-29 23:59:59' AS last_refreshed_at
FROM g JOIN d USING (metric_date)
"""

TECHNICIAN_LOAD_SQL = f"""
SELECT technician_id,
       count(*) FILTER (WHERE status IN ('SCHEDULED', 'IN_PROGRESS')) AS open_count,
       count(*) FILTER (WHERE status IN ('COMPLETED', 'VALIDATED')
                        AND CAST(completed_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-02-29') AS completed_today,
       {sql_mean_2dp('sum(CAST(' + MICROS + ' AS HUGEINT))', 'count(' + MICROS + ')')} AS avg_completion_seconds,
       TIMESTAMP '2024-02-29 23:59:59' AS last_refreshed_at
FROM interventions WHERE technician_id IS NOT NULL GROUP BY technician_id
"""

GEO_VIEW_SQL = """
SELECT id AS intervention_id, latitude, longitude, status, technician_id, planned_at,
       coalesce(updated_at, TIMESTAMPTZ '2024-02-29 23:59:59+00') AS updated_at
FROM interventions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

ACTIVITY_DATES_SQL = f"""
SELECT id,
       CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE) AS reporting_date,
       greatest(validated_at, completed_at, updated_at, started_at, created_at) AS last_activity,
       {MICROS} / 1000000.0 AS completion_seconds
FROM interventions
"""

TECHNICIAN_DAILY_METRICS_SQL = f"""
WITH j AS (
  SELECT technician_id, CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE) AS metric_date,
         status, {MICROS} AS us,
         greatest(validated_at, completed_at, updated_at, started_at, created_at) AS last_activity
  FROM interventions WHERE technician_id IS NOT NULL
), g AS (
  SELECT technician_id, metric_date, status, count(*) AS total_count, avg(us) / 1000000.0 AS mean_s
  FROM j GROUP BY ALL
), d AS (
  SELECT technician_id, metric_date, max(last_activity) AS last_activity,
         count(*) FILTER (WHERE status = 'VALIDATED') AS v,
         count(*) FILTER (WHERE status = 'COMPLETED') AS c
  FROM j GROUP BY ALL
)
SELECT g.technician_id, g.metric_date, g.status, g.total_count, g.mean_s AS avg_completion_seconds,
       CASE WHEN g.status = 'VALIDATED' THEN 100.0 * d.v / (d.v + d.c) END AS validation_ratio,
       d.last_activity AS last_refreshed_at
FROM g JOIN d USING (technician_id, metric_date)
"""

COMPLETION_DURATIONS_SQL = """
SELECT id, (epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0 AS completion_seconds,
       CAST(trunc((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS completion_whole_seconds
FROM interventions
"""

VALIDATION_RATIO_SQL = f"""
WITH g AS (SELECT CAST(planned_at AT TIME ZONE 'UTC' AS DATE) AS metric_date, status, count(*) AS total_count
           FROM interventions GROUP BY ALL),
d AS (SELECT metric_date, coalesce(sum(total_count) FILTER (WHERE status = 'VALIDATED'), 0) AS v,
             coalesce(sum(total_count) FILTER (WHERE status = 'COMPLETED'), 0) AS c FROM g GROUP BY metric_date)
SELECT g.metric_date, g.status, g.total_count,
       CASE WHEN g.status = 'VALIDATED' THEN {sql_ratio_2dp('d.v', '(d.v + d.c)')} END AS validation_ratio
FROM g JOIN d USING (metric_date)
"""

SCAN_INTERVENTIONS_SQL = "SELECT * FROM interventions"
