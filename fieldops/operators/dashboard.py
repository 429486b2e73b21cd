"""Dashboard read models: summaries, trend series, charts, map points and load tables.

Every function answers for a whole range of days (or all technicians) at once. Calendar
frames are generated by Spark from the requested range, so their size is the number of days
asked for, never the number of jobs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.exprs import is_open, job_reporting_day, jround
from fieldops.operators import views
from fieldops.schemas import STATUSES
from fieldops.session import DEFAULT_AS_OF, day_range, to_day, to_instant, ts

MAP_LIMIT = 500  # most markers one map request may return


def resolve_range(start, end, days: int, allow_reversed: bool = False) -> tuple[date, date]:
    """Inclusive (from, to) with a default of ``days`` days ending on the reference day."""
    d_end = to_day(end, DEFAULT_AS_OF.date())
    d_start = to_day(start, d_end - timedelta(days=days - 1))
    if d_start > d_end and not allow_reversed:
        raise ValueError(f"from {d_start} is after to {d_end}")
    return d_start, d_end


def calendar(spark: SparkSession, start: date, end: date, name: str = "metric_date") -> DataFrame:
    """One row per date in [start, end] (none when start > end)."""
    if start > end:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def planned_between(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Jobs whose UTC planned date lies in [start, end]; the bound reaches the scan."""
    lo, hi = day_range(start, end)
    return jobs.where((F.col("planned_at") >= ts(lo)) & (F.col("planned_at") < ts(hi)))


def reported_between(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Assigned jobs whose reporting day lies in [start, end], as ``metric_date``.

    The planned time decides for nearly every job, so its bound (or its absence) reaches the scan.
    """
    lo, hi = day_range(start, end)
    planned = (F.col("planned_at") >= ts(lo)) & (F.col("planned_at") < ts(hi))
    return (
        jobs.where(F.col("technician_id").isNotNull() & (planned | F.col("planned_at").isNull()))
        .withColumn("metric_date", job_reporting_day())
        .where(F.col("metric_date").between(F.lit(start), F.lit(end)))
    )


def status_trends(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Sparse job counts per planned day and status, ordered by day then status."""
    d0, d1 = resolve_range(start, end, 14)
    return (
        planned_between(jobs, d0, d1)
        .groupBy(F.to_date("planned_at").alias("metric_date"), "status")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy("metric_date", "status")
    )


def technician_status_trends(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Live job counts per technician, reporting day and status over a range."""
    d0, d1 = resolve_range(start, end, 14)
    return (
        reported_between(jobs, d0, d1)
        .groupBy("technician_id", "metric_date", "status")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def daily_totals(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Jobs per UTC planned day over a range; days without jobs are absent."""
    d0, d1 = resolve_range(start, end, 21)
    return (
        planned_between(jobs, d0, d1)
        .groupBy(F.to_date("planned_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def daily_summary(jobs: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """One summary row per day of the range, zero-filled, from the daily metrics of the jobs."""
    as_of = to_instant(as_of)
    d0, d1 = resolve_range(start, end, 14) if (start or end) else (
        as_of.date() - timedelta(days=13), as_of.date())
    return summary_from_metrics(metrics_for_range(jobs, d0, d1, as_of), d0, d1)


def summary_from_metrics(metrics: DataFrame, start: date, end: date) -> DataFrame:
    """One summary row per day of [start, end] from a (stored) daily metrics table.

    Counts per lifecycle status and their total; the COMPLETED row's mean; the VALIDATED row's
    stored ratio, passed through as stored; the refresh time when the day has any metrics row.
    Days without metrics get zeros and nulls.
    """
    metrics = metrics.where(F.col("metric_date").between(F.lit(start), F.lit(end)))
    per_day = metrics.groupBy("metric_date").agg(
        *[F.sum(F.when(F.col("status") == s, F.col("total_count"))).alias(s.lower()) for s in STATUSES],
        F.max(F.when(F.col("status") == "COMPLETED", F.col("avg_completion_seconds"))).alias("avg_completion_seconds"),
        F.max(F.when(F.col("status") == "VALIDATED", F.col("validation_ratio"))).alias("validation_ratio"),
        F.max("last_refreshed_at").alias("last_refreshed_at"),
    )
    counts = [F.coalesce(F.col(s.lower()), F.lit(0)).cast("long").alias(s.lower()) for s in STATUSES]
    total = sum((F.coalesce(F.col(s.lower()), F.lit(0)) for s in STATUSES[1:]), F.coalesce(F.col("scheduled"), F.lit(0)))
    return calendar(metrics.sparkSession, start, end).join(per_day, "metric_date", "left").select(
        "metric_date",
        *counts,
        total.cast("long").alias("total"),
        F.col("avg_completion_seconds").cast("decimal(12,2)"),
        F.col("validation_ratio").cast("decimal(5,2)"),
        "last_refreshed_at",
    )


def metrics_for_range(jobs: DataFrame, start: date, end: date, as_of: datetime) -> DataFrame:
    """Daily metrics rows (refresh semantics) for the planned days start..end."""
    return views.daily_metrics_between(jobs, start, end, as_of)


def technician_daily_summary(jobs: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """One summary row per technician and day of a range, days without jobs included; nothing is rounded."""
    d0, d1 = resolve_range(start, end, 14)
    metrics = views.technician_daily_metrics(reported_between(jobs, d0, d1).drop("metric_date"))
    of = lambda status, c: F.max(F.when(F.col("status") == status, F.col(c)))
    days = metrics.groupBy("technician_id", "metric_date").agg(
        *[F.coalesce(of(s, "total_count"), F.lit(0)).alias(s.lower()) for s in STATUSES],
        of("COMPLETED", "avg_completion_seconds").alias("avg_completion_seconds"), of("VALIDATED", "validation_ratio").alias("validation_ratio"),
        F.max("last_refreshed_at").alias("last_refreshed_at"))
    frame = technicians(users).select(F.col("id").alias("technician_id"), F.explode(
        F.sequence(F.lit(d0), F.lit(d1), F.expr("INTERVAL 1 DAY"))).alias("metric_date"))
    names = [s.lower() for s in STATUSES]
    filled = frame.join(days, ["technician_id", "metric_date"], "left").fillna(0, names)
    return filled.select("technician_id", "metric_date", *names, sum(map(F.col, names)).alias("total"),
                         "avg_completion_seconds", "validation_ratio", "last_refreshed_at")


def status_distribution(jobs: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Each day's summary unpivoted into one row per lifecycle status."""
    summary = daily_summary(jobs, start, end, as_of)
    stacked = summary.select(
        "metric_date",
        F.col("total").alias("day_total"),
        (F.col("avg_completion_seconds").cast("double") / F.lit(60.0)).alias("avg_completion_minutes"),
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("status"), F.col(s.lower()).alias("count")) for s in STATUSES
        ])).alias("_s"),
    )
    return stacked.select("metric_date", "_s.status", "_s.count", "day_total", "avg_completion_minutes")


def _latest_dates(per_day: DataFrame, n: int = 14) -> DataFrame:
    """The ``n`` latest dates of a small per-day table (a top-n on aggregated rows)."""
    return per_day.orderBy(F.col("metric_date").desc()).limit(n)


def recent_daily_totals(jobs: DataFrame, as_of=None, n: int = 14) -> DataFrame:
    """Totals of the ``n`` latest planned dates up to the day of ``as_of``, oldest first."""
    as_of = to_instant(as_of)
    _, hi = day_range(as_of.date(), as_of.date())
    per_day = (
        jobs.where(F.col("planned_at") < ts(hi))
        .groupBy(F.to_date("planned_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return _latest_dates(per_day, n).orderBy("metric_date")


def status_pivot(jobs: DataFrame, as_of=None, n: int = 14) -> DataFrame:
    """Date x status counts for the ``n`` latest planned dates, statuses in lifecycle order.

    Status is trimmed and upper-cased; other values are ignored. All four columns are always
    present so the schema is stable.
    """
    as_of = to_instant(as_of)
    _, hi = day_range(as_of.date(), as_of.date())
    norm = F.upper(F.trim(F.col("status")))
    per_day = (
        jobs.where(F.col("planned_at") < ts(hi))
        .select(F.to_date("planned_at").alias("metric_date"), norm.alias("_status"))
        .where(F.col("_status").isin(*STATUSES))
        .groupBy("metric_date")
        .agg(*[F.count_if(F.col("_status") == s).alias(s.lower()) for s in STATUSES])
    )
    return _latest_dates(per_day, n).orderBy("metric_date")


def scoped_technician(users: DataFrame, email: str | None, role: str) -> DataFrame | None:
    """For a TECH caller, the one-row frame with their user id; None for unscoped callers."""
    if role != "TECH" or email is None:
        return None
    return users.where(F.lower("email") == F.lower(F.lit(email))).select(F.col("id").alias("technician_id"))


def map_markers(geo: DataFrame, users: DataFrame, statuses: list[str] | None = None,
                technician_id: int | None = None, limit: int = 0, email: str | None = None,
                role: str = "ADMIN", cap: int = MAP_LIMIT) -> DataFrame:
    """Newest map points for one caller: filtered, scoped, capped and masked.

    A TECH caller sees only their own points (replacing any technician filter); a TECH email
    matching no user stays unscoped. Dispatchers get coordinates rounded to 2 decimals.
    """
    wanted = [s.strip().upper() for s in (statuses or []) if s is not None and s.strip()]
    rows = geo
    if wanted:
        rows = rows.where(F.col("status").isin(*wanted))
    effective = cap if limit <= 0 else min(limit, cap)
    scope = scoped_technician(users, email, role)
    if scope is not None:
        rows = _scope_rows(rows, scope)
    elif technician_id is not None:
        rows = rows.where(F.col("technician_id") == F.lit(technician_id))
    top = rows.orderBy(F.col("updated_at").desc(), F.col("intervention_id").desc()).limit(effective)
    return mask_coordinates(top, role)


def _scope_rows(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Keep a TECH caller's rows; keep all rows when the caller matched no user."""
    sid = scope.agg(F.min("technician_id").alias("_sid"))
    return rows.where(
        F.coalesce(F.col("technician_id") == sid.scalar(), sid.scalar().isNull())
    )


def mask_coordinates(points: DataFrame, role: str = "DISPATCHER") -> DataFrame:
    """Coarsen coordinates to 2 decimals (halves up) for DISPATCHER; exact for other roles."""
    if role == "DISPATCHER":
        lat, lon = jround("latitude", 2), jround("longitude", 2)
    else:
        lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return points.withColumn("latitude", lat).withColumn("longitude", lon)


def map_bounds(jobs: DataFrame, by: str = "status") -> DataFrame:
    """Bounding box and count of located jobs per value of ``by`` (stored status by default)."""
    return (
        jobs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(by)
        .agg(
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
            F.count(F.lit(1)).alias("located_count"),
        )
    )


def technician_load_report(load: DataFrame, users: DataFrame, email: str | None = None,
                           role: str = "ADMIN") -> DataFrame:
    """Load rows joined to their users, busiest first, then by name and id.

    A TECH caller sees only their own row; a TECH email matching no user is an error (the
    load table, unlike the map, is never shown unscoped to an unknown technician).
    """
    report = (
        load.join(users.select(F.col("id").alias("technician_id"), "full_name", "email"), "technician_id")
        .select("technician_id", "full_name", "email", "open_count", "completed_today",
                "avg_completion_seconds", "last_refreshed_at")
    )
    scope = scoped_technician(users, email, role)
    if scope is not None:
        if scope.limit(1).count() == 0:
            raise ValueError(f"no technician with email {email!r}")
        report = report.join(scope, "technician_id", "left_semi")
    return report.orderBy(F.col("open_count").desc(), F.col("full_name").asc(), F.col("technician_id").asc())


def top_technicians(report: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` busiest technicians of the load report with a display label."""
    order = [F.col("open_count").desc(), F.col("full_name").asc(), F.col("technician_id").asc()]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "technician_id",
        F.coalesce("full_name", "email").alias("label"),
        "open_count",
        "completed_today",
    )


def technicians(users: DataFrame) -> DataFrame:
    """The roster: users whose role is exactly TECH."""
    return users.where(F.col("role") == "TECH")


def open_counts(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Live open-job count for every TECH user, zeros included."""
    counts = (
        jobs.where(is_open() & F.col("technician_id").isNotNull())
        .groupBy("technician_id")
        .agg(F.count(F.lit(1)).alias("open_count"))
    )
    return technicians(users).select(F.col("id").alias("technician_id")).join(counts, "technician_id", "left") \
        .select("technician_id", F.coalesce("open_count", F.lit(0)).alias("open_count"))


def role_counts(users: DataFrame) -> DataFrame:
    """Users per stored role value."""
    return users.groupBy("role").agg(F.count(F.lit(1)).alias("user_count"))


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

PLANNED_DAY = "CAST(planned_at AT TIME ZONE 'UTC' AS DATE)"
REPORTING_DAY = "CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE)"

STATUS_TRENDS_SQL = f"""
SELECT {PLANNED_DAY} AS metric_date, status, count(*) AS total_count
FROM interventions WHERE {PLANNED_DAY} BETWEEN DATE '2024-02-16' AND DATE '2024-02-29'
GROUP BY ALL ORDER BY metric_date, status
"""

TECHNICIAN_STATUS_TRENDS_SQL = f"""
SELECT technician_id, {REPORTING_DAY} AS metric_date, status, count(*) AS total_count
FROM interventions
WHERE technician_id IS NOT NULL AND {REPORTING_DAY} BETWEEN DATE '2024-02-16' AND DATE '2024-02-29'
GROUP BY ALL
"""

DAILY_TOTALS_SQL = f"""
SELECT {PLANNED_DAY} AS metric_date, count(*) AS total_count
FROM interventions WHERE {PLANNED_DAY} BETWEEN DATE '2024-02-09' AND DATE '2024-02-29'
GROUP BY ALL
"""

DAILY_SUMMARY_SQL = f"""
WITH m AS ({{metrics}}),
cal AS (SELECT CAST(d AS DATE) AS metric_date
        FROM range(DATE '2024-02-16', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
p AS (
  SELECT metric_date,
         sum(total_count) FILTER (WHERE status = 'SCHEDULED') AS s,
         sum(total_count) FILTER (WHERE status = 'IN_PROGRESS') AS i,
         sum(total_count) FILTER (WHERE status = 'COMPLETED') AS c,
         sum(total_count) FILTER (WHERE status = 'VALIDATED') AS v,
         max(avg_completion_seconds) FILTER (WHERE status = 'COMPLETED') AS mean_c,
         max(validation_ratio) FILTER (WHERE status = 'VALIDATED') AS ratio,
         max(last_refreshed_at) AS refreshed
  FROM m GROUP BY metric_date
)
SELECT cal.metric_date, coalesce(s, 0) AS scheduled, coalesce(i, 0) AS in_progress,
       coalesce(c, 0) AS completed, coalesce(v, 0) AS validated,
       coalesce(s, 0) + coalesce(i, 0) + coalesce(c, 0) + coalesce(v, 0) AS total,
       mean_c AS avg_completion_seconds, ratio AS validation_ratio, refreshed AS last_refreshed_at
FROM cal LEFT JOIN p USING (metric_date)
"""

STATUS_DISTRIBUTION_SQL = """
WITH s AS ({summary})
SELECT metric_date, st AS status, cnt AS count, total AS day_total,
       CAST(avg_completion_seconds AS DOUBLE) / 60.0 AS avg_completion_minutes
FROM s, LATERAL (VALUES ('SCHEDULED', scheduled), ('IN_PROGRESS', in_progress),
                        ('COMPLETED', completed), ('VALIDATED', validated)) v(st, cnt)
"""

RECENT_DAILY_TOTALS_SQL = f"""
SELECT * FROM (
  SELECT {PLANNED_DAY} AS metric_date, count(*) AS total_count FROM interventions
  WHERE planned_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY ALL ORDER BY metric_date DESC LIMIT 14
) ORDER BY metric_date
"""

STATUS_PIVOT_SQL = f"""
WITH j AS (
  SELECT {PLANNED_DAY} AS metric_date, upper(trim(status)) AS st FROM interventions
  WHERE planned_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
), k AS (
  SELECT metric_date, count(*) FILTER (WHERE st = 'SCHEDULED') AS scheduled,
         count(*) FILTER (WHERE st = 'IN_PROGRESS') AS in_progress,
         count(*) FILTER (WHERE st = 'COMPLETED') AS completed,
         count(*) FILTER (WHERE st = 'VALIDATED') AS validated
  FROM j WHERE st IN ('SCHEDULED', 'IN_PROGRESS', 'COMPLETED', 'VALIDATED') GROUP BY metric_date
)
SELECT * FROM (SELECT * FROM k ORDER BY metric_date DESC LIMIT 14) ORDER BY metric_date
"""

MAP_MARKERS_SQL = """
SELECT id AS intervention_id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       status, technician_id, planned_at, coalesce(updated_at, TIMESTAMPTZ '2024-02-29 23:59:59+00') AS updated_at
FROM interventions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY updated_at DESC, intervention_id DESC LIMIT 500
"""

MASK_COORDINATES_SQL = """
SELECT id AS intervention_id, floor(CAST(latitude AS DOUBLE) * 100 + 0.5) / 100 AS latitude,
       floor(CAST(longitude AS DOUBLE) * 100 + 0.5) / 100 AS longitude
FROM interventions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

MAP_BOUNDS_SQL = """
SELECT status, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, count(*) AS located_count
FROM interventions WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY status
"""

TECHNICIAN_LOAD_REPORT_SQL = """
WITH l AS ({load})
SELECT l.technician_id, u.full_name, u.email, l.open_count, l.completed_today, l.avg_completion_seconds,
       l.last_refreshed_at
FROM l JOIN users u ON u.id = l.technician_id
ORDER BY l.open_count DESC, u.full_name, l.technician_id
"""

TOP_TECHNICIANS_SQL = """
WITH r AS ({report})
SELECT CAST(row_number() OVER (ORDER BY open_count DESC, full_name, technician_id) AS INTEGER) AS rank,
       technician_id, coalesce(full_name, email) AS label, open_count, completed_today
FROM r ORDER BY rank LIMIT 8
"""

OPEN_COUNTS_SQL = """
SELECT u.id AS technician_id, count(j.id) AS open_count
FROM users u LEFT JOIN interventions j
  ON j.technician_id = u.id AND j.status IN ('SCHEDULED', 'IN_PROGRESS')
WHERE u.role = 'TECH' GROUP BY u.id
"""

ROLE_COUNTS_SQL = "SELECT role, count(*) AS user_count FROM users GROUP BY role"

DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL.replace("{metrics}", views.DAILY_METRICS_SQL)
STATUS_DISTRIBUTION_SQL = STATUS_DISTRIBUTION_SQL.replace("{summary}", DAILY_SUMMARY_SQL)
TECHNICIAN_LOAD_REPORT_SQL = TECHNICIAN_LOAD_REPORT_SQL.replace("{load}", views.TECHNICIAN_LOAD_SQL)
TOP_TECHNICIANS_SQL = TOP_TECHNICIANS_SQL.replace("{report}", TECHNICIAN_LOAD_REPORT_SQL)

TECHNICIAN_MAP_BOUNDS_SQL = """
SELECT technician_id, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, count(*) AS located_count
FROM interventions WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND technician_id IS NOT NULL
GROUP BY technician_id
"""

TECHNICIAN_DAILY_SUMMARY_SQL = f"""
WITH m AS ({views.TECHNICIAN_DAILY_METRICS_SQL}),
f AS (SELECT id AS technician_id, CAST(d AS DATE) AS metric_date
      FROM users CROSS JOIN range(DATE '2024-02-16', DATE '2024-03-01', INTERVAL 1 DAY) r(d) WHERE role = 'TECH')
SELECT technician_id, metric_date,
       CAST(coalesce(sum(total_count) FILTER (WHERE status = 'SCHEDULED'), 0) AS BIGINT) AS scheduled,
       CAST(coalesce(sum(total_count) FILTER (WHERE status = 'IN_PROGRESS'), 0) AS BIGINT) AS in_progress,
       CAST(coalesce(sum(total_count) FILTER (WHERE status = 'COMPLETED'), 0) AS BIGINT) AS completed,
       CAST(coalesce(sum(total_count) FILTER (WHERE status = 'VALIDATED'), 0) AS BIGINT) AS validated,
       CAST(coalesce(sum(total_count), 0) AS BIGINT) AS total,
       max(avg_completion_seconds) FILTER (WHERE status = 'COMPLETED') AS avg_completion_seconds, max(validation_ratio) AS validation_ratio,
       max(last_refreshed_at) AS last_refreshed_at
FROM f LEFT JOIN m USING (technician_id, metric_date) GROUP BY ALL
"""
