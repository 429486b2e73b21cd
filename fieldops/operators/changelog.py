"""Change-log operators in batch form: newest image per job, reconciliation, late events.

The newest image per id is a grouped ``max_by`` over (event_ts, source_ts_ms, seq): partial
aggregation keeps one candidate per id per task before the shuffle, and redelivered copies
(equal seq) cannot change the result. Streaming jobs reuse the same expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.ranking import prefix_max_before
from fieldops.schemas import JOB_COLUMNS
from fieldops.session import to_instant, ts

WATERMARK_SECONDS = 5
COMPARED_COLUMNS = ["status", "technician_id", "planned_at", "started_at", "completed_at", "validated_at",
                    "latitude", "longitude"]
EVENT_COLUMNS = JOB_COLUMNS + ["source_ts_ms", "event_ts"]


def event_time(as_of: datetime | str | None = None) -> Column:
    """First non-null of source, updated, completed, started and created time, else as_of."""
    times = [F.col("source_ts_ms"), F.col("updated_at"), F.col("completed_at"), F.col("started_at"),
             F.col("created_at")]
    return F.coalesce(*times, ts(to_instant(as_of)))


def is_delete() -> Column:
    return F.coalesce(F.col("op") == "d", F.lit(False))


def cdc_live_events(events: DataFrame, as_of=None) -> DataFrame:
    """Change events that are not deletes (a null op counts as live), with their event time."""
    return events.where(~is_delete()).withColumn("event_ts", event_time(as_of))


def newest_images(events: DataFrame, as_of=None, keep_deletes: bool = False) -> DataFrame:
    """One row per id: its newest event by event_ts, source_ts_ms (nulls lowest), then seq.

    With ``keep_deletes`` the delete events compete too and the result carries ``op``;
    otherwise deletes are dropped first, so a deleted job keeps its last image.
    """
    rows = events if keep_deletes else events.where(~is_delete())
    rows = rows.withColumn("event_ts", event_time(as_of))
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS + ["op", "seq"]])
    order = F.struct("event_ts", "source_ts_ms", "seq")
    return rows.groupBy("id").agg(F.max_by(payload, order).alias("_e")).select("_e.*")


def stream_latest_state(events: DataFrame, as_of=None) -> DataFrame:
    """Newest non-delete image per job (deletes ignored, as the live pipeline does)."""
    return newest_images(events, as_of).select(*EVENT_COLUMNS)


def cdc_latest_state(events: DataFrame, as_of=None) -> DataFrame:
    """Current jobs rebuilt from the full log: jobs whose newest event is a delete are gone."""
    return newest_images(events, as_of, keep_deletes=True).where(~is_delete()).select(*EVENT_COLUMNS)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def reconcile_change_log(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Jobs where replaying the log disagrees with the table, and how."""
    log = newest_images(events, keep_deletes=True).select(
        "id", is_delete().alias("_deleted"),
        *[F.col(c).alias(f"_log_{c}") for c in COMPARED_COLUMNS])
    table = jobs.select("id", F.lit(True).alias("_in_table"), *COMPARED_COLUMNS)
    both = table.join(log, "id", "full_outer")
    diffs = []
    for c in COMPARED_COLUMNS:
        mine, theirs = F.col(c), F.col(f"_log_{c}")
        if c in ("latitude", "longitude"):
            theirs = F.round(theirs, 6).try_cast("decimal(9,6)")
        elif c.endswith("_at"):
            mine, theirs = F.date_trunc("millisecond", mine), F.date_trunc("millisecond", theirs)
        diffs.append(F.when(~_same(mine, theirs), F.lit(c)))
    differing = F.array_sort(F.array_compact(F.array(*diffs)))
    in_table = F.col("_in_table").isNotNull()
    in_log = F.col("_deleted").isNotNull()
    kind = (
        F.when(~in_table & in_log & ~F.col("_deleted"), "missing_in_table")
        .when(in_table & in_log & F.col("_deleted"), "deleted_in_log")
        .when(in_table & ~in_log, "missing_in_log")
        .when(in_table & in_log & (F.size(differing) > 0), "differs")
    )
    out = both.select("id", kind.alias("kind"),
                      F.when(kind == "differs", differing).otherwise(F.array().cast("array<string>")).alias("columns"))
    return out.where(F.col("kind").isNotNull())


def late_events(events: DataFrame, as_of=None, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Events that arrive behind the watermark (max source time seen so far minus the delay).

    Rows are taken in seq order with copies counted once. ``current`` tells whether the late
    row is still its job's newest image, which shows late rows are applied, not dropped.
    """
    distinct = events.dropDuplicates(["seq"])
    with_seen = prefix_max_before(distinct.select("seq", "id", "source_ts_ms"), "seq", "source_ts_ms", "_max_seen")
    watermark = F.col("_max_seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = with_seen.where(F.col("source_ts_ms").isNotNull() & (F.col("source_ts_ms") < watermark)).select(
        "seq", "id", "source_ts_ms", watermark.alias("watermark"),
        ((F.unix_micros("_max_seen") - F.unix_micros("source_ts_ms")) / F.lit(1000)).cast("long").alias("behind_ms"),
    )
    current = newest_images(events, as_of).select("id", F.col("seq").alias("_cur_seq"))
    return late.join(current, "id", "left").select(
        "seq", "id", "source_ts_ms", "watermark", "behind_ms",
        F.coalesce(F.col("seq") == F.col("_cur_seq"), F.lit(False)).alias("current"))


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

_EVENT_TS = ("coalesce(source_ts_ms, updated_at, completed_at, started_at, created_at, "
             "TIMESTAMPTZ '2024-02-29 23:59:59+00')")
_NEWEST = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EVENT_TS} DESC, source_ts_ms DESC NULLS LAST,
                                                  seq DESC) AS rn, {_EVENT_TS} AS event_ts
FROM intervention_changes
"""
# The same ranking over non-delete events only (deletes ignored, as the stream does).
_NEWEST_LIVE = _NEWEST.replace("FROM intervention_changes", "FROM intervention_changes WHERE coalesce(op, '') <> 'd'")
_EVENT_COLS = ("id, reference, title, description, status, assignment_mode, planned_at, started_at, completed_at, "
               "validated_at, technician_id, latitude, longitude, created_at, updated_at, source_ts_ms, event_ts")

CDC_LATEST_STATE_SQL = f"""
SELECT {_EVENT_COLS} FROM ({_NEWEST}) WHERE rn = 1 AND coalesce(op, '') <> 'd'
"""

STREAM_LATEST_STATE_SQL = f"""
SELECT {_EVENT_COLS} FROM ({_NEWEST_LIVE}) WHERE rn = 1
"""

STREAM_LATE_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, id, source_ts_ms FROM intervention_changes ORDER BY seq),
w AS (SELECT *, max(source_ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM d),
cur AS ({current})
SELECT w.seq, w.id, w.source_ts_ms, w.seen - INTERVAL 5 SECOND AS watermark,
       (epoch_us(w.seen) - epoch_us(w.source_ts_ms)) // 1000 AS behind_ms,
       coalesce(cur.seq = w.seq, false) AS current
FROM w LEFT JOIN cur ON cur.id = w.id
WHERE w.source_ts_ms IS NOT NULL AND w.source_ts_ms < w.seen - INTERVAL 5 SECOND
"""
STREAM_LATE_EVENTS_SQL = STREAM_LATE_EVENTS_SQL.replace("{current}", f"SELECT id, seq FROM ({_NEWEST_LIVE}) WHERE rn = 1")

RECONCILE_CHANGE_LOG_SQL = f"""
WITH l AS (SELECT * FROM ({_NEWEST}) WHERE rn = 1),
j AS (SELECT * FROM interventions),
b AS (
  SELECT coalesce(j.id, l.id) AS id, j.id IS NOT NULL AS in_table, l.id IS NOT NULL AS in_log,
         coalesce(l.op = 'd', false) AS deleted,
         list_sort(list_filter([
           CASE WHEN j.status IS DISTINCT FROM l.status THEN 'status' END,
           CASE WHEN j.technician_id IS DISTINCT FROM l.technician_id THEN 'technician_id' END,
           CASE WHEN date_trunc('millisecond', j.planned_at) IS DISTINCT FROM date_trunc('millisecond', l.planned_at) THEN 'planned_at' END,
           CASE WHEN date_trunc('millisecond', j.started_at) IS DISTINCT FROM date_trunc('millisecond', l.started_at) THEN 'started_at' END,
           CASE WHEN date_trunc('millisecond', j.completed_at) IS DISTINCT FROM date_trunc('millisecond', l.completed_at) THEN 'completed_at' END,
           CASE WHEN date_trunc('millisecond', j.validated_at) IS DISTINCT FROM date_trunc('millisecond', l.validated_at) THEN 'validated_at' END,
           CASE WHEN j.latitude IS DISTINCT FROM CAST(l.latitude AS DECIMAL(9,6)) THEN 'latitude' END,
           CASE WHEN j.longitude IS DISTINCT FROM CAST(l.longitude AS DECIMAL(9,6)) THEN 'longitude' END
         ], lambda x: x IS NOT NULL)) AS cols
  FROM j FULL OUTER JOIN l ON j.id = l.id
)
SELECT id,
       CASE WHEN NOT in_table AND in_log AND NOT deleted THEN 'missing_in_table'
            WHEN in_table AND in_log AND deleted THEN 'deleted_in_log'
            WHEN in_table AND NOT in_log THEN 'missing_in_log'
            ELSE 'differs' END AS kind,
       CASE WHEN in_table AND in_log AND NOT deleted THEN cols ELSE [] END AS columns
FROM b
WHERE (NOT in_table AND in_log AND NOT deleted) OR (in_table AND in_log AND deleted) OR (in_table AND NOT in_log)
   OR (in_table AND in_log AND NOT deleted AND len(cols) > 0)
"""

CDC_LIVE_EVENTS_SQL = f"""
SELECT *, {_EVENT_TS} AS event_ts FROM intervention_changes WHERE coalesce(op, '') <> 'd'
"""

STREAM_STATUS_TRENDS_SQL = f"""
SELECT CAST(coalesce(planned_at, started_at, created_at, event_ts) AT TIME ZONE 'UTC' AS DATE) AS metric_date, status,
       count(*) AS total_count
FROM ({_NEWEST_LIVE}) WHERE rn = 1 GROUP BY ALL
"""
