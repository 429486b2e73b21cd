"""Each job's past, read from the change log: dated versions, backlog by day, time spent in each status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.operators.changelog import event_time, is_delete
from fieldops.operators.dashboard import resolve_range

TRACKED = ["status", "technician_id", "planned_at", "latitude", "longitude"]
# Exact quantiles are found by fixing this many bits of the value at a time.
_BITS = 12


def job_history(events: DataFrame, as_of=None) -> DataFrame:
    """One row per version of a job: a time span in which its tracked columns did not change.

    Every event stands where its own time puts it, however late it arrived; of a job's events with one time
    only the newest counts. A deletion ends a version and starts none. ``valid_to`` is null for the jobs that
    still exist. Repeated events are folded before the windows, which hold one job's times each.
    """
    state = F.struct(is_delete().alias("gone"), *[F.when(~is_delete(), F.col(c)).alias(c) for c in TRACKED])
    images = events.withColumn("valid_from", event_time(as_of)).groupBy("id", "valid_from").agg(
        F.max_by(state, F.struct("source_ts_ms", "seq")).alias("state"))
    by_time = Window.partitionBy("id").orderBy("valid_from")
    changes = images.withColumn("same", F.lag("state").over(by_time).eqNullSafe(F.col("state"))).where("not same")
    spans = changes.withColumn("valid_to", F.lead("valid_from").over(by_time)).where("not state.gone")
    return spans.select("id", F.row_number().over(by_time).cast("long").alias("version"), "valid_from", "valid_to", "state.*").drop("gone")


def backlog_history(history: DataFrame, start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Jobs in each status when each UTC day ended, per technician and over all (technician_id null).

    A version adds one job from its first day and takes it away on its last, so the work grows with the
    versions and not with the days that they last.
    """
    d0, d1 = resolve_range(start or date(2024, 1, 1), end, 14)
    spans = history.select("technician_id", "status", F.greatest(F.to_date("valid_from"), F.lit(d0)).alias("first"),
                           F.least(F.coalesce(F.to_date("valid_to"), F.lit(d1) + 1), F.lit(d1) + 1).alias("after")).where("first < after")
    steps = spans.select("technician_id", "status", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("by")), F.struct(F.col("after").alias("day"), F.lit(-1).alias("by")))).alias("s"))
    sums = steps.groupBy("technician_id", "status", "s.day").agg(F.sum("s.by").alias("by"))
    series = sums.where("technician_id is not null").select(F.lit(False).alias("overall"), "*").unionByName(
        sums.groupBy("status", "day").agg(F.sum("by").alias("by")).select(F.lit(True).alias("overall"), F.lit(None).cast("long").alias("technician_id"), "*"))
    by_day = Window.partitionBy("overall", "technician_id", "status").orderBy("day")
    levels = series.select("technician_id", "status", "day", F.sum("by").over(by_day).alias("total_count"),
                           F.lead("day").over(by_day).alias("next")).where("total_count > 0")
    return levels.select("technician_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "status", "total_count")


def stage_times(history: DataFrame) -> DataFrame:
    """How long jobs stayed in a status before they took the next: number, median and 90th percentile.

    A stay joins a job's versions that follow each other without a gap in one status. It counts if the job
    took another status at its end, for the technician of its last version and over all (technician_id null).
    """
    by_time = Window.partitionBy("id").orderBy("version")
    follows = F.lag("valid_to").over(by_time).eqNullSafe(F.col("valid_from")) & F.lag("status").over(by_time).eqNullSafe(F.col("status"))
    rows = history.withColumn("entered", F.when(~follows, F.col("valid_from"))).select(
        "technician_id", "status", "valid_to", F.last("entered", ignorenulls=True).over(by_time).alias("entered"),
        F.lead("valid_from").over(by_time).alias("next_from"), F.lead("status").over(by_time).alias("next_status"))
    stays = rows.where("next_from = valid_to and not (status <=> next_status)").select(
        F.explode(F.when(F.col("technician_id").isNull(), F.array(F.struct(F.lit(True).alias("overall"), F.col("technician_id"))))
                  .otherwise(F.array(F.struct(F.lit(True).alias("overall"), F.lit(None).cast("long").alias("technician_id")),
                                     F.struct(F.lit(False).alias("overall"), F.col("technician_id"))))).alias("series"),
        "status", "next_status", (F.unix_micros("valid_to") - F.unix_micros("entered")).alias("micros"))
    keys = ["overall", "technician_id", "status", "next_status"]
    found = exact_quantiles(stays.select("series.*", "status", "next_status", "micros"), keys, "micros", {"median": 0.5, "p90": 0.9})
    return found.select("technician_id", "status", "next_status", F.col("n").alias("stays"),
                        *[(F.col(q) / 1_000_000).alias(f"{q}_seconds") for q in ("median", "p90")])


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """For each group its size ``n`` and the least values that the given shares of its rows do not exceed.

    Values are whole numbers from 0 to below 2**60; null keys are groups. Each of five passes counts the rows in
    4096 parts of the range that is still open, so a group of any size is counted before the shuffle and no
    task sees its values.
    """
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    open_ = groups.select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.ceil(F.col("n") * share).cast("long").alias("rank")) for name, share in quantiles.items()])).alias("q")
    ).select(*[F.col(k).alias(f"of_{k}") for k in keys], "n", "q.*", F.lit(0).cast("long").alias("found"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    by_part = Window.partitionBy(*[f"of_{k}" for k in keys], "name").orderBy("part")
    for level in range(4, -1, -1):
        # Of the rows, only those that share the bits found so far still matter.
        near = rows if level == 4 else rows.join(
            open_.select(*[f"of_{k}" for k in keys], "found").distinct(), same + [F.shiftright(value, _BITS * (level + 1)) == F.col("found")], "left_semi")
        parts = near.groupBy(*keys, F.shiftright(value, _BITS * level).alias("part")).agg(F.count("*").alias("rows"))
        counted = open_.join(parts, same + [F.shiftright("part", _BITS) == F.col("found")]).withColumn("so_far", F.sum("rows").over(by_part))
        open_ = counted.where("so_far >= rank and so_far - rows < rank").select(
            *[f"of_{k}" for k in keys], "n", "name", (F.col("rank") - F.col("so_far") + F.col("rows")).alias("rank"), F.col("part").alias("found"))
        open_ = open_.checkpoint()
    return open_.groupBy(*[F.col(f"of_{k}").alias(k) for k in keys], "n").agg(
        *[F.max(F.when(F.col("name") == name, F.col("found"))).alias(name) for name in quantiles])


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

_EVENT_TS = "coalesce(source_ts_ms, updated_at, completed_at, started_at, created_at, TIMESTAMPTZ '2024-02-29 23:59:59+00')"

JOB_HISTORY_SQL = f"""
WITH e AS (SELECT *, coalesce(op = 'd', false) AS gone, {_EVENT_TS} AS event_ts FROM intervention_changes),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY id, event_ts ORDER BY source_ts_ms DESC NULLS LAST, seq DESC) = 1),
text AS (SELECT *, CASE WHEN gone THEN 'gone' ELSE concat_ws('|', coalesce(status, '-'), coalesce(technician_id::VARCHAR, '-'),
           coalesce(planned_at::VARCHAR, '-'), coalesce(latitude::VARCHAR, '-'), coalesce(longitude::VARCHAR, '-')) END AS content FROM last),
changes AS (SELECT * FROM text QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY event_ts)),
spans AS (SELECT *, lead(event_ts) OVER (PARTITION BY id ORDER BY event_ts) AS valid_to FROM changes)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY event_ts) AS version, event_ts AS valid_from, valid_to,
       status, technician_id, planned_at, latitude, longitude
FROM spans WHERE NOT gone
"""

BACKLOG_HISTORY_SQL = f"""
WITH h AS ({JOB_HISTORY_SQL}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) r(d)),
there AS (SELECT * FROM days JOIN h ON valid_from < (day + 1)::TIMESTAMP AT TIME ZONE 'UTC'
          AND (valid_to IS NULL OR valid_to >= (day + 1)::TIMESTAMP AT TIME ZONE 'UTC'))
SELECT NULL::BIGINT AS technician_id, day, status, count(*) AS total_count FROM there GROUP BY ALL
UNION ALL
SELECT technician_id, day, status, count(*) FROM there WHERE technician_id IS NOT NULL GROUP BY ALL
"""

STAGE_TIMES_SQL = f"""
WITH h AS ({JOB_HISTORY_SQL}),
m AS (SELECT *, lag(valid_to) OVER w IS NOT DISTINCT FROM valid_from AND lag(status) OVER w IS NOT DISTINCT FROM status AS same
      FROM h WINDOW w AS (PARTITION BY id ORDER BY version)),
n AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY id ORDER BY version) AS stay FROM m),
s AS (SELECT id, stay, any_value(status) AS status, min(valid_from) AS entered, max(valid_to) AS ended, arg_max([technician_id], version)[1] AS technician_id
      FROM n GROUP BY id, stay),
t AS (SELECT s.technician_id, s.status, o.status AS next_status, epoch_us(s.ended) - epoch_us(s.entered) AS us
      FROM s JOIN s o ON o.id = s.id AND o.stay = s.stay + 1 AND o.entered = s.ended),
u AS (SELECT true AS overall, NULL::BIGINT AS technician_id, status, next_status, us FROM t
      UNION ALL SELECT false, technician_id, status, next_status, us FROM t WHERE technician_id IS NOT NULL)
SELECT technician_id, status, next_status, count(*) AS stays, quantile_disc(us, 0.5) / 1e6 AS median_seconds, quantile_disc(us, 0.9) / 1e6 AS p90_seconds
FROM u GROUP BY overall, technician_id, status, next_status
"""
