"""Daily volume series: dense calendars, day-over-day trends, insights and forecasts.

Series are keyed (globally, or per technician), so the global and per-technician forms share
one code path. Dense frames are a calendar (generated from the requested range) crossed with
the keys that must appear, joined to sparse counts on (key, day). The smoothing and the
seven-step forecast run as array expressions over each key's 21 values, a bounded array.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.exprs import (
    half_up_div,
    tenths_text,
    jround,
    mean_seconds_2dp,
    micros_between,
    ratio_2dp,
    sum_micros,
)
from fieldops.operators.dashboard import calendar, planned_between, resolve_range, reported_between, technicians
from fieldops.session import DEFAULT_AS_OF, to_day, to_instant, ts

ALPHA = 0.5
WINDOW_DAYS = 21
HORIZON = 7
METHOD = "simple-exponential-smoothing"

# Insight thresholds: trend direction (percent), validation bands (percent), SLA (seconds).
TREND_THRESHOLD = 2.5
VALIDATION_GOOD, VALIDATION_WATCH = 85.0, 70.0
SLA_TARGET_SECONDS, SLA_NEAR_SECONDS = 14_400, 16_560

# Labels shown by the insights panel.
VALIDATION_LABELS = ("Très bon niveau de validation", "Validation à surveiller", "Validation faible")
SLA_LABELS = ("Pas assez de données pour le SLA", "SLA respectée", "SLA proche du seuil", "SLA en risque")
HEADLINES = {
    "UP": "La charge augmente aujourd'hui",
    "DOWN": "Moins d'interventions que la veille",
    "FLAT": "Volume stable par rapport à la veille",
}


def planned_day_totals(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Sparse jobs per UTC planned day in [start, end]."""
    return (
        planned_between(jobs, start, end)
        .groupBy(F.to_date("planned_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def fill_calendar(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Dense daily totals over [start, end], zero on days without jobs; none if reversed."""
    d0, d1 = resolve_range(start, end, WINDOW_DAYS, allow_reversed=True)
    spark = jobs.sparkSession
    if d0 > d1:
        return calendar(spark, d0, d1).select("metric_date", F.lit(0).cast("long").alias("total_count"))
    totals = planned_day_totals(jobs, d0, d1)
    return calendar(spark, d0, d1).join(totals, "metric_date", "left").select(
        "metric_date", F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count")
    )


def trend_columns(total: Column, previous: Column) -> tuple[Column, Column, Column]:
    """(unrounded trend %, direction, trend rounded to 1 decimal) from two day totals."""
    trend = F.when(
        previous == 0, F.when(total > 0, F.lit(100.0)).otherwise(F.lit(0.0))
    ).otherwise((total - previous).cast("double") / previous.cast("double") * F.lit(100.0))
    direction = (
        F.when(trend > TREND_THRESHOLD, "UP").when(trend < -TREND_THRESHOLD, "DOWN").otherwise("FLAT")
    )
    return trend, direction, jround(trend, 1)


def _with_previous(frame: DataFrame, counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Join each (keys, day) row to the counts of that day and of the day before."""
    cur = counts.select(*keys, "metric_date", F.col(value).alias("_cur"))
    prev = counts.select(*keys, F.date_add("metric_date", 1).alias("metric_date"), F.col(value).alias("_prev"))
    return (
        frame.join(cur, keys + ["metric_date"], "left")
        .join(prev, keys + ["metric_date"], "left")
        .withColumn("total", F.coalesce("_cur", F.lit(0)).cast("long"))
        .withColumn("previous_total", F.coalesce("_prev", F.lit(0)).cast("long"))
        .drop("_cur", "_prev")
    )


def day_over_day(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Each day's total against the previous calendar day, with percent change and direction."""
    d0, d1 = resolve_range(start, end, 14)
    totals = planned_day_totals(jobs, d0 - timedelta(days=1), d1)
    frame = _with_previous(calendar(jobs.sparkSession, d0, d1), totals, [], "total_count")
    trend, direction, rounded = trend_columns(F.col("total"), F.col("previous_total"))
    return frame.select("metric_date", "total", "previous_total", rounded.alias("trend_percent"),
                        direction.alias("direction"))


def validation_assessment(rate: Column) -> Column:
    return (
        F.when(rate >= VALIDATION_GOOD, VALIDATION_LABELS[0])
        .when(rate >= VALIDATION_WATCH, VALIDATION_LABELS[1])
        .otherwise(VALIDATION_LABELS[2])
    )


def sla_assessment(mean_seconds: Column) -> Column:
    m = mean_seconds.cast("double")
    return (
        F.when(m.isNull() | (m <= 0), SLA_LABELS[0])
        .when(m <= SLA_TARGET_SECONDS, SLA_LABELS[1])
        .when(m <= SLA_NEAR_SECONDS, SLA_LABELS[2])
        .otherwise(SLA_LABELS[3])
    )


def _daily_insight_frame(jobs: DataFrame, start, end) -> DataFrame:
    """Per day of the range: totals, trend inputs, stored ratio and COMPLETED mean."""
    d0, d1 = resolve_range(start, end, 14)
    rows = planned_between(jobs, d0 - timedelta(days=1), d1).select(
        F.to_date("planned_at").alias("metric_date"),
        "status",
        micros_between("started_at", "completed_at").alias("_us"),
    )
    per_day = rows.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == "VALIDATED").alias("_v"),
        F.count_if(F.col("status") == "COMPLETED").alias("_c"),
        sum_micros(F.when(F.col("status") == "COMPLETED", F.col("_us"))).alias("_sum_c"),
        F.count(F.when(F.col("status") == "COMPLETED", F.col("_us"))).alias("_n_c"),
    )
    frame = _with_previous(calendar(jobs.sparkSession, d0, d1), per_day, [], "total_count")
    day_stats = per_day.select("metric_date", "_v", "_c", "_sum_c", "_n_c")
    return frame.join(day_stats, "metric_date", "left")


def _stored_rate(v: Column, c: Column) -> Column:
    """The VALIDATED row's stored ratio (2 decimals) when the day has one, else 0; clamped."""
    stored = F.when(v > 0, ratio_2dp(v, v + F.coalesce(c, F.lit(0))))
    rate = F.coalesce(stored.cast("double"), F.lit(100.0) * F.coalesce(v, F.lit(0)).cast("double")
                      / F.greatest(F.lit(1), F.coalesce(v, F.lit(0)) + F.coalesce(c, F.lit(0))).cast("double"))
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), rate))


def daily_insights(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: volume trend, validation rate and band, and the SLA band of the mean."""
    frame = _daily_insight_frame(jobs, start, end)
    trend, direction, rounded = trend_columns(F.col("total"), F.col("previous_total"))
    rate = _stored_rate(F.col("_v"), F.col("_c"))
    mean_c = mean_seconds_2dp(F.col("_sum_c"), F.col("_n_c"))
    return frame.select(
        "metric_date",
        direction.alias("direction"),
        rounded.alias("trend_percent"),
        jround(rate, 1).alias("validation_rate"),
        validation_assessment(rate).alias("validation_assessment"),
        sla_assessment(mean_c).alias("sla_assessment"),
    )


def insight_report(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Per day, a French headline and three highlight sentences.

    The one-decimal numbers are rounded half away from zero on their exact values (the trend as
    a ratio of whole counts, the stored two-decimal rate and mean), then printed with a
    decimal comma.
    """
    frame = _daily_insight_frame(jobs, start, end)
    trend, direction, _ = trend_columns(F.col("total"), F.col("previous_total"))
    t, p = F.col("total"), F.col("previous_total")
    trend_tenths = F.when(p == 0, F.when(t > 0, F.lit(1000)).otherwise(F.lit(0))) \
        .otherwise(half_up_div((t - p) * F.lit(1000), p))
    v, c = F.col("_v"), F.col("_c")
    ratio = F.when(v > 0, ratio_2dp(v, v + F.coalesce(c, F.lit(0))))
    rate_hundredths = F.coalesce((ratio * F.lit(100)).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    rate_tenths = half_up_div(F.least(F.greatest(rate_hundredths, F.lit(0)), F.lit(10000)), F.lit(10))
    mean_c = mean_seconds_2dp(F.col("_sum_c"), F.col("_n_c"))
    hours_tenths = half_up_div((mean_c * F.lit(100)).cast("decimal(38,0)"), F.lit(36000))
    headline = F.when(direction == "UP", HEADLINES["UP"]).when(direction == "DOWN", HEADLINES["DOWN"]) \
        .otherwise(HEADLINES["FLAT"])
    duration = F.when(
        mean_c.isNull() | (mean_c <= 0), F.lit("Durée moyenne de résolution: N/A")
    ).otherwise(F.concat(F.lit("Durée moyenne de résolution: "), tenths_text(hours_tenths), F.lit(" h")))
    highlights = F.array(
        F.concat(F.lit("Total interventions: "), t.cast("string"), F.lit(" ("),
                 tenths_text(trend_tenths, signed=True, negative=trend < 0), F.lit("% vs veille)")),
        F.concat(F.lit("Taux de validation: "), tenths_text(rate_tenths), F.lit("%")),
        duration,
    )
    return frame.select("metric_date", headline.alias("headline"), highlights.alias("highlights"))


def sla_band_days(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Number of days in each SLA band over a range, empty days included."""
    d0 = to_day(start, date(2024, 1, 1))
    d1 = to_day(end, DEFAULT_AS_OF.date())
    frame = _daily_insight_frame(jobs, d0, d1)
    band = sla_assessment(mean_seconds_2dp(F.col("_sum_c"), F.col("_n_c")))
    return frame.groupBy(band.alias("sla_assessment")).agg(F.count(F.lit(1)).alias("day_count"))


# -- smoothing and forecast -------------------------------------------------------------------

def _level_exprs(values: Column) -> dict[str, Column]:
    """Level, last value and rounded mean of a 21-value array, plus the 7-step forecast."""
    first = F.element_at(values, 1).cast("double")
    rest = F.slice(values, 2, WINDOW_DAYS - 1)
    level = F.aggregate(rest, first, lambda acc, x: F.lit(ALPHA) * x.cast("double") + F.lit(1 - ALPHA) * acc)
    last = F.element_at(values, WINDOW_DAYS)
    mean = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x).cast("double") / F.lit(float(WINDOW_DAYS))
    return {"level": level, "last_observed": last, "baseline": jround(mean, 1)}


def _forecast_steps(level: Column, last: Column) -> Column:
    """Seven predictions: r = a*p + (1-a)*r, then p = max(0, floor(r + 0.5)), fed back."""
    init = F.struct(level.alias("r"), last.cast("double").alias("p"), F.array().cast("array<bigint>").alias("out"))

    def step(acc, _k):
        r = F.lit(ALPHA) * acc["p"] + F.lit(1 - ALPHA) * acc["r"]
        p = F.greatest(F.lit(0.0), F.floor(r + F.lit(0.5)).cast("double"))
        return F.struct(r.alias("r"), p.alias("p"), F.concat(acc["out"], F.array(p.cast("long"))).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HORIZON)), init, step)["out"]


def _series(day_counts: DataFrame, keys_frame: DataFrame, keys: list[str], start: date, end: date) -> DataFrame:
    """For each key and end date in [start, end], the 21 zero-filled counts ending on it.

    ``day_counts`` has keys + ``day`` + ``n`` (sparse counts). Each key row is expanded to its
    end dates and 21 offsets by ``explode(sequence(...))``, so the dense frame is
    keys x days x 21 and each collected array holds exactly 21 values.
    """
    grid = keys_frame.select(
        *keys,
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("end_date"),
    ).select(*keys, "end_date", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1))).alias("_off"))
    grid = grid.withColumn("day", F.date_sub("end_date", F.lit(WINDOW_DAYS - 1) - F.col("_off")))
    dense = grid.join(day_counts, keys + ["day"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return dense.groupBy(*keys, "end_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_off", "n"))), lambda s: s["n"]).alias("x")
    )


def smoothed_level(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """For each end date in range, the smoothed level, last value and mean of 21 days."""
    d0, d1 = resolve_range(start, end, 14)
    counts = planned_day_totals(jobs, d0 - timedelta(days=WINDOW_DAYS - 1), d1) \
        .select(F.col("metric_date").alias("day"), F.col("total_count").alias("n"))
    series = _series(counts, jobs.sparkSession.range(1), [], d0, d1)
    e = _level_exprs(F.col("x"))
    return series.select("end_date", e["level"].alias("level"), e["last_observed"].alias("last_observed"),
                         e["baseline"].alias("baseline"))


def forecast(jobs: DataFrame, end=None, as_of=None) -> DataFrame:
    """Seven-day forecast of daily job volume ending on ``end``."""
    d = to_day(end, DEFAULT_AS_OF.date())
    as_of = to_instant(as_of)
    level = smoothed_level(jobs, d, d)
    steps = _forecast_steps(F.col("level"), F.col("last_observed"))
    return level.select(
        "end_date", "level", "last_observed", "baseline", F.posexplode(steps).alias("_k", "predicted_count")
    ).select(
        F.date_add("end_date", F.col("_k") + 1).alias("forecast_date"),
        "predicted_count",
        "level",
        "last_observed",
        "baseline",
        F.lit(ALPHA).alias("alpha"),
        F.lit(METHOD).alias("method"),
        ts(as_of).alias("generated_at"),
    )


def technician_forecasts(jobs: DataFrame, users: DataFrame, end=None) -> DataFrame:
    """The seven-day forecast for every TECH user from their live counts per reporting day."""
    d = to_day(end, DEFAULT_AS_OF.date())
    d0 = d - timedelta(days=WINDOW_DAYS - 1)
    counts = (
        reported_between(jobs, d0, d)
        .groupBy("technician_id", F.col("metric_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roster = technicians(users).select(F.col("id").alias("technician_id"))
    series = _series(counts, roster, ["technician_id"], d, d)
    e = _level_exprs(F.col("x"))
    levelled = series.select("technician_id", "end_date", *[v.alias(k) for k, v in e.items()])
    steps = _forecast_steps(F.col("level"), F.col("last_observed"))
    return levelled.select(
        "technician_id", "end_date", "level", "last_observed", "baseline",
        F.posexplode(steps).alias("_k", "predicted_count"),
    ).select(
        "technician_id",
        F.date_add("end_date", F.col("_k") + 1).alias("forecast_date"),
        "predicted_count",
        "level",
        "last_observed",
        "baseline",
    )


def forecast_backtest(jobs: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """Errors of the seven-day forecasts made on every day of a range, per technician and over all jobs.

    Each series' days become one array, as long as the range, and the overlapping windows of 21 days are slices
    of it, so every job is read and counted once. The naive forecast repeats the last day.
    """
    d0, d1 = to_day(start, date(2024, 1, 21)), to_day(end, date(2024, 2, 22))
    if d0 > d1:
        raise ValueError(f"from {d0} is after to {d1}")
    first, last = d0 - timedelta(days=WINDOW_DAYS - 1), d1 + timedelta(days=HORIZON)
    own = reported_between(jobs, first, last).groupBy("technician_id", F.col("metric_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    whole = planned_day_totals(jobs, first, last).select(F.lit(None).cast("long").alias("technician_id"), F.col("metric_date").alias("day"),
                                                        F.col("total_count").alias("n"))
    roster = technicians(users).select(F.col("id").alias("technician_id")).unionByName(jobs.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("technician_id")))
    counts = own.unionByName(whole).groupBy(F.col("technician_id").alias("series")).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    dense = roster.join(counts, F.col("technician_id").eqNullSafe(F.col("series")), "left").select(
        "technician_id", F.transform(days, lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0))).alias("x"))
    windows = dense.select("technician_id", "x", F.explode(F.sequence(F.lit(1), F.lit((d1 - d0).days + 1))).alias("at"))
    e = _level_exprs(F.col("window"))
    forecasts = windows.select("technician_id", F.slice("x", F.col("at"), WINDOW_DAYS).alias("window"),
                               F.slice("x", F.col("at") + WINDOW_DAYS, HORIZON).alias("actual")).select(
        "technician_id", "actual", e["level"].alias("level"), e["last_observed"].alias("last_observed"))
    steps = forecasts.select("technician_id", "last_observed", F.posexplode(F.arrays_zip(
        _forecast_steps(F.col("level"), F.col("last_observed")).alias("predicted"), "actual")).alias("k", "step"))
    error, naive = F.col("step.predicted") - F.col("step.actual"), F.col("last_observed") - F.col("step.actual")
    return steps.groupBy("technician_id", (F.col("k") + 1).alias("horizon")).agg(
        F.count("*").alias("forecasts"), F.avg(F.abs(error)).alias("mean_absolute_error"), F.avg(error).alias("mean_error"),
        F.avg(F.abs(naive)).alias("naive_absolute_error"))


def validation_alerts(jobs: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Periods in which the validated share of finished jobs stays below a threshold, per technician and over all.

    Jobs are counted per technician and day first, so the windows see one row for each day of a series. Days without
    finished jobs interrupt nothing; a share equal to the threshold ends a period.
    """
    done = jobs.where(F.col("status").isin("COMPLETED", "VALIDATED")).groupBy("technician_id", F.to_date("planned_at").alias("day")).agg(
        F.count_if(F.col("status") == "VALIDATED").alias("validated"), F.count("*").alias("finished"))
    series = done.where("technician_id is not null").unionByName(
        done.groupBy("day").agg(F.sum("validated").alias("validated"), F.sum("finished").alias("finished")).withColumn(
            "technician_id", F.lit(None).cast("long")))
    by_day = Window.partitionBy("technician_id").orderBy("day")
    ratio = F.lit(100.0) * F.col("validated") / F.col("finished")
    days = series.select("technician_id", "day", ratio.alias("ratio"), F.lead("day").over(by_day).isNull().alias("is_last"),
                         F.count_if(ratio >= threshold).over(by_day).alias("good_days"))
    return days.where(F.col("ratio") < threshold).groupBy("technician_id", "good_days").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").alias("days"), F.min("ratio").alias("lowest_ratio"),
        F.bool_or("is_last").alias("ongoing")).drop("good_days")


def technician_insights(jobs: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """Trend, validation and SLA insights for every TECH user and day of the range."""
    d0, d1 = resolve_range(start, end, 14)
    rows = reported_between(jobs, d0 - timedelta(days=1), d1).select(
        "technician_id", "metric_date", "status", micros_between("started_at", "completed_at").alias("_us"))
    per_day = rows.groupBy("technician_id", "metric_date").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == "VALIDATED").alias("_v"),
        F.count_if(F.col("status") == "COMPLETED").alias("_c"),
        sum_micros(F.when(F.col("status") == "COMPLETED", F.col("_us"))).alias("_sum_c"),
        F.count(F.when(F.col("status") == "COMPLETED", F.col("_us"))).alias("_n_c"),
    )
    roster = technicians(users).select(F.col("id").alias("technician_id"))
    frame = roster.select(
        "technician_id",
        F.explode(F.sequence(F.lit(d0), F.lit(d1), F.expr("INTERVAL 1 DAY"))).alias("metric_date"),
    )
    frame = _with_previous(frame, per_day, ["technician_id"], "total_count").join(
        per_day.select("technician_id", "metric_date", "_v", "_c", "_sum_c", "_n_c"),
        ["technician_id", "metric_date"], "left")
    trend, direction, rounded = trend_columns(F.col("total"), F.col("previous_total"))
    v, c = F.coalesce("_v", F.lit(0)), F.coalesce("_c", F.lit(0))
    raw = F.when(v > 0, F.lit(100.0) * v.cast("double") / (v + c).cast("double")).otherwise(F.lit(0.0))
    rate = F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))
    mean = F.col("_sum_c").cast("double") / F.nullif(F.col("_n_c"), F.lit(0)) / F.lit(1_000_000.0)
    return frame.select(
        "technician_id", "metric_date", "total", "previous_total",
        direction.alias("direction"), rounded.alias("trend_percent"),
        jround(rate, 1).alias("validation_rate"),
        validation_assessment(rate).alias("validation_assessment"),
        sla_assessment(mean).alias("sla_assessment"),
    )


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

_DAY = "CAST(planned_at AT TIME ZONE 'UTC' AS DATE)"
_TREND = ("CASE WHEN p = 0 THEN (CASE WHEN t > 0 THEN 100.0 ELSE 0.0 END) "
          "ELSE CAST(t - p AS DOUBLE) / p * 100.0 END")
_DIRECTION = "CASE WHEN tr > 2.5 THEN 'UP' WHEN tr < -2.5 THEN 'DOWN' ELSE 'FLAT' END"


def _calendar_sql(start: str, end_exclusive: str) -> str:
    return (f"SELECT CAST(d AS DATE) AS metric_date FROM range(DATE '{start}', DATE '{end_exclusive}', "
            f"INTERVAL 1 DAY) t(d)")


FILL_CALENDAR_SQL = f"""
WITH cal AS ({_calendar_sql('2024-02-09', '2024-03-01')}),
n AS (SELECT {_DAY} AS metric_date, count(*) AS c FROM interventions GROUP BY ALL)
SELECT metric_date, coalesce(c, 0) AS total_count FROM cal LEFT JOIN n USING (metric_date)
"""

DAY_OVER_DAY_SQL = f"""
WITH cal AS ({_calendar_sql('2024-02-16', '2024-03-01')}),
n AS (SELECT {_DAY} AS metric_date, count(*) AS c FROM interventions GROUP BY ALL),
x AS (
  SELECT cal.metric_date, coalesce(a.c, 0) AS t, coalesce(b.c, 0) AS p
  FROM cal LEFT JOIN n a ON a.metric_date = cal.metric_date
           LEFT JOIN n b ON b.metric_date = cal.metric_date - 1
), y AS (SELECT *, {_TREND} AS tr FROM x)
SELECT metric_date, t AS total, p AS previous_total, floor(tr * 10 + 0.5) / 10 AS trend_percent,
       {_DIRECTION} AS direction
FROM y
"""

DAILY_INSIGHTS_SQL = f"""
WITH cal AS ({_calendar_sql('2024-02-16', '2024-03-01')}),
n AS (SELECT {_DAY} AS metric_date, count(*) AS c FROM interventions GROUP BY ALL),
m AS ({{metrics}}),
k AS (
  SELECT metric_date,
         max(validation_ratio) FILTER (WHERE status = 'VALIDATED') AS ratio,
         max(avg_completion_seconds) FILTER (WHERE status = 'COMPLETED') AS mean_c
  FROM m GROUP BY metric_date
), x AS (
  SELECT cal.metric_date, coalesce(a.c, 0) AS t, coalesce(b.c, 0) AS p,
         least(100.0, greatest(0.0, coalesce(CAST(k.ratio AS DOUBLE), 0.0))) AS rate, k.mean_c
  FROM cal LEFT JOIN n a ON a.metric_date = cal.metric_date
           LEFT JOIN n b ON b.metric_date = cal.metric_date - 1
           LEFT JOIN k ON k.metric_date = cal.metric_date
), y AS (SELECT *, {_TREND} AS tr FROM x)
SELECT metric_date, {_DIRECTION} AS direction, floor(tr * 10 + 0.5) / 10 AS trend_percent,
       floor(rate * 10 + 0.5) / 10 AS validation_rate,
       CASE WHEN rate >= 85 THEN 'Très bon niveau de validation'
            WHEN rate >= 70 THEN 'Validation à surveiller' ELSE 'Validation faible' END AS validation_assessment,
       CASE WHEN mean_c IS NULL OR mean_c <= 0 THEN 'Pas assez de données pour le SLA'
            WHEN mean_c <= 14400 THEN 'SLA respectée' WHEN mean_c <= 16560 THEN 'SLA proche du seuil'
            ELSE 'SLA en risque' END AS sla_assessment
FROM y
"""

SLA_BAND_DAYS_SQL = f"""
WITH cal AS ({_calendar_sql('2024-01-01', '2024-03-01')}),
j AS (SELECT {_DAY} AS metric_date, CAST(epoch_us(completed_at) - epoch_us(started_at) AS HUGEINT) AS us
      FROM interventions WHERE status = 'COMPLETED'),
k AS (SELECT metric_date, {{mean}} AS mean_c FROM j GROUP BY metric_date),
x AS (SELECT cal.metric_date, k.mean_c FROM cal LEFT JOIN k USING (metric_date))
SELECT CASE WHEN mean_c IS NULL OR mean_c <= 0 THEN 'Pas assez de données pour le SLA'
            WHEN mean_c <= 14400 THEN 'SLA respectée' WHEN mean_c <= 16560 THEN 'SLA proche du seuil'
            ELSE 'SLA en risque' END AS sla_assessment, count(*) AS day_count
FROM x GROUP BY 1
"""

# Level after 21 days of smoothing with alpha 1/2, written as its closed-form weighted sum.
_LEVEL = "sum(x * CASE WHEN o = 0 THEN pow(0.5, 20) ELSE pow(0.5, 21 - o) END)"

SMOOTHED_LEVEL_SQL = f"""
WITH ends AS ({_calendar_sql('2024-02-16', '2024-03-01')}),
n AS (SELECT {_DAY} AS day, count(*) AS c FROM interventions GROUP BY ALL),
g AS (SELECT e.metric_date AS end_date, o, coalesce(n.c, 0) AS x
      FROM ends e CROSS JOIN range(0, 21) r(o) LEFT JOIN n ON n.day = e.metric_date - CAST(20 - o AS INTEGER))
SELECT end_date, {_LEVEL} AS level, max(x) FILTER (WHERE o = 20) AS last_observed,
       floor(sum(x) / 21.0 * 10 + 0.5) / 10 AS baseline
FROM g GROUP BY end_date
"""

FORECAST_SQL = f"""
WITH s AS ({{level}}),
k AS (SELECT * FROM s WHERE end_date = DATE '2024-02-29')
SELECT CAST(end_date + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       CAST(greatest(0, floor(0.5 * last_observed + 0.5 * level + 0.5)) AS BIGINT) AS predicted_count,
       level, last_observed, baseline, 0.5 AS alpha, 'simple-exponential-smoothing' AS method,
       TIMESTAMP '2024-02-29 23:59:59' AS generated_at
FROM k CROSS JOIN range(1, 8) r(h)
"""

TECHNICIAN_FORECASTS_SQL = """
WITH t AS (SELECT id AS technician_id FROM users WHERE role = 'TECH'),
n AS (SELECT technician_id, CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS c
      FROM interventions WHERE technician_id IS NOT NULL GROUP BY ALL),
g AS (SELECT t.technician_id, o, coalesce(n.c, 0) AS x
      FROM t CROSS JOIN range(0, 21) r(o)
      LEFT JOIN n ON n.technician_id = t.technician_id AND n.day = DATE '2024-02-29' - CAST(20 - o AS INTEGER)),
s AS (SELECT technician_id, {level} AS level, max(x) FILTER (WHERE o = 20) AS last_observed,
             floor(sum(x) / 21.0 * 10 + 0.5) / 10 AS baseline FROM g GROUP BY technician_id)
SELECT technician_id, CAST(DATE '2024-02-29' + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       CAST(greatest(0, floor(0.5 * last_observed + 0.5 * level + 0.5)) AS BIGINT) AS predicted_count,
       level, last_observed, baseline
FROM s CROSS JOIN range(1, 8) r(h)
""".replace("{level}", _LEVEL)

TECHNICIAN_INSIGHTS_SQL = f"""
WITH t AS (SELECT id AS technician_id FROM users WHERE role = 'TECH'),
cal AS ({_calendar_sql('2024-02-16', '2024-03-01')}),
j AS (SELECT technician_id, CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE) AS d,
             status, epoch_us(completed_at) - epoch_us(started_at) AS us
      FROM interventions WHERE technician_id IS NOT NULL),
n AS (SELECT technician_id, d, count(*) AS c, count(*) FILTER (WHERE status = 'VALIDATED') AS v,
             count(*) FILTER (WHERE status = 'COMPLETED') AS cc,
             avg(us) FILTER (WHERE status = 'COMPLETED') / 1000000.0 AS mean_c
      FROM j GROUP BY ALL),
x AS (
  SELECT t.technician_id, cal.metric_date, coalesce(a.c, 0) AS t, coalesce(b.c, 0) AS p,
         least(100.0, greatest(0.0, CASE WHEN a.v > 0 THEN 100.0 * a.v / (a.v + a.cc) ELSE 0.0 END)) AS rate,
         a.mean_c
  FROM t CROSS JOIN cal
  LEFT JOIN n a ON a.technician_id = t.technician_id AND a.d = cal.metric_date
  LEFT JOIN n b ON b.technician_id = t.technician_id AND b.d = cal.metric_date - 1
), y AS (SELECT *, {_TREND} AS tr FROM x)
SELECT technician_id, metric_date, t AS total, p AS previous_total, {_DIRECTION} AS direction,
       floor(tr * 10 + 0.5) / 10 AS trend_percent, floor(rate * 10 + 0.5) / 10 AS validation_rate,
       CASE WHEN rate >= 85 THEN 'Très bon niveau de validation'
            WHEN rate >= 70 THEN 'Validation à surveiller' ELSE 'Validation faible' END AS validation_assessment,
       CASE WHEN mean_c IS NULL OR mean_c <= 0 THEN 'Pas assez de données pour le SLA'
            WHEN mean_c <= 14400 THEN 'SLA respectée' WHEN mean_c <= 16560 THEN 'SLA proche du seuil'
            ELSE 'SLA en risque' END AS sla_assessment
FROM y
"""


FORECAST_BACKTEST_SQL = """
WITH s AS (SELECT NULL::BIGINT AS t UNION ALL SELECT id FROM users WHERE role = 'TECH'),
n AS (SELECT NULL::BIGINT AS t, CAST(planned_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS c FROM interventions GROUP BY ALL
      UNION ALL SELECT technician_id, CAST(coalesce(planned_at, started_at, created_at) AT TIME ZONE 'UTC' AS DATE), count(*)
      FROM interventions WHERE technician_id IS NOT NULL GROUP BY ALL),
x AS (SELECT s.t, CAST(d AS DATE) AS day, coalesce(n.c, 0) AS c
      FROM s CROSS JOIN range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) r(d) LEFT JOIN n ON n.t IS NOT DISTINCT FROM s.t AND n.day = d),
l AS (SELECT a.t, a.day, a.c AS last, sum(b.c * CASE WHEN a.day - b.day = 20 THEN 0.5 ** 20 ELSE 0.5 ** (a.day - b.day + 1) END) AS level
      FROM x a JOIN x b ON b.t IS NOT DISTINCT FROM a.t AND a.day - b.day BETWEEN 0 AND 20
      WHERE a.day BETWEEN DATE '2024-01-21' AND DATE '2024-02-22' GROUP BY ALL),
e AS (SELECT l.t, x.day - l.day AS h, greatest(0, floor(0.5 * last + 0.5 * level + 0.5)) - x.c AS error, last - x.c AS naive
      FROM l JOIN x ON x.t IS NOT DISTINCT FROM l.t AND x.day - l.day BETWEEN 1 AND 7)
SELECT t AS technician_id, h AS horizon, count(*) AS forecasts, avg(abs(error)) AS mean_absolute_error, avg(error) AS mean_error,
       avg(abs(naive)) AS naive_absolute_error
FROM e GROUP BY t, h
"""

VALIDATION_ALERTS_SQL = """
WITH j AS (SELECT technician_id AS t, CAST(planned_at AT TIME ZONE 'UTC' AS DATE) AS day, status = 'VALIDATED' AS v
           FROM interventions WHERE status IN ('COMPLETED', 'VALIDATED')),
r AS (SELECT NULL::BIGINT AS t, day, 100.0 * count(*) FILTER (WHERE v) / count(*) AS ratio FROM j GROUP BY day
      UNION ALL SELECT t, day, 100.0 * count(*) FILTER (WHERE v) / count(*) FROM j WHERE t IS NOT NULL GROUP BY t, day),
p AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY day) AS i, max(day) OVER (PARTITION BY t) AS final FROM r),
b AS (SELECT *, i - row_number() OVER (PARTITION BY t ORDER BY day) AS run FROM p WHERE ratio < 80)
SELECT t AS technician_id, min(day) AS first_date, max(day) AS last_date, count(*) AS days, min(ratio) AS lowest_ratio, max(day) = any_value(final) AS ongoing
FROM b GROUP BY t, run
"""

def _with_refs():
    from fieldops.operators import views
    g = globals()
    g["DAILY_INSIGHTS_SQL"] = DAILY_INSIGHTS_SQL.replace("{metrics}", views.DAILY_METRICS_SQL)
    g["SLA_BAND_DAYS_SQL"] = SLA_BAND_DAYS_SQL.replace("{mean}", views.sql_mean_2dp("sum(us)", "count(us)"))
    g["FORECAST_SQL"] = FORECAST_SQL.replace("{level}", SMOOTHED_LEVEL_SQL)


_with_refs()
