"""Streaming jobs over the job change log.

* ``start_latest_state``: keeps the newest non-delete image per job. The keep-newest rule is a
  streaming ``groupBy(id).agg(max_by(...))`` held in the state store (checkpointed, and
  RocksDB-backed on a cluster if configured); each micro-batch writes the changed images into
  the stored current table (see ``incremental``).
* ``start_analytics_views``: the same stream, plus the three dashboard views kept current
  inside ``foreachBatch`` by signed deltas of the old and new images (see ``incremental``).
* ``start_message_ingest``: decodes raw broker records into change events and quarantine.

The functions ``daily_metrics_of``, ``technician_load_of`` and ``geo_view_of`` define the views
over a whole current table; the incremental maintenance must always equal them. A watermark of 5 seconds on source time is declared
for progress reporting only; no operator evicts on it, so late images are still applied and
an older image simply loses to a newer one.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from fieldops.functions.exprs import is_done, is_open, mean_seconds_2dp, whole_seconds_between
from fieldops.operators.changelog import EVENT_COLUMNS, event_time, is_delete
from fieldops.operators.views import status_counts_with_ratio
from fieldops.schemas import CHANGE_EVENT, CHANGE_MESSAGES
from fieldops.session import day_range, to_instant, ts, use_utc
from fieldops.sources.messages import decode_messages
from fieldops.streaming.incremental import ALL_VIEWS, IncrementalViews

DEFAULT_TRIGGER = "5 seconds"
WATERMARK = "5 seconds"

# The stored current table: the 15 job columns (double coordinates), source and event time.
CURRENT_SCHEMA = StructType(
    [f for f in CHANGE_EVENT.fields if f.name in EVENT_COLUMNS]
    + [StructField("event_ts", TimestampType(), True)]
)


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream; ``path`` is a folder of files, a table folder or one file, on any store.

    A stream only takes a single file by a pattern, so a table's name is given as one.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(re.sub(r"\.parquet/?$", "[.]parquet", path))


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a stream from its beginning, with its declared schema."""
    return file_stream(spark, path, CHANGE_EVENT, max_files_per_trigger)


def message_events(records: DataFrame) -> DataFrame:
    """The readable records of a stream of raw broker records, as change events with their broker position."""
    return decode_messages(records, keep=("broker_ts",))[0]


def newest_state_stream(events: DataFrame, as_of=None, ties: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Streaming keep-newest per id (deletes ignored), one updated image per changed id.

    Of images equal in event and source time the greatest by the columns ``ties`` counts.
    """
    rows = events.where(~is_delete()).withColumn("event_ts", event_time(as_of)) \
        .withWatermark("event_ts", WATERMARK)
    payload = F.struct(*[F.col(c) for c in [*EVENT_COLUMNS, *ties]])
    order = F.struct("event_ts", "source_ts_ms", *ties)
    return rows.groupBy("id").agg(F.max_by(payload, order).alias("_e")).select(
        *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS])


# -- view definitions over the current images (shared by stream and batch) ---------------------

def stream_day() -> F.Column:
    """Reporting day of an image: planned, started, created, else its event time."""
    return F.to_date(F.coalesce("planned_at", "started_at", "created_at", "event_ts"))


def daily_metrics_of(current: DataFrame) -> DataFrame:
    """Daily metrics over current images: whole-second durations, freshness max(event_ts)."""
    secs = whole_seconds_between("started_at", "completed_at")
    grouped = current.select(stream_day().alias("metric_date"), "status", secs.alias("_s"), "event_ts") \
        .groupBy("metric_date", "status").agg(
            F.count(F.lit(1)).alias("total_count"),
            F.sum(F.col("_s").cast("decimal(38,0)")).alias("_sum_s"),
            F.count("_s").alias("_n"),
            F.max("event_ts").alias("_last"))
    day = Window.partitionBy("metric_date")
    return status_counts_with_ratio(grouped, ["metric_date"]).select(
        "metric_date", "status", "total_count",
        mean_seconds_2dp(F.col("_sum_s") * F.lit(1_000_000), F.col("_n")).alias("avg_completion_seconds"),
        "validation_ratio", F.max("_last").over(day).alias("last_refreshed_at"))


def technician_load_of(current: DataFrame, as_of=None) -> DataFrame:
    """Technician load over current images, freshness max(event_ts) per technician."""
    as_of = to_instant(as_of)
    lo, hi = day_range(as_of.date(), as_of.date())
    today = is_done() & (F.col("completed_at") >= ts(lo)) & (F.col("completed_at") < ts(hi))
    secs = whole_seconds_between("started_at", "completed_at")
    return current.where(F.col("technician_id").isNotNull()).groupBy("technician_id").agg(
        F.count_if(is_open()).alias("open_count"),
        F.count_if(today).alias("completed_today"),
        F.sum(secs.cast("decimal(38,0)")).alias("_sum_s"), F.count(secs).alias("_n"),
        F.max("event_ts").alias("last_refreshed_at"),
    ).select("technician_id", "open_count", "completed_today",
             mean_seconds_2dp(F.col("_sum_s") * F.lit(1_000_000), F.col("_n")).alias("avg_completion_seconds"),
             "last_refreshed_at")


def geo_view_of(current: DataFrame) -> DataFrame:
    """Map points over current images; updated_at falls back to the event time."""
    return current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("intervention_id"),
        F.round("latitude", 6).try_cast("decimal(9,6)").alias("latitude"),
        F.round("longitude", 6).try_cast("decimal(9,6)").alias("longitude"),
        "status", "technician_id", "planned_at",
        F.coalesce("updated_at", "event_ts").alias("updated_at"))


# -- micro-batch handlers ----------------------------------------------------------------------

def incremental_handler(views: IncrementalViews):
    def handle(batch: DataFrame, batch_id: int) -> None:
        views.apply(batch, batch_id)
    return handle


def _start(stream: DataFrame, handler, checkpoint: str, trigger: str | None, available_now: bool,
           mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def start_latest_state(spark: SparkSession, source: str, root: str, as_of=None, trigger: str | None = None,
                       available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the newest image of every job in the merged table ``{root}/current``."""
    return start_analytics_views(spark, source, root, as_of, trigger, available_now, max_files_per_trigger, views=())


def start_analytics_views(spark: SparkSession, source: str, root: str, as_of=None, trigger: str | None = None,
                          available_now: bool = False, max_files_per_trigger: int | None = None,
                          clock=None, views: tuple[str, ...] = ALL_VIEWS) -> StreamingQuery:
    """Keep the current table and the dashboard ``views`` below ``root``.

    ``as_of`` fixes "today" for completions; pass ``clock`` (e.g. a function returning the
    current time) for a long-running stream so that completions today follow the date.
    """
    state = IncrementalViews(spark, root, CURRENT_SCHEMA, as_of, views, clock)
    stream = newest_state_stream(change_stream(spark, source, max_files_per_trigger), as_of)
    return _start(stream, incremental_handler(state), f"{root}/checkpoint", trigger, available_now)


def views_at(spark: SparkSession, root: str, as_of=None) -> IncrementalViews:
    """Read access to the tables kept by a stream started with ``root``."""
    return IncrementalViews(spark, root, CURRENT_SCHEMA, as_of)


def message_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.persist()
        decoded, quarantine = decode_messages(records)
        # Both outputs of the batch are written concurrently; rewriting a batch folder on a
        # replay replaces it, so resuming from the checkpoint adds no duplicates.
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [pool.submit(lambda: decoded.write.mode("overwrite").parquet(f"{root}/decoded/batch={batch_id}")),
                    pool.submit(lambda: quarantine.write.mode("overwrite").parquet(
                        f"{root}/quarantine/batch={batch_id}"))]
            for f in done:
                f.result()
        records.unpersist()
    return handle


def start_message_ingest(spark: SparkSession, source: str | DataFrame, root: str, trigger: str | None = None,
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode raw broker records into ``{root}/decoded`` and ``{root}/quarantine``.

    ``source`` is the path of stored records or any stream of them, such as ``kafka_messages``.
    """
    stream = _message_stream(spark, source, max_files_per_trigger)
    return _start(stream, message_handler(root), f"{root}/checkpoint", trigger, available_now, mode="append")


def _message_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    return file_stream(spark, source, CHANGE_MESSAGES, max_files_per_trigger) if isinstance(source, str) else source


def start_message_views(spark: SparkSession, source: str | DataFrame, root: str, as_of=None, trigger: str | None = None,
                        available_now: bool = False, max_files_per_trigger: int | None = None,
                        clock=None) -> list[StreamingQuery]:
    """Keep the dashboard views current straight from raw broker records.

    Two queries read ``source``, each with a checkpoint of its own: one stores the decoded events
    and the quarantined records below ``{root}/events``, the other keeps the views below
    ``{root}/views``. Content delivered at two offsets gives the same image twice and counts once.
    """
    ingest = start_message_ingest(spark, source, f"{root}/events", trigger, available_now, max_files_per_trigger)
    state = IncrementalViews(spark, f"{root}/views", CURRENT_SCHEMA, as_of, clock=clock)
    events = message_events(_message_stream(spark, source, max_files_per_trigger))
    stream = newest_state_stream(events, as_of, ties=("broker_ts", "offset", "topic", "partition"))
    return [ingest, _start(stream, incremental_handler(state), f"{root}/views/checkpoint", trigger, available_now)]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, however long it takes, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


__all__ = [
    "start_latest_state", "start_analytics_views", "start_message_ingest", "start_message_views", "run_to_end",
    "daily_metrics_of", "technician_load_of", "geo_view_of", "CURRENT_SCHEMA",
]
