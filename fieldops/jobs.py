"""Runnable jobs: each reads the tables below ``base_dir`` and returns its result DataFrame.

These are the entry points a scheduler calls. Each one takes a SparkSession and the folder
holding the Parquet tables, applies the documented default parameters, and returns a lazy
DataFrame (nothing is collected). Jobs that keep state write below the cluster's shared folder
(``spark.checkpoint.dir``) in a fresh run folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators import (
    changelog, commands, dashboard, dispatch, history, imports, job_list as lists, quality, search, timeseries, views,
)
from fieldops.plans import batches, command_log, refresh, repair, snapshot
from fieldops.functions.exprs import unicode_strip
from fieldops.schemas import CHANGE_EVENT, DECODED_EVENT
from fieldops.session import new_run_dir
from fieldops.sources.messages import ENVELOPE_TOPIC, decode_messages
from fieldops.sources.store import TableStore, upsert
from fieldops.sources.tables import Tables
from fieldops.streaming import changelog as streaming


# -- stored views ------------------------------------------------------------------------------

def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily status metrics of the last 14 days (the flagship refresh view)."""
    return views.daily_metrics(Tables(spark, base_dir).interventions)


def technician_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open jobs, completions today and mean duration per technician."""
    return views.technician_load(Tables(spark, base_dir).interventions)


def geo_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """One map point per located job."""
    return views.geo_view(Tables(spark, base_dir).interventions)


def activity_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's reporting day, latest activity and completion seconds."""
    return views.activity_dates(Tables(spark, base_dir).interventions)


def technician_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live daily status metrics per technician and reporting day."""
    return views.technician_daily_metrics(Tables(spark, base_dir).interventions)


# -- dashboard ---------------------------------------------------------------------------------

def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled summary row per day for the 14 days ending on the reference day."""
    return dashboard.daily_summary(Tables(spark, base_dir).interventions)


def status_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job counts per planned day and status over the last 14 days."""
    return dashboard.status_trends(Tables(spark, base_dir).interventions)


def technician_status_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job counts per technician, reporting day and status over the last 14 days."""
    return dashboard.technician_status_trends(Tables(spark, base_dir).interventions)


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs per planned day over the last 21 days."""
    return dashboard.daily_totals(Tables(spark, base_dir).interventions)


def status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date x status matrix of the 14 latest planned dates."""
    return dashboard.status_pivot(Tables(spark, base_dir).interventions)


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each summary day unpivoted into one row per status."""
    return dashboard.status_distribution(Tables(spark, base_dir).interventions)


def recent_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the 14 latest planned dates with jobs."""
    return dashboard.recent_daily_totals(Tables(spark, base_dir).interventions)


def map_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 500 map points for an administrator, unfiltered."""
    t = Tables(spark, base_dir)
    return dashboard.map_markers(views.geo_view(t.interventions), t.users)


def mask_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located jobs with coordinates coarsened for a dispatcher."""
    jobs = Tables(spark, base_dir).interventions
    located = jobs.where(jobs.latitude.isNotNull() & jobs.longitude.isNotNull())
    return dashboard.mask_coordinates(
        located.select(jobs.id.alias("intervention_id"), "latitude", "longitude"), "DISPATCHER")


def map_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of located jobs per status."""
    return dashboard.map_bounds(Tables(spark, base_dir).interventions)


def technician_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technician load with names and emails, busiest first."""
    t = Tables(spark, base_dir)
    return dashboard.technician_load_report(views.technician_load(t.interventions), t.users)


def top_technicians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight busiest technicians."""
    t = Tables(spark, base_dir)
    return dashboard.top_technicians(dashboard.technician_load_report(views.technician_load(t.interventions), t.users))


def open_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live open-job count of every TECH user."""
    t = Tables(spark, base_dir)
    return dashboard.open_counts(t.users, t.interventions)


def role_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per role."""
    return dashboard.role_counts(Tables(spark, base_dir).users)


# -- time series -------------------------------------------------------------------------------

def fill_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily totals over the last 21 days."""
    return timeseries.fill_calendar(Tables(spark, base_dir).interventions)


def day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change over the last 14 days."""
    return timeseries.day_over_day(Tables(spark, base_dir).interventions)


def daily_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend, validation and SLA insights over the last 14 days."""
    return timeseries.daily_insights(Tables(spark, base_dir).interventions)


def insight_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """French headline and highlights over the last 14 days."""
    return timeseries.insight_report(Tables(spark, base_dir).interventions)


def sla_band_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per SLA band over January and February 2024."""
    return timeseries.sla_band_days(Tables(spark, base_dir).interventions)


def smoothed_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed 21-day level for each of the last 14 days."""
    return timeseries.smoothed_level(Tables(spark, base_dir).interventions)


def forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day volume forecast from the reference day."""
    return timeseries.forecast(Tables(spark, base_dir).interventions)


def technician_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day forecast for every technician."""
    t = Tables(spark, base_dir)
    return timeseries.technician_forecasts(t.interventions, t.users)


def technician_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily insights for every technician over the last 14 days."""
    t = Tables(spark, base_dir)
    return timeseries.technician_insights(t.interventions, t.users)


# -- dispatch ----------------------------------------------------------------------------------

def request_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of each recommendation request."""
    return dispatch.request_keywords(Tables(spark, base_dir).recommendation_requests)


def last_known_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each technician's last known position."""
    return dispatch.last_known_location(Tables(spark, base_dir).interventions)


def recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each technician's 20 most recently updated finished jobs."""
    return dispatch.recent_history(Tables(spark, base_dir).interventions)


def candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request paired with every technician and their open count."""
    t = Tables(spark, base_dir)
    return dispatch.candidate_pairs(t.recommendation_requests, t.users, t.interventions)


def candidate_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from every request to every technician's last location."""
    t = Tables(spark, base_dir)
    return dispatch.candidate_distances(t.recommendation_requests, t.users, t.interventions)


def skill_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching history jobs per request and technician."""
    t = Tables(spark, base_dir)
    return dispatch.skill_matches(t.recommendation_requests, t.users, t.interventions)


def score_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workload, distance, skill and overall scores per request and technician."""
    t = Tables(spark, base_dir)
    return dispatch.score_candidates(t.recommendation_requests, t.users, t.interventions, columns=[
        "request_id", "technician_id", "overall_score", "workload_score", "distance_score", "skill_score"])


def recommend_technicians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best technician and three alternatives per request."""
    t = Tables(spark, base_dir)
    return dispatch.recommend_technicians(t.recommendation_requests, t.users, t.interventions).select(
        "request_id", "rank", "technician_id", "overall_score", "workload_score", "distance_score",
        "skill_score", "distance_km", "open_count", "skill_matches")


def recommendation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands and French rationale for every recommendation."""
    t = Tables(spark, base_dir)
    return dispatch.recommendation_report(
        dispatch.recommend_technicians(t.recommendation_requests, t.users, t.interventions))


def auto_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-loaded assignment of every unassigned scheduled job."""
    t = Tables(spark, base_dir)
    return dispatch.auto_assign(t.interventions, t.users)


# -- search ------------------------------------------------------------------------------------

def search_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job search with no filter: every job."""
    return search.search_interventions(Tables(spark, base_dir).interventions)


def search_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user search with no filter: every user's public columns."""
    return search.search_users(Tables(spark, base_dir).users)


def lookup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve the job ids and actor emails named by status commands."""
    t = Tables(spark, base_dir)
    cmds = t.status_commands
    return search.lookup_by_key(cmds.select("id"), cmds.select(cmds.actor_email.alias("email")), t.interventions, t.users)


def scope_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visibility scope of every caller named by job and status commands."""
    t = Tables(spark, base_dir)
    callers = t.job_commands.select("actor_email").unionByName(t.status_commands.select("actor_email"))
    return search.scope_by_role(callers, t.users)


def paginate(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page of 20 jobs in planned order."""
    return search.paginate(Tables(spark, base_dir).interventions)


def interventions_with_technician(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs with their technician nested."""
    t = Tables(spark, base_dir)
    return search.interventions_with_technician(t.interventions, t.users)


def worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next status and labels of every job for a technician."""
    return search.worklist(Tables(spark, base_dir).interventions)


# -- record rules ------------------------------------------------------------------------------

def validate_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed field rules of every job create/update command; valid and rejected stored apart."""
    checked = quality.validate_interventions(Tables(spark, base_dir).job_commands)
    return batches.store_validation(checked, TableStore(spark, new_run_dir(spark, "validation")))


def validate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed field rules of every user create/update command."""
    return quality.validate_users(Tables(spark, base_dir).user_commands)


def normalize_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job command fields normalised as stored."""
    return quality.normalize_interventions(Tables(spark, base_dir).job_commands)


def normalize_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User command fields normalised as stored."""
    return quality.normalize_users(Tables(spark, base_dir).user_commands)


def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key, value and reference rule violation of jobs and users."""
    t = Tables(spark, base_dir)
    return quality.integrity_audit(t.interventions, t.users)


# -- command batches ---------------------------------------------------------------------------

def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def authorize_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role decision for every job and status command."""
    t = Tables(spark, base_dir)
    return commands.authorize_commands(t.job_commands, t.status_commands, t.users, t.interventions)


def apply_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the status command batch and store the updated jobs and the rejections."""
    t = Tables(spark, base_dir)
    result = commands.apply_status_changes(t.interventions, t.status_commands, t.users)
    return batches.publish(result, _store(spark, "status-changes"))


def update_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the job edit commands and store the updated jobs and the rejections."""
    t = Tables(spark, base_dir)
    result = commands.update_interventions(t.interventions, t.job_commands, t.users)
    return batches.publish(result, _store(spark, "job-updates"))


def delete_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the job delete commands, cascading to the stored map points."""
    t = Tables(spark, base_dir)
    jobs_df = t.interventions
    result = commands.delete_interventions(jobs_df, t.job_commands, t.users, views.geo_view(jobs_df))
    return batches.publish(result, _store(spark, "job-deletes"))


def create_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the user creation commands and store the grown users table."""
    t = Tables(spark, base_dir)
    return batches.publish(commands.create_users(t.users, t.user_commands), _store(spark, "user-creates"))


def update_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the user edit commands and store the updated users table."""
    t = Tables(spark, base_dir)
    return batches.publish(commands.update_users(t.users, t.user_commands), _store(spark, "user-updates"))


def delete_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the user delete commands, unassigning their jobs, load rows and map points."""
    t = Tables(spark, base_dir)
    jobs_df = t.interventions
    result = commands.delete_users(t.users, t.user_commands, jobs_df, views.technician_load(jobs_df),
                                   views.geo_view(jobs_df))
    return batches.publish(result, _store(spark, "user-deletes"))


def import_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the job import file and store the new jobs table."""
    t = Tables(spark, base_dir)
    table, rejected = imports.import_interventions(t.interventions, t.job_imports, t.users)
    return batches.publish_import("interventions", table, rejected, _store(spark, "job-import"))


def import_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the user import file (updating matches) and store the new users table."""
    t = Tables(spark, base_dir)
    table, rejected = imports.import_users(t.users, t.user_imports)
    return batches.publish_import("users", table, rejected, _store(spark, "user-import"))


def retain_newest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the 100 newest jobs, cascading deletions to the stored map points."""
    t = Tables(spark, base_dir)
    jobs_df = t.interventions
    return batches.apply_retention(jobs_df, _store(spark, "retention"), 100, views.geo_view(jobs_df))["kept"]


# -- refresh -----------------------------------------------------------------------------------

def refresh_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the three stored views; returns the refreshed daily metrics."""
    return refresh.refresh_analytics(Tables(spark, base_dir).interventions, _store(spark, "refresh"))


def backfill_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and upsert the views for the imported references."""
    t = Tables(spark, base_dir)
    return refresh.backfill_analytics(t.interventions, t.job_imports, _store(spark, "backfill"))


# -- change log --------------------------------------------------------------------------------

def cdc_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current jobs rebuilt from the whole change log, deletes applied."""
    return changelog.cdc_latest_state(Tables(spark, base_dir).intervention_changes)


def reconcile_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs where the replayed change log and the jobs table disagree."""
    t = Tables(spark, base_dir)
    return changelog.reconcile_change_log(t.interventions, t.intervention_changes)


def stream_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events behind the 5-second watermark, and whether they are still applied."""
    return changelog.late_events(Tables(spark, base_dir).intervention_changes)


def _change_log_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/intervention_changes.parquet"


def _run_stream(spark: SparkSession, base_dir: str, name: str, views: tuple[str, ...]):
    root = new_run_dir(spark, name)
    streaming.run_to_end(streaming.start_analytics_views(spark, _change_log_path(base_dir), root, available_now=True,
                                                         views=views))
    return streaming.views_at(spark, root)


def stream_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest image per job kept by the change-log stream (deletes ignored)."""
    return _run_stream(spark, base_dir, "stream-state", ()).current_table()


def stream_analytics_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics kept current by the change-log stream."""
    return _run_stream(spark, base_dir, "stream-views", streaming.ALL_VIEWS).daily_metrics()


def stream_technician_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technician load kept current by the change-log stream."""
    return _run_stream(spark, base_dir, "stream-load", streaming.ALL_VIEWS).technician_load()


def stream_geo_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map points kept current by the change-log stream."""
    return _run_stream(spark, base_dir, "stream-geo", streaming.ALL_VIEWS).geo_view()


def stream_status_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current jobs per day and status, kept current by the change-log stream."""
    return _run_stream(spark, base_dir, "stream-trends", ("daily_metrics",)).status_trends()


def live_views_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics kept current straight from raw broker records; unreadable ones go to quarantine."""
    root = new_run_dir(spark, "message-views")
    source = f"{base_dir.rstrip('/')}/change_messages.parquet"
    for query in streaming.start_message_views(spark, source, root, available_now=True):
        streaming.run_to_end(query)
    return streaming.views_at(spark, f"{root}/views").daily_metrics()


def repair_live_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on which the streamed dashboard views disagree with the jobs table; the right views are stored."""
    kept = _run_stream(spark, base_dir, "stream-repair", streaming.ALL_VIEWS)
    return repair.repair_views(Tables(spark, base_dir).interventions, kept.daily_metrics(), kept.technician_load(),
                               kept.geo_view(), _store(spark, "repaired-views"))


def ingest_change_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw broker records decoded by a stream into typed change events."""
    root = new_run_dir(spark, "ingest")
    source = f"{base_dir.rstrip('/')}/change_messages.parquet"
    streaming.run_to_end(streaming.start_message_ingest(spark, source, root, available_now=True))
    return spark.read.schema(DECODED_EVENT).parquet(f"{root}/decoded").drop("batch")


# -- whole-batch and whole-dashboard jobs ------------------------------------------------------

def create_interventions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the job creation commands and store the grown jobs table."""
    t = Tables(spark, base_dir)
    result = commands.create_interventions(t.interventions, t.job_commands, t.users)
    return batches.publish(result, _store(spark, "job-creates"))


def command_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all job and status commands as one log; store the jobs table, map points and rejections."""
    t = Tables(spark, base_dir)
    return command_log.apply_command_log(t.interventions, t.job_commands, t.status_commands, t.users,
                                         _store(spark, "command-batch"), views.geo_view(t.interventions))


def dashboard_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reference day's dashboard for every caller named by the command tables."""
    t = Tables(spark, base_dir)
    callers = t.job_commands.select("actor_email").unionByName(t.status_commands.select("actor_email"))
    return snapshot.dashboard_snapshot(t.interventions, t.users, callers)


# -- further read models -----------------------------------------------------------------------

def completion_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's start-to-completion time in fractional and whole seconds."""
    return views.completion_durations(Tables(spark, base_dir).interventions)


def paginate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page of 20 users in id order, public columns only."""
    return search.paginate_users(Tables(spark, base_dir).users)


def technician_map_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of each technician's located jobs, to frame a technician's own map."""
    jobs_df = Tables(spark, base_dir).interventions
    return dashboard.map_bounds(jobs_df.where(jobs_df.technician_id.isNotNull()), by="technician_id")


# -- sources, sinks and building blocks as runnable jobs ---------------------------------------

def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The jobs table read with its declared schema, nulls kept."""
    return Tables(spark, base_dir).interventions


def cdc_decode_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every broker record (flat or enveloped JSON) decoded to typed change events."""
    return decode_messages(Tables(spark, base_dir).change_messages)[0]


def cdc_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change envelopes flattened to the new row (the old one for a delete), op and source time."""
    messages = Tables(spark, base_dir).change_messages
    return decode_messages(messages.where(messages.topic == ENVELOPE_TOPIC))[0]


def cdc_live_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events that are not deletes, with their event time."""
    return changelog.cdc_live_events(Tables(spark, base_dir).intervention_changes)


def cdc_stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log read as a stream from its beginning and landed as a table."""
    root = new_run_dir(spark, "change-source")
    source = streaming.change_stream(spark, _change_log_path(base_dir))
    query = source.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start(f"{root}/events")
    streaming.run_to_end(query)
    return spark.read.schema(CHANGE_EVENT).parquet(f"{root}/events")


def sink_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technician load written twice to a store; the second write replaces the first."""
    jobs_df = Tables(spark, base_dir).interventions
    store = _store(spark, "sink-overwrite")
    store.write("technician_load", views.technician_load(jobs_df, "2024-02-28T23:59:59Z"))
    store.write("technician_load", views.technician_load(jobs_df))
    return store.read("technician_load")


def sink_replace_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics of January stored, then the 14 refreshed days replaced; other days stay."""
    jobs_df = Tables(spark, base_dir).interventions
    store = _store(spark, "sink-replace")
    store.write("daily_metrics", views.daily_metrics(jobs_df, "2024-01-31T23:59:59Z", history_days=31))
    refresh.refresh_analytics(jobs_df, store)
    return store.read("daily_metrics")


def sink_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map points of the jobs table stored, then upserted by id with the points rebuilt from
    the change log's newest images."""
    t = Tables(spark, base_dir)
    store = _store(spark, "sink-upsert")
    store.write("geo_view", views.geo_view(t.interventions))
    from_log = streaming.geo_view_of(changelog.stream_latest_state(t.intervention_changes))
    store.write("geo_view", upsert(store.read("geo_view"), from_log, ["intervention_id"]))
    return store.read("geo_view")


def validation_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned day and status: count, and the validated share of finished jobs."""
    return views.validation_ratio(Tables(spark, base_dir).interventions)


def restrict_to_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs named, exactly, by the import file's references."""
    t = Tables(spark, base_dir)
    return imports.restrict_to_references(t.interventions, t.job_imports)


def resolve_technician_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import rows with the id of the user whose email matches exactly."""
    t = Tables(spark, base_dir)
    return imports.resolve_technician_email(t.job_imports, t.users, out_col="technician_id") \
        .select("reference", "technician_email", "technician_id")


def reject_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """User creation commands flagged when their email is taken, ignoring case."""
    t = Tables(spark, base_dir)
    creates = t.user_commands.where(F.col("action") == "create")
    flagged = commands.reject_duplicate_keys(t.users, creates, F.col("email"), unicode_strip("email"))
    return flagged.select("seq", "email", F.col("_duplicate").alias("duplicate"))


def check_manual_assignee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job create/update commands flagged when a manual assignee is not a technician."""
    t = Tables(spark, base_dir)
    edits = t.job_commands.where(F.col("action").isin("create", "update"))
    return commands.check_manual_assignee(edits, t.users).select(
        "seq", "action", "assignment_mode", "technician_id", F.col("_unknown_technician").alias("unknown_technician"))


def stream_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics over all current jobs, kept by the change-log stream."""
    return _run_stream(spark, base_dir, "stream-daily", streaming.ALL_VIEWS).daily_metrics()


def stream_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The view stream stopped after the older half of the log and resumed for the rest.

    Spark lands the log in two parts (by seq) below the run folder; the second run resumes
    from the first run's checkpoint. The result equals one uninterrupted run.
    """
    root = new_run_dir(spark, "stream-resume")
    log = Tables(spark, base_dir).intervention_changes
    middle = log.agg(F.percentile_approx("seq", 0.5).alias("m")).first()["m"]
    parts = [log.where(log.seq <= middle), log.where(log.seq > middle)]
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(f"{root}/log/part={i}")
        streaming.run_to_end(streaming.start_analytics_views(spark, f"{root}/log", f"{root}/views",
                                                             available_now=True))
    return streaming.views_at(spark, f"{root}/views").daily_metrics()


# -- history -----------------------------------------------------------------------------------

def job_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated versions of every job in the change log."""
    return history.job_history(Tables(spark, base_dir).intervention_changes)


def backlog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs in each status at the end of each day of January and February 2024."""
    return history.backlog_history(job_history(spark, base_dir))


def stage_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long jobs stay in each status before they move on."""
    return history.stage_times(job_history(spark, base_dir))


# -- lists, alerts and checks ------------------------------------------------------------------

def job_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job list as a dispatcher, the pool technician and an administrator ask for it."""
    t = Tables(spark, base_dir)
    return lists.job_list(t.interventions, t.users, [
        lists.JobListRequest("dispatch.nord@hq.example.net", text="CHAUDIÈRE", sort="title", descending=True),
        lists.JobListRequest("POOL.techniciens@hq.example.net", sort="started_at", descending=True, page=1, size=5),
        lists.JobListRequest("admin.central@hq.example.net", status="COMPLETED"),
    ])


def technician_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every technician's summary of each of the last 14 days."""
    t = Tables(spark, base_dir)
    return dashboard.technician_daily_summary(t.interventions, t.users)


def validation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods with less than 80 % of finished jobs validated."""
    return timeseries.validation_alerts(Tables(spark, base_dir).interventions)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the forecasts made between 21 January and 22 February 2024."""
    t = Tables(spark, base_dir)
    return timeseries.forecast_backtest(t.interventions, t.users)


def validate_recommendation_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed field rules of every recommendation request; valid and rejected stored apart."""
    checked = quality.validate_recommendation_requests(Tables(spark, base_dir).recommendation_requests)
    return batches.store_validation(checked, TableStore(spark, new_run_dir(spark, "request-validation")))
