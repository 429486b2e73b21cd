"""Stored-result jobs against DuckDB reference SQL: retention, backfill and refresh."""

import pytest

from fieldops import jobs
from fieldops.operators import imports, views
from fieldops.plans import refresh
from tests.oracle import assert_same_rows, duck

CASES = [
    ("restrict_to_references", imports.RESTRICT_TO_REFERENCES_SQL),
    ("resolve_technician_email", imports.RESOLVE_TECHNICIAN_EMAIL_SQL),
    ("retain_newest", imports.RETAIN_NEWEST_SQL),
    ("backfill_analytics", refresh.BACKFILL_ANALYTICS_SQL),
    ("refresh_analytics", views.DAILY_METRICS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), sql, tol=1e-9)


def test_refresh_keeps_other_days_and_is_idempotent(spark, sf001):
    import tempfile
    from datetime import datetime, timezone
    from fieldops.schemas import DAILY_METRICS, GEO_VIEW
    from fieldops.sources.store import TableStore
    from fieldops.sources.tables import Tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldops-refresh-"))
    jobs_df = Tables(spark, sf001).interventions
    first = datetime(2024, 2, 15, 23, 59, 59, tzinfo=timezone.utc)
    refresh.refresh_analytics(jobs_df, store, first, history_days=14)
    older = {(r.metric_date, r.status) for r in store.read("daily_metrics", DAILY_METRICS).collect()}
    refresh.refresh_analytics(jobs_df, store, history_days=14)
    once = sorted(map(tuple, store.read("daily_metrics", DAILY_METRICS).collect()))
    refresh.refresh_analytics(jobs_df, store, history_days=14)
    twice = sorted(map(tuple, store.read("daily_metrics", DAILY_METRICS).collect()))
    assert once == twice
    kept = {(r[0], r[1]) for r in once}
    assert older <= kept  # days before the second window stay
    assert store.read("geo_view", GEO_VIEW).count() == views.geo_view(jobs_df).count()


def _rows(df):
    from tests.oracle import _norm
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_sinks_keep_replace_and_upsert(spark, sf001):
    from datetime import date
    from pyspark.sql import functions as F
    from fieldops.sources.tables import Tables

    t = Tables(spark, sf001)
    assert _rows(jobs.sink_overwrite(spark, sf001)) == _rows(views.technician_load(t.interventions))
    replaced = jobs.sink_replace_range(spark, sf001)
    january = views.daily_metrics(t.interventions, "2024-01-31T23:59:59Z", history_days=31)
    kept = replaced.where(F.col("metric_date") < F.lit(date(2024, 2, 16)))
    assert _rows(kept) == _rows(january.where(F.col("metric_date") < F.lit(date(2024, 2, 16))))
    assert _rows(replaced.where(F.col("metric_date") >= F.lit(date(2024, 2, 16)))) == _rows(views.daily_metrics(t.interventions))
    upserted = {r.intervention_id: r for r in jobs.sink_upsert(spark, sf001).collect()}
    from fieldops.operators import changelog
    from fieldops.streaming import changelog as streaming
    table = {r.intervention_id: r for r in views.geo_view(t.interventions).collect()}
    log = {r.intervention_id: r for r in
           streaming.geo_view_of(changelog.stream_latest_state(t.intervention_changes)).collect()}
    assert set(upserted) == set(table) | set(log)
    for key, row in upserted.items():
        assert row == (log[key] if key in log else table[key])


def test_resumed_stream_equals_the_batch_definition(spark, sf0001):
    from fieldops.operators import changelog
    from fieldops.sources.tables import Tables
    from fieldops.streaming import changelog as streaming

    current = changelog.stream_latest_state(Tables(spark, sf0001).intervention_changes)
    assert _rows(jobs.stream_resume(spark, sf0001)) == _rows(streaming.daily_metrics_of(current))
