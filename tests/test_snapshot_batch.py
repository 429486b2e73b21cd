"""Whole-dashboard snapshot, checked against the single-purpose jobs."""

from datetime import date

from fieldops.operators import timeseries
from fieldops.plans import snapshot
from fieldops.sources.tables import Tables

DAY = date(2024, 2, 29)


def test_snapshot_rows_match_global_and_technician_views(spark, sf001):
    t = Tables(spark, sf001)
    callers = t.job_commands.select("actor_email").unionByName(t.status_commands.select("actor_email"))
    snap = {r.actor_email: r for r in snapshot.dashboard_snapshot(t.interventions, t.users, callers, DAY).collect()}
    insight = timeseries.daily_insights(t.interventions, DAY, DAY).collect()[0]
    fc = timeseries.forecast(t.interventions, DAY).orderBy("forecast_date").collect()[0]
    totals = {r.metric_date: r.total_count for r in timeseries.fill_calendar(t.interventions, date(2024, 2, 16), DAY).collect()}
    tech_insights = {r.technician_id: r for r in timeseries.technician_insights(t.interventions, t.users, DAY, DAY).collect()}
    tech_fc = {r.technician_id: r for r in timeseries.technician_forecasts(t.interventions, t.users, DAY).collect()
               if r.forecast_date == date(2024, 3, 1)}
    checked_admin = checked_tech = 0
    for row in snap.values():
        if row.scope_technician_id is None:
            assert (row.direction, row.trend_percent, row.validation_rate, row.sla_assessment) == (
                insight.direction, insight.trend_percent, insight.validation_rate, insight.sla_assessment)
            assert row.forecast_next_day == fc.predicted_count
            assert row.trend_totals == [totals[d] for d in sorted(totals)]
            checked_admin += 1
        else:
            ti = tech_insights[row.scope_technician_id]
            assert (row.total, row.direction, row.trend_percent, row.validation_rate, row.sla_assessment) == (
                ti.total, ti.direction, ti.trend_percent, ti.validation_rate, ti.sla_assessment)
            assert row.forecast_next_day == tech_fc[row.scope_technician_id].predicted_count
            checked_tech += 1
    assert checked_admin > 0 and checked_tech > 0
