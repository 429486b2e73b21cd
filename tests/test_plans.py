"""Physical plans stay distributed: no Cartesian products, nested loops or Python UDFs."""

import contextlib
import io
import re

import pytest

from fieldops import jobs

READ_QUERIES = [
    "daily_metrics", "technician_load", "geo_view", "activity_dates", "technician_daily_metrics",
    "daily_summary", "status_trends", "technician_status_trends", "daily_totals", "status_pivot",
    "status_distribution", "recent_daily_totals", "map_markers", "mask_coordinates", "map_bounds",
    "technician_load_report", "top_technicians", "open_counts", "role_counts", "fill_calendar", "day_over_day",
    "daily_insights", "insight_report", "sla_band_days", "smoothed_level", "forecast", "technician_forecasts",
    "technician_insights", "request_keywords", "last_known_location", "recent_history", "candidate_pairs",
    "candidate_distances", "skill_matches", "score_candidates", "recommend_technicians", "recommendation_report",
    "auto_assign", "search_interventions", "search_users", "lookup_by_key", "scope_by_role", "paginate",
    "interventions_with_technician", "worklist", "validate_interventions", "validate_users",
    "normalize_interventions", "normalize_users", "integrity_audit", "authorize_commands", "cdc_latest_state",
    "reconcile_change_log", "stream_late_events", "dashboard_snapshot",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_plan_has_no_product_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["daily_metrics", "status_trends", "daily_totals", "day_over_day"])
def test_date_range_reaches_the_scan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "GreaterThanOrEqual(planned_at" in text and "LessThan(planned_at" in text


def test_recent_history_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.recent_history(spark, sf0001))
    assert "WindowGroupLimit" in text


def simple_plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_only_aggregated_rows_meet_in_one_task(spark, sf0001, name):
    """Whatever is moved to a single partition has been aggregated first (windows without a
    partition key only ever run on limited or aggregated rows)."""
    lines = simple_plan(getattr(jobs, name)(spark, sf0001))
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1].strip().lstrip(":+- ")
            assert child.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate")), (name, child)


def test_candidates_are_limited_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.recommend_technicians(spark, sf0001))
    assert re.search(r"Arguments: \[request_id#\d+L?\], .*row_number\(\), 4, Partial", text)
    assert not re.search(r"max\([^)]*\) windowspecdefinition\(request_id", text)


@pytest.mark.parametrize("name", ["technician_status_trends", "technician_forecasts", "technician_insights"])
def test_reporting_day_bounds_the_scan_by_planned_time(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert re.search(r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(planned_at.*IsNull\(planned_at\)\)", text)


def test_last_location_is_aggregated_without_a_sort(spark, sf0001):
    text = plan_text(jobs.last_known_location(spark, sf0001))
    assert "HashAggregate" in text and "Sort" not in text
