"""Stored views and live per-technician metrics against DuckDB reference SQL."""

import os

import pytest

from fieldops import jobs
from fieldops.operators import views
from tests.oracle import assert_same_rows, duck

CASES = [
    ("scan_table", views.SCAN_INTERVENTIONS_SQL),
    ("validation_ratio", views.VALIDATION_RATIO_SQL),
    ("completion_durations", views.COMPLETION_DURATIONS_SQL),
    ("daily_metrics", views.DAILY_METRICS_SQL),
    ("technician_load", views.TECHNICIAN_LOAD_SQL),
    ("geo_view", views.GEO_VIEW_SQL),
    ("activity_dates", views.ACTIVITY_DATES_SQL),
    ("technician_daily_metrics", views.TECHNICIAN_DAILY_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, tol=1e-9)


def test_daily_metrics_row_count_at_smallest_scale(spark, sf0001):
    assert jobs.daily_metrics(spark, sf0001).count() > 0
