"""Dashboard and time-series queries against DuckDB reference SQL."""

import os

import pytest

from fieldops import jobs
from fieldops.operators import dashboard, timeseries
from tests.oracle import assert_same_rows, duck

CASES = [
    ("technician_map_bounds", dashboard.TECHNICIAN_MAP_BOUNDS_SQL),
    ("status_trends", dashboard.STATUS_TRENDS_SQL),
    ("technician_status_trends", dashboard.TECHNICIAN_STATUS_TRENDS_SQL),
    ("daily_totals", dashboard.DAILY_TOTALS_SQL),
    ("daily_summary", dashboard.DAILY_SUMMARY_SQL),
    ("status_distribution", dashboard.STATUS_DISTRIBUTION_SQL),
    ("recent_daily_totals", dashboard.RECENT_DAILY_TOTALS_SQL),
    ("status_pivot", dashboard.STATUS_PIVOT_SQL),
    ("map_markers", dashboard.MAP_MARKERS_SQL),
    ("mask_coordinates", dashboard.MASK_COORDINATES_SQL),
    ("map_bounds", dashboard.MAP_BOUNDS_SQL),
    ("technician_load_report", dashboard.TECHNICIAN_LOAD_REPORT_SQL),
    ("top_technicians", dashboard.TOP_TECHNICIANS_SQL),
    ("open_counts", dashboard.OPEN_COUNTS_SQL),
    ("role_counts", dashboard.ROLE_COUNTS_SQL),
    ("fill_calendar", timeseries.FILL_CALENDAR_SQL),
    ("day_over_day", timeseries.DAY_OVER_DAY_SQL),
    ("daily_insights", timeseries.DAILY_INSIGHTS_SQL),
    ("sla_band_days", timeseries.SLA_BAND_DAYS_SQL),
    ("smoothed_level", timeseries.SMOOTHED_LEVEL_SQL),
    ("forecast", timeseries.FORECAST_SQL),
    ("technician_forecasts", timeseries.TECHNICIAN_FORECASTS_SQL),
    ("technician_insights", timeseries.TECHNICIAN_INSIGHTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, tol=1e-9)
