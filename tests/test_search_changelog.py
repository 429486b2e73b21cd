"""Search, lookup, paging and change-log queries against DuckDB reference SQL."""

import os

import pytest

from fieldops import jobs
from fieldops.operators import changelog, search
from tests.oracle import assert_same_rows, duck

CASES = [
    ("cdc_live_events", changelog.CDC_LIVE_EVENTS_SQL),
    ("paginate_users", search.PAGINATE_USERS_SQL),
    ("search_interventions", search.SEARCH_INTERVENTIONS_SQL),
    ("search_users", search.SEARCH_USERS_SQL),
    ("lookup_by_key", search.LOOKUP_BY_KEY_SQL),
    ("scope_by_role", search.SCOPE_BY_ROLE_SQL),
    ("paginate", search.PAGINATE_SQL),
    ("interventions_with_technician", search.INTERVENTIONS_WITH_TECHNICIAN_SQL),
    ("worklist", search.WORKLIST_SQL),
    ("cdc_latest_state", changelog.CDC_LATEST_STATE_SQL),
    ("stream_latest_state", changelog.STREAM_LATEST_STATE_SQL),
    ("stream_late_events", changelog.STREAM_LATE_EVENTS_SQL),
    ("reconcile_change_log", changelog.RECONCILE_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, tol=1e-9)
