"""Job lists, technician summaries, alerts, backtests and request checks against reference SQL and by hand."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.operators import job_list, timeseries
from fieldops.operators.job_list import JobListRequest
from fieldops.sources.tables import Tables


@pytest.mark.parametrize("shallow", [10_000, 7])
def test_every_sort_column_and_page(spark, sf001, monkeypatch, shallow):
    """Pages of all sorts, near and deep, against Python's order of the same rows."""
    monkeypatch.setattr(job_list, "SHALLOW_ROWS", shallow)
    t = Tables(spark, sf001)
    table = t.interventions.where("id % 40 = 0").withColumn("title", F.when(F.col("id") % 3 == 0, F.left("title", F.lit(4))).when(F.col("id") % 7 > 0, F.col("title")))
    rows = table.collect()
    admin = "admin.central@hq.example.net"
    requests = [JobListRequest(admin, sort=c, descending=d, page=p, size=6) for c in ("title", "started_at", "technician_id", "latitude", "id")
                for d in (False, True) for p in (0, 3)] + [JobListRequest("nobody@hq.example.net")]
    found = {}
    for r in job_list.job_list(table, t.users, requests).orderBy("request", "position").collect():
        assert (r.total_rows, r.total_pages) == (len(rows), -(-len(rows) // 6))
        found.setdefault(r.request, []).append((r.position, r.id))
    for k, q in enumerate(requests[:-1], 1):
        ordered = sorted(rows, key=lambda r: r.id)
        plain = lambda v: v.encode() if isinstance(v, str) else v if v is not None else 0
        ordered.sort(key=lambda r: (r[q.sort] is None, plain(r[q.sort]) if r[q.sort] is not None else plain(next(x[q.sort] for x in rows if x[q.sort] is not None))),
                     reverse=q.descending)
        if q.descending:  # a reversed stable sort keeps ids ascending among ties
            assert [r.id for r in ordered if r[q.sort] is None] == sorted(r.id for r in ordered if r[q.sort] is None)
        assert found[k] == [(p + 1, ordered[p].id) for p in range(q.page * 6, q.page * 6 + 6)], q
    assert len(requests) not in found


def test_alerts_skip_empty_days_and_end_at_the_threshold(spark):
    """Made-up jobs: the shares by day are 50, none, 60, 80, 70 and 100 percent."""
    shares = {1: (5, 10), 3: (6, 10), 4: (8, 10), 5: (7, 10), 6: (1, 1)}
    rows = [(9, "VALIDATED" if k < v else "COMPLETED", datetime(2024, 2, d, 12)) for d, (v, n) in shares.items() for k in range(n)]
    rows += [(9, "SCHEDULED", datetime(2024, 2, 2)), (None, "COMPLETED", datetime(2024, 2, 7))]
    found = timeseries.validation_alerts(spark.createDataFrame(rows, "technician_id long, status string, planned_at timestamp")).collect()
    assert sorted((r.technician_id or 0, r.first_date.day, r.last_date.day, r.days, r.lowest_ratio, r.ongoing) for r in found) == [
        (0, 1, 3, 2, 50.0, False), (0, 5, 5, 1, 70.0, False), (0, 7, 7, 1, 0.0, True), (9, 1, 3, 2, 50.0, False), (9, 5, 5, 1, 70.0, False)]
