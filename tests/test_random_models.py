"""Closed forms against their sequential definitions on random inputs (made up for the test)."""

from datetime import date, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldops.functions.ranking import global_rank
from fieldops.operators import dispatch, timeseries
from fieldops.schemas import INTERVENTIONS

UTC = timezone.utc


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(loads=st.lists(st.integers(0, 12), min_size=1, max_size=9), jobs=st.integers(0, 40))
def test_water_filling_matches_greedy_loop(spark, loads, jobs):
    techs = list(range(10, 10 + len(loads)))
    frame = spark.createDataFrame(list(zip(techs, loads)), "technician_id long, open_count long")
    slots = global_rank(dispatch.assignment_slots(frame, jobs), ["level", "technician_id"], "_k")
    got = [r.technician_id for r in slots.where(F.col("_k") <= jobs).orderBy("_k").collect()]
    load = dict(zip(techs, loads))
    want = []
    for _ in range(jobs):
        best = min(techs, key=lambda t: (load[t], t))
        want.append(best)
        load[best] += 1
    assert got == want


def _smooth(x):
    level = float(x[0])
    for v in x[1:]:
        level = 0.5 * v + 0.5 * level
    r, p, out = level, float(x[-1]), []
    for _ in range(7):
        r = 0.5 * p + 0.5 * r
        p = max(0.0, float(int(r + 0.5) if r + 0.5 >= 0 else -int(-(r + 0.5))))
        out.append(int(p))
    return level, out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.lists(st.integers(0, 6), min_size=21, max_size=21))
def test_forecast_matches_sequential_smoothing(spark, counts):
    end = date(2024, 2, 29)
    rows, i = [], 0
    for k, n in enumerate(counts):
        day = datetime.combine(end - timedelta(days=20 - k), datetime.min.time(), UTC) + timedelta(hours=10)
        for _ in range(n):
            i += 1
            rows.append((i, f"R{i}", "t", None, "SCHEDULED", "AUTO", day, None, None, None, None, None, None,
                         day, day))
    jobs = spark.createDataFrame(rows, INTERVENTIONS)
    out = timeseries.forecast(jobs, end).orderBy("forecast_date").collect()
    level, preds = _smooth(counts)
    assert out[0].level == level
    assert [r.predicted_count for r in out] == preds


STATUS_CHOICES = ["SCHEDULED", "IN_PROGRESS", "COMPLETED", "VALIDATED", "in_progress", None]
