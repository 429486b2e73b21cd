"""Job versions, backlog and stage times against reference SQL, and by hand."""

import os

import pytest
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.operators import changelog, history
from fieldops.sources.tables import Tables
from tests.oracle import assert_same_rows, duck

CASES = [("job_history", history.JOB_HISTORY_SQL), ("backlog_history", history.BACKLOG_HISTORY_SQL), ("stage_times", history.STAGE_TIMES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql)


def test_open_versions_are_the_current_jobs(spark, sf001):
    changes = Tables(spark, sf001).intervention_changes
    current = changelog.cdc_latest_state(changes).select("id", *history.TRACKED)
    open_ = history.job_history(changes).where("valid_to is null").select("id", *history.TRACKED)
    assert current.count() == open_.count() and current.exceptAll(open_).isEmpty()


def test_a_deleted_job_that_returns_has_a_gap(spark, sf001):
    """Made-up events: a repeat, a late arrival, two deletions in a row and a return with the same content."""
    rows = [(1, 1, "c", "SCHEDULED"), (2, 5, "u", "IN_PROGRESS"), (2, 5, "u", "IN_PROGRESS"), (3, 3, "u", "SCHEDULED"),
            (4, 7, "d", None), (5, 8, "d", None), (6, 9, None, "IN_PROGRESS")]
    events = spark.createDataFrame(rows, "seq long, minute long, op string, status string")
    columns = Tables(spark, sf001).intervention_changes.schema
    events = events.withColumn("id", F.lit(7)).withColumn("source_ts_ms", F.timestamp_seconds(F.col("minute") * 60))
    events = events.select(*[F.col(f.name).cast(f.dataType) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    found = history.job_history(events).orderBy("version").select("version", F.minute("valid_from"), F.minute("valid_to"), "status").collect()
    assert [tuple(r) for r in found] == [(1, 1, 5, "SCHEDULED"), (2, 5, 7, "IN_PROGRESS"), (3, 9, None, "IN_PROGRESS")]


def test_quantiles_of_large_numbers_and_ties(spark):
    values = {None: [5], "a": [0, 1, 2**59, 2**59, 2**59 + 1], "b": [7] * 10 + [8]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    found = history.exact_quantiles(rows, ["k"], "v", {"low": 0.4, "median": 0.5, "top": 1.0}).collect()
    assert {r.k: tuple(r[1:]) for r in found} == {None: (1, 5, 5, 5), "a": (5, 1, 2**59, 2**59 + 1), "b": (11, 7, 7, 8)}
