"""Recommendation and assignment against DuckDB SQL and a sequential greedy model."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.functions.exprs import haversine_km
from fieldops.operators import dispatch
from fieldops.sources.tables import Tables
from tests.oracle import assert_same_rows, duck

CASES = [
    ("request_keywords", dispatch.REQUEST_KEYWORDS_SQL),
    ("last_known_location", dispatch.LAST_KNOWN_LOCATION_SQL),
    ("recent_history", dispatch.RECENT_HISTORY_SQL),
    ("candidate_pairs", dispatch.CANDIDATE_PAIRS_SQL),
    ("candidate_distances", dispatch.CANDIDATE_DISTANCES_SQL),
    ("skill_matches", dispatch.SKILL_MATCHES_SQL),
    ("score_candidates", dispatch.SCORE_CANDIDATES_SQL),
    ("recommend_technicians", dispatch.RECOMMEND_TECHNICIANS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, tol=1e-9)


def test_grid_pairing_gives_the_same_scores_with_many_cells(spark, sf001, monkeypatch):
    from tests.oracle import _norm

    def rows(df):
        return sorted(tuple(_norm(v) for v in r) for r in df.collect())

    whole = rows(jobs.score_candidates(spark, sf001))
    monkeypatch.setattr(dispatch, "PROFILES_PER_CELL", 7)
    monkeypatch.setattr(dispatch, "REQUESTS_PER_CELL", 3)
    assert rows(jobs.score_candidates(spark, sf001)) == whole


def test_scores_and_bands_of_a_small_roster(spark):
    """Made up for the test: Ana stands at the request but is busy, Bo is free and knows pumps."""
    users = spark.createDataFrame(
        [(1, "Ana", "ana@x", "TECH"), (2, "Bo", "bo@x", "TECH"), (3, "Cy", "cy@x", "ADMIN")],
        "id long, full_name string, email string, role string")
    work = spark.createDataFrame(
        [(10, 1, "SCHEDULED", 48.0, 2.0, 1, "Visite", None), (11, 2, "COMPLETED", 49.0, 2.0, 2, "Pompe", None)],
        "id long, technician_id long, status string, latitude double, longitude double, at long, title string, "
        "description string").selectExpr("*", "timestamp_seconds(at) AS updated_at")
    requests = spark.createDataFrame(
        [(7, "Changer la pompe", None, 48.0, 2.0)],
        "request_id long, title string, description string, latitude double, longitude double")
    scores = {r.technician_id: r for r in dispatch.score_candidates(requests, users, work).collect()}
    parts = ("distance_score", "workload_score", "skill_score", "overall_score")
    # A located request with keywords weighs distance 0.4, workload 0.35 and skill 0.25.
    assert {k: tuple(r[p] for p in parts) for k, r in scores.items()} == {1: (1.0, 0.0, 0.0, 0.4), 2: (0.0, 1.0, 1.0, 0.6)}

    report = dispatch.recommendation_report(dispatch.recommend_technicians(requests, users, work)).orderBy("rank").collect()
    assert [(r["rank"], r.score_band, r.load_band, r.skill_band) for r in report] == [
        (1, "fair", "faible", "à confirmer"), (2, "poor", "faible", "à confirmer")]
    assert report[0].rationale.startswith("Technicien recommandé: Bo.") and report[1].rationale is None


def test_few_technicians_take_many_jobs(spark):
    loads = spark.createDataFrame([(1, 0), (2, 5)], "technician_id long, open_count long")
    slots = dispatch.assignment_slots(loads, 50_000)
    got = slots.distinct().groupBy("technician_id").count().collect()
    assert slots.count() == 50_001
    assert {r.technician_id: r["count"] for r in got} == {1: 25_003, 2: 24_998}


@pytest.mark.parametrize("name", ["candidate_pairs", "candidate_distances"])
def test_candidates_are_made_in_many_tasks(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(dispatch, "PROFILES_PER_CELL", 3)
    monkeypatch.setattr(dispatch, "REQUESTS_PER_CELL", 4)
    pairs = getattr(jobs, name)(spark, sf001)
    assert pairs.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize("name", ["skill_matches", "score_candidates", "recommend_technicians", "recommendation_report"])
def test_no_text_is_searched_for_each_candidate(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"(?<!array_)contains\(", plan.lower())


def test_keywords_inside_longer_words_count_once_for_each_job(spark):
    history = spark.createDataFrame(
        [(1, 1, "Thermostat", "pump pumps"), (1, 2, "thermos", None), (1, 20, "xpumpx-a", ""), (2, 1, "other", None)],
        "technician_id long, rank int, title string, description string")
    asked = spark.createDataFrame([(["pump", "thermos"],), (["pump", "absent"],), ([],)], "keywords array<string>")
    found = {r.technician_id: sorted(r.marks) for r in dispatch.keyword_marks(history, asked).collect()}
    assert found == {1: sorted([1 | 1 << 19, 1 | 1 << 1])}


def test_a_cell_sends_on_only_the_best_candidates_of_each_request(spark, sf001):
    t = Tables(spark, sf001)
    tables = t.recommendation_requests, t.users, t.interventions
    of_request = {}
    for r in dispatch.score_candidates(*tables).collect():
        of_request.setdefault(r.request_id, []).append((-r.overall_score, r.technician_id))
    few = dispatch.score_candidates(*tables, best=2).collect()
    assert sorted((r.request_id, -r.overall_score, r.technician_id) for r in few) == sorted(
        (k, *pair) for k, pairs in of_request.items() for pair in sorted(pairs)[:2])


def test_only_the_asked_columns_of_each_candidate_are_made(spark, sf001):
    t = Tables(spark, sf001)
    tables, some = (t.recommendation_requests, t.users, t.interventions), ["technician_id", "overall_score"]
    assert sorted(dispatch.score_candidates(*tables, columns=some).collect()) == sorted(dispatch.score_candidates(*tables).select(some).collect())
    leaves = jobs.score_candidates(spark, sf001)._jdf.queryExecution().optimizedPlan()
    assert leaves.output().size() == 6 and "FlatMapCoGroupsInArrow" in leaves.nodeName()


def test_distances_of_odd_coordinates_equal_those_of_the_sql_functions(spark):
    places = [(0.0, 0.0), (0.0, 180.0), (90.0, 10.0), (-90.0, 3.0), (48.8, 2.3), (48.8, 2.3001), (float("nan"), 1.0), (None, 1.0), (1.0, None)]
    left, right = (spark.createDataFrame(places, f"lat{k} double, lon{k} double") for k in (1, 2))
    km = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("km")
    want = {(str(r.lat1), str(r.lon1), str(r.lat2), str(r.lon2)): r.km for r in left.crossJoin(right).select("*", km).collect()}
    lat, lon = (pa.array([p[k] for p in places], pa.float64()) for k in (0, 1))
    asked = pa.table({"req_lat": lat, "req_lon": lon, "has_location": [None not in p for p in places]})
    found = dispatch._km(dispatch._haversines(asked, pa.table({"tech_lat": lat, "tech_lon": lon}))(np.arange(len(places))))
    for i, a in enumerate(places):
        for k, b in enumerate(places):
            km = want[tuple(map(str, a + b))]
            assert np.isnan(found[i, k]) if km is None else found[i, k] == km


def test_matching_jobs_equal_a_search_of_each_list(monkeypatch):
    """Keyword lists of very different length, some empty, compared a few at a time."""
    monkeypatch.setattr(dispatch, "PAIRS_AT_ONCE", 30)
    rng = np.random.default_rng(5)
    wanted = [list(map(int, rng.choice(40, n, replace=False))) for n in (0, 1, 30, 2, 0, 5, 3, 17, 1, 0)]
    marked = [{int(k): int(rng.integers(1, 1 << 20)) for k in rng.choice(60, n, replace=False)} for n in (0, 9, 25, 1, 3, 0, 12)]
    lists = pa.list_(pa.int64())
    profiles = pa.table({"marked": pa.array([list(m) for m in marked], lists), "marks": pa.array([list(m.values()) for m in marked], lists)})
    found = {int(i): list(map(int, n)) for some, counts in dispatch.matching_jobs(pa.table({"wanted": pa.array(wanted, lists)}), profiles)
             for i, n in zip(some, counts)}
    assert found == {i: [sum(any(m.get(k, 0) >> job & 1 for k in keys) for job in range(20)) for m in marked] for i, keys in enumerate(wanted)}
