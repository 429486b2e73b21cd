"""Worked examples and boundary cases on small hand-built rows.

All rows here are made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops.operators import dashboard, dispatch, search, timeseries
from fieldops.schemas import INTERVENTIONS, RECOMMENDATION_REQUESTS, USERS

UTC = timezone.utc
END = date(2024, 2, 29)


def job(i, planned, status="SCHEDULED", tech=None, lat=None, lon=None, started=None, completed=None,
        validated=None, updated=None, title="t", reference=None):
    created = planned - timedelta(hours=6)
    return (i, reference or f"R-{i}", title, None, status, "MANUAL", planned, started, completed, validated, tech,
            lat, lon, created, updated or created)


def jobs_per_day(spark, counts):
    """Jobs whose planned days end on END with the given daily counts (oldest first)."""
    rows, i = [], 0
    first = END - timedelta(days=len(counts) - 1)
    for k, n in enumerate(counts):
        day = datetime.combine(first + timedelta(days=k), datetime.min.time(), UTC) + timedelta(hours=9)
        for _ in range(n):
            i += 1
            rows.append(job(i, day))
    return spark.createDataFrame(rows, INTERVENTIONS)


@pytest.mark.parametrize("counts,level,predicted,baseline", [
    (list(range(1, 22)), None, 21, 11.0),
    ([0] * 20 + [8], 4.0, 6, None),
    ([10] * 20 + [0], 5.0, 3, None),
])
def test_forecast_examples(spark, counts, level, predicted, baseline):
    out = timeseries.forecast(jobs_per_day(spark, counts), END).collect()
    assert len(out) == 7
    assert {r.predicted_count for r in out} == {predicted}
    assert [r.forecast_date for r in out] == [END + timedelta(days=k) for k in range(1, 8)]
    if level is not None:
        assert out[0].level == level
    if baseline is not None:
        assert out[0].baseline == baseline


def test_day_over_day_sixteen_to_fifteen(spark):
    jobs = jobs_per_day(spark, [16, 15])
    row = timeseries.day_over_day(jobs, END, END).collect()[0]
    assert (row.total, row.previous_total, row.trend_percent, row.direction) == (15, 16, -6.2, "DOWN")
    text = timeseries.insight_report(jobs, END, END).collect()[0]
    assert text.headline == "Moins d'interventions que la veille"
    assert text.highlights[0] == "Total interventions: 15 (-6,3% vs veille)"
    assert text.highlights[2] == "Durée moyenne de résolution: N/A"


def test_trend_boundaries_and_empty_previous_day(spark):
    # 40 -> 41 is exactly +2.5 (FLAT); 0 -> 3 is +100 (UP); 0 -> 0 is 0 (FLAT).
    jobs = jobs_per_day(spark, [0, 0, 3, 40, 41])
    rows = {r.metric_date: r for r in timeseries.day_over_day(jobs, END - timedelta(days=3), END).collect()}
    assert rows[END].direction == "FLAT" and rows[END].trend_percent == 2.5
    assert rows[END - timedelta(days=2)].trend_percent == 100.0
    assert rows[END - timedelta(days=3)].trend_percent == 0.0


@pytest.mark.parametrize("seconds,band", [
    (14_400, "SLA respectée"), (14_401, "SLA proche du seuil"), (16_560, "SLA proche du seuil"),
    (16_561, "SLA en risque"), (0, "Pas assez de données pour le SLA"),
])
def test_sla_bands(spark, seconds, band):
    planned = datetime(2024, 2, 29, 8, tzinfo=UTC)
    rows = [job(1, planned, "COMPLETED", started=planned, completed=planned + timedelta(seconds=seconds))]
    out = timeseries.daily_insights(spark.createDataFrame(rows, INTERVENTIONS), END, END).collect()[0]
    assert out.sla_assessment == band


@pytest.mark.parametrize("validated,completed,band,rate", [
    (17, 3, "Très bon niveau de validation", 85.0), (7, 3, "Validation à surveiller", 70.0),
    (1, 2, "Validation faible", 33.3), (0, 4, "Validation faible", 0.0),
])
def test_validation_bands(spark, validated, completed, band, rate):
    planned = datetime(2024, 2, 29, 8, tzinfo=UTC)
    rows = [job(i, planned, "VALIDATED") for i in range(validated)]
    rows += [job(100 + i, planned, "COMPLETED") for i in range(completed)]
    out = timeseries.daily_insights(spark.createDataFrame(rows, INTERVENTIONS), END, END).collect()[0]
    assert (out.validation_assessment, out.validation_rate) == (band, rate)


def test_mask_coordinates_rounds_halves_up(spark):
    pts = spark.createDataFrame([(1, Decimal("48.856613"), Decimal("2.352222")),
                                 (2, Decimal("-6.255000"), Decimal("1.005000"))],
                                "intervention_id long, latitude decimal(9,6), longitude decimal(9,6)")
    got = {r.intervention_id: (r.latitude, r.longitude) for r in dashboard.mask_coordinates(pts, "DISPATCHER").collect()}
    assert got[1] == (48.86, 2.35)
    assert got[2][0] == -6.25  # halves go toward plus infinity
    exact = dashboard.mask_coordinates(pts, "ADMIN").collect()
    assert {r.latitude for r in exact} == {48.856613, -6.255}


def test_haversine_one_degree_at_equator(spark):
    techs = spark.createDataFrame([(7, "t@x", "Tech", "TECH", datetime(2024, 1, 1, tzinfo=UTC))], USERS)
    located = spark.createDataFrame(
        [job(1, datetime(2024, 2, 1, tzinfo=UTC), tech=7, lat=Decimal("0"), lon=Decimal("1"))], INTERVENTIONS)
    req = spark.createDataFrame([(1, "x", None, 0.0, 0.0), (2, "y", None, None, 0.0)], RECOMMENDATION_REQUESTS)
    got = {r.request_id: r.distance_km for r in dispatch.candidate_distances(req, techs, located).collect()}
    assert got == {1: 111.19, 2: None}


def test_keywords_split_accents_and_drop_stop_words(spark):
    req = spark.createDataFrame([(1, "Réseau électrique", "pour la pompe, pompe AUX", None, None), (2, None, None, None, None)],
                                RECOMMENDATION_REQUESTS)
    got = {r.request_id: r.keywords for r in dispatch.request_keywords(req).collect()}
    assert got == {1: ["seau", "lectrique", "pompe", "pompe"], 2: []}


def test_paginate_example(spark):
    base = datetime(2024, 2, 1, tzinfo=UTC)
    jobs = spark.createDataFrame([job(i, base + timedelta(hours=6 - i)) for i in range(1, 7)], INTERVENTIONS)
    rows = search.paginate(jobs, page=1, size=2).collect()
    assert [(r.position, r.id) for r in rows] == [(3, 4), (4, 3)]
    assert {(r.total_rows, r.total_pages) for r in rows} == {(6, 3)}
    assert search.paginate(jobs, page=5, size=2).count() == 0


def test_search_users_trims_and_ignores_case(spark):
    users = spark.createDataFrame([
        (1, "alice@x.org", "Oriane Valmoré", "ADMIN", datetime(2024, 1, 1, tzinfo=UTC)),
        (2, "bob@x.org", "Bob", "TECH", datetime(2024, 1, 1, tzinfo=UTC)),
        (3, "ORI@x.org", "Carl", "TECH", datetime(2024, 1, 1, tzinfo=UTC)),
    ], USERS)
    assert sorted(r.id for r in search.search_users(users, text=" ORI ").collect()) == [1, 3]
    assert [r.id for r in search.search_users(users, role="TECH", text="ori").collect()] == [3]


def test_search_interventions_like_wildcards_and_escape(spark):
    base = datetime(2024, 2, 1, tzinfo=UTC)
    jobs = spark.createDataFrame([job(1, base, title="Pompe 50% HS"), job(2, base, title="Pompe 50 HS"),
                                  job(3, base, title="a_b"), job(4, base, title="axb")], INTERVENTIONS)
    def ids(text):
        return sorted(r.id for r in search.search_interventions(jobs, text=text).collect())

    assert ids("50%") == [1, 2]
    assert ids("50\\%") == [1]
    assert ids("a_b") == [3, 4]
    assert ids("a\\_b") == [3]
    assert ids("   ") == [1, 2, 3, 4]


def test_map_markers_scope_limit_and_status_filter(spark):
    users = spark.createDataFrame([(7, "Tech@X.org", "T", "TECH", datetime(2024, 1, 1, tzinfo=UTC))], USERS)
    base = datetime(2024, 2, 1, tzinfo=UTC)
    geo = spark.createDataFrame([
        (i, Decimal("48.856613"), Decimal("2.352222"), "IN_PROGRESS" if i % 2 else "SCHEDULED",
         7 if i < 3 else 8, base, base + timedelta(minutes=i)) for i in range(1, 6)
    ], "intervention_id long, latitude decimal(9,6), longitude decimal(9,6), status string, technician_id long, "
       "planned_at timestamp, updated_at timestamp")
    mine = dashboard.map_markers(geo, users, email="tech@x.org", role="TECH", technician_id=8).collect()
    assert sorted(r.intervention_id for r in mine) == [1, 2]
    unknown = dashboard.map_markers(geo, users, email="nobody@x.org", role="TECH").collect()
    assert len(unknown) == 5
    top = dashboard.map_markers(geo, users, statuses=[" in_progress ", ""], limit=2, role="DISPATCHER").collect()
    assert [r.intervention_id for r in top] == [5, 3]
    assert {(r.latitude, r.longitude) for r in top} == {(48.86, 2.35)}


def test_paginate_users_example(spark):
    users = spark.createDataFrame([(i, f"u{i}@x.org", f"U{i}", "TECH", datetime(2024, 1, 1, tzinfo=UTC))
                                   for i in (6, 2, 5, 1, 4, 3)], USERS)
    rows = search.paginate_users(users, page=1, size=2).collect()
    assert [(r.position, r.id) for r in rows] == [(3, 3), (4, 4)]
    assert {(r.total_rows, r.total_pages) for r in rows} == {(6, 3)}


def test_insight_texts_round_exact_values(spark):
    from fieldops.functions.exprs import tenths_text
    vals = spark.createDataFrame([(-63, True), (123, False), (0, True), (0, False), (1000, False)],
                                 "t long, neg boolean")
    got = [r.x for r in vals.select(tenths_text(F.col("t"), signed=True, negative=F.col("neg")).alias("x")).collect()]
    assert got == ["-6,3", "+12,3", "-0,0", "+0,0", "+100,0"]


def test_insight_rate_and_duration_texts(spark):
    # 7 validated and 13 completed give a stored ratio of 35.00; durations of 2 h 15 min.
    planned = datetime(2024, 2, 29, 8, tzinfo=UTC)
    rows = [job(i, planned, "VALIDATED") for i in range(7)]
    rows += [job(100 + i, planned, "COMPLETED", started=planned, completed=planned + timedelta(minutes=135))
             for i in range(13)]
    out = timeseries.insight_report(spark.createDataFrame(rows, INTERVENTIONS), END, END).collect()[0]
    assert out.highlights[1] == "Taux de validation: 35,0%"
    assert out.highlights[2] == "Durée moyenne de résolution: 2,3 h"
    assert out.highlights[0] == "Total interventions: 20 (+100,0% vs veille)"
    assert out.headline == "La charge augmente aujourd'hui"


def test_decode_messages_rules(spark):
    from fieldops.schemas import CHANGE_MESSAGES
    from fieldops.sources.messages import decode_messages

    # Broker records made up for the test: flat and enveloped shapes, bad and odd values.
    ts = datetime(2024, 2, 1, tzinfo=UTC)
    flat = "ops.public.interventions"
    env = "ops.raw.interventions"
    msgs = [
        (flat, 0, 1, "{}", '{"id": 1, "title": "A", "planned_at": "2024-02-01T10:00:00.000Z", '
                           '"op": "c", "source_ts_ms": "2024-02-01T10:00:00Z"}', ts),
        (flat, 0, 2, "{}", '{"id": 1, "title": 7, "planned_at": 1706781600000, "latitude": "43.6", '
                           '"longitude": 1.5, "__op": "u", "__source_ts_ms": 1706781600000}', ts),
        (env, 0, 3, "{}", '{"before": {"id": 2, "status": "SCHEDULED"}, "after": null, "op": "d", '
                          '"source": {"ts_ms": 1706781600000}}', ts),
        (env, 0, 4, "{}", '{"before": null, "after": {"id": 3, "technician_id": 4.5}, "op": "c", '
                          '"source": {"ts_ms": 1706781600000}}', ts),
        (flat, 0, 5, "{}", None, ts),
        (flat, 0, 6, "{}", '[1, 2]', ts),
        (flat, 0, 7, "{}", '{"id": "8"}', ts),
        (flat, 0, 8, "{}", '{"id": 9.5}', ts),
        (flat, 0, 9, "{}", '{"id": 10, "title": "trunc', ts),
        (flat, 0, 10, "{}", '{"id": 11, "title": "first", "title": "last"}', ts),
    ]
    decoded, quarantine = decode_messages(spark.createDataFrame(msgs, CHANGE_MESSAGES))
    rows = {r.offset: r for r in decoded.collect()}
    assert set(rows) == {1, 2, 3, 4, 10} and rows[10].title == "last"
    assert rows[1].planned_at == rows[2].planned_at == datetime(2024, 2, 1, 10)
    assert rows[2].title is None and rows[2].latitude is None and rows[2].longitude == 1.5
    assert (rows[2].op, rows[2].source_ts_ms) == ("u", datetime(2024, 2, 1, 10))
    assert (rows[3].id, rows[3].status, rows[3].op) == (2, "SCHEDULED", "d")
    assert (rows[4].id, rows[4].technician_id) == (3, None)
    reasons = {r.offset: r.reason for r in quarantine.collect()}
    assert reasons == {6: "not_a_json_object", 7: "missing_or_bad_id", 8: "missing_or_bad_id",
                       9: "not_a_json_object"}


def test_retention_keeps_the_newest_and_counts_the_rest(spark):
    from fieldops.operators import imports

    # Jobs 1-4 on one day, job 5 a day earlier: ids decide among equal creation times.
    day = datetime(2024, 1, 9, 8, tzinfo=UTC)
    jobs = spark.createDataFrame([job(i, day) for i in (1, 2, 3, 4)] + [job(5, day - timedelta(days=1))], INTERVENTIONS)
    kept, deleted = imports.retain_newest(jobs, 3)
    assert (sorted(r.id for r in kept.collect()), sorted(r.id for r in deleted.collect())) == ([2, 3, 4], [1, 5])
    assert [r.id for r in imports.retain_newest(jobs, 0)[0].collect()] == [4]
    assert imports.retain_newest(jobs, 9)[1].count() == 0


def test_summary_of_worked_days(spark):
    # On the 10th two open jobs, two completed in 30:00 and 45:30 minutes (mean 2265 s) and one
    # validated after 10 hours, which the mean leaves out: one of three finished jobs is 33.33 %.
    d = datetime(2024, 2, 10, 9, tzinfo=UTC)
    jobs = spark.createDataFrame([
        job(1, d), job(2, d),
        job(3, d, "COMPLETED", started=d, completed=d + timedelta(minutes=30)),
        job(4, d, "COMPLETED", started=d, completed=d + timedelta(minutes=45, seconds=30)),
        job(5, d, "VALIDATED", started=d, completed=d + timedelta(hours=10), validated=d + timedelta(hours=11)),
        job(6, d + timedelta(days=2)),
    ], INTERVENTIONS)
    as_of = datetime(2024, 2, 12, 7, tzinfo=UTC)
    tenth, eleventh = dashboard.daily_summary(jobs, date(2024, 2, 10), date(2024, 2, 11), as_of).orderBy("metric_date").collect()
    assert tuple(tenth)[1:8] == (2, 0, 2, 1, 5, Decimal("2265.00"), Decimal("33.33"))
    assert tuple(eleventh)[1:] == (0, 0, 0, 0, 0, None, None, None) and tenth.last_refreshed_at is not None
    with pytest.raises(ValueError):
        dashboard.daily_summary(jobs, date(2024, 2, 11), date(2024, 2, 10), as_of)


def test_load_report_order_and_unknown_users(spark):
    from fieldops.operators import views

    # Two technicians tie at one open job and sort by name; job 5's technician has no account,
    # and Zoe has no jobs.
    d = datetime(2024, 2, 20, 9, tzinfo=UTC)
    users = spark.createDataFrame([(n, f"u{n}@mail.test", name, "TECH", d) for n, name in
                                   ((31, "Noor"), (32, "Ines"), (33, "Omar"), (34, "Zoe"))], USERS)
    jobs = spark.createDataFrame([job(1, d, tech=31), job(2, d, tech=32), job(3, d, tech=33), job(4, d, tech=33), job(5, d, tech=99)],
                                 INTERVENTIONS)
    report = dashboard.technician_load_report(views.technician_load(jobs), users).collect()
    assert [(r.full_name, r.open_count) for r in report] == [("Omar", 2), ("Ines", 1), ("Noor", 1)]


def test_assignment_without_a_roster_fails_at_once(spark):
    d = datetime(2024, 2, 20, 9, tzinfo=UTC)
    admins = spark.createDataFrame([(1, "a@mail.test", "A", "ADMIN", d)], USERS)
    with pytest.raises(ValueError):
        dispatch.auto_assign(spark.createDataFrame([job(1, d)], INTERVENTIONS), admins).count()
    assert dispatch.auto_assign(spark.createDataFrame([], INTERVENTIONS), admins).count() == 0


def test_only_full_times_are_instants(spark):
    from fieldops.sources.messages import parse_instant

    texts = ["12:30", "2024", "2024-02-01", "2024-02-01T10:00:00Z", "2024-02-01 11:00:00+01:00", "soon"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t"))).collect()
    assert [r[0] for r in found] == [None, None, None, datetime(2024, 2, 1, 10), datetime(2024, 2, 1, 10), None]


def test_a_stream_reads_a_table_folder_behind_a_uri(spark, tmp_path, sf0001):
    from fieldops.streaming import changelog

    log = spark.read.parquet(f"{sf0001}/intervention_changes.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/intervention_changes.parquet")
    for k, path in enumerate([f"file://{tmp_path}/intervention_changes.parquet", f"file://{sf0001}/intervention_changes.parquet"]):
        query = changelog.change_stream(spark, path).writeStream.format("parquet").option("path", f"{tmp_path}/out{k}").option(
            "checkpointLocation", f"{tmp_path}/state{k}").trigger(availableNow=True).start()
        changelog.run_to_end(query)
        assert spark.read.parquet(f"{tmp_path}/out{k}").count() == log.count()
