"""Repair of the streamed views: planted drifts are found by kind, and the stored views are right."""

import tempfile

from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.operators.changelog import STREAM_STATUS_TRENDS_SQL
from fieldops.plans import repair
from fieldops.sources.store import TableStore
from fieldops.sources.tables import Tables
from fieldops.streaming import changelog as streaming
from tests.oracle import assert_same_rows, duck


def test_queries_match_sql(spark, sf001):
    assert_same_rows(jobs.repair_live_views(spark, sf001), duck(sf001), repair.REPAIR_VIEWS_SQL)
    assert_same_rows(jobs.stream_status_trends(spark, sf001), duck(sf001), STREAM_STATUS_TRENDS_SQL)


def test_planted_drifts_are_found_and_put_right(spark, sf0001):
    table = Tables(spark, sf0001).interventions
    images = repair.images_of(table)
    daily, load, points = (streaming.daily_metrics_of(images), streaming.technician_load_of(images),
                           streaming.geo_view_of(images))
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldops-repair-"))
    assert repair.repair_views(table, daily, load, points, store).count() == 0

    lost, moved = [r[0] for r in points.orderBy("intervention_id").select("intervention_id").take(2)]
    busiest = load.orderBy(F.desc("open_count"), "technician_id").first().technician_id
    # Made up for the test: a point lost, one moved, one too many, and a technician's count off by one.
    stale = points.where(F.col("intervention_id") != lost).withColumn(
        "status", F.when(F.col("intervention_id") == moved, F.lit(None)).otherwise(F.col("status")))
    extra = points.limit(1).withColumn("intervention_id", F.lit(-7).cast("long"))
    off = load.withColumn("open_count", F.col("open_count") + (F.col("technician_id") == busiest).cast("long"))
    late = daily.withColumn("last_refreshed_at", F.lit(None).cast("timestamp"))  # freshness alone is no drift
    found = repair.repair_views(table, late, off, stale.unionByName(extra), store, range_size=10)
    assert sorted(map(tuple, found.collect())) == sorted([
        ("map_points", str(lost), "missing"), ("map_points", str(moved), "differs"), ("map_points", "-7", "extra"),
        ("technician_load", str(busiest), "differs")])
    for name, right in (("daily_metrics", daily), ("technician_load", load), ("map_points", points)):
        stored = store.read(name)
        assert stored.exceptAll(right).count() == right.exceptAll(stored).count() == 0
