"""Streaming views equal their batch definitions under any split, order and restart."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from fieldops.operators import changelog
from fieldops.sources.messages import decode_messages
from fieldops.sources.tables import Tables
from fieldops.streaming import changelog as streaming
from tests.oracle import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _split(src: str, out_dir: str, parts: int, seed: int) -> list[str]:
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    size = -(-len(order) // parts)
    for i in range(parts):
        chunk = table.take(sorted(order[i * size:(i + 1) * size]))
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stream_equals_batch_across_restart(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    events = Tables(spark, base).intervention_changes
    work = tempfile.mkdtemp(prefix="fieldops-stream-")
    src_dir = os.path.join(work, "log")
    os.makedirs(src_dir)
    staged = _split(os.path.join(base, "intervention_changes.parquet"), os.path.join(work), 6, seed=7)
    root = os.path.join(work, "run")
    # First half of the files, one per micro-batch, then stop.
    for p in staged[:3]:
        os.rename(p, os.path.join(src_dir, os.path.basename(p)))
    q = streaming.start_analytics_views(spark, src_dir, root, available_now=True, max_files_per_trigger=1)
    streaming.run_to_end(q)
    # The rest arrives later; the same checkpoint resumes without double counting.
    for p in staged[3:]:
        os.rename(p, os.path.join(src_dir, os.path.basename(p)))
    q = streaming.start_analytics_views(spark, src_dir, root, available_now=True, max_files_per_trigger=1)
    streaming.run_to_end(q)

    kept = streaming.views_at(spark, root)
    current = changelog.stream_latest_state(events)
    assert _rows(kept.current_table()) == _rows(current)
    assert _rows(kept.daily_metrics()) == _rows(streaming.daily_metrics_of(current))
    assert _rows(kept.technician_load()) == _rows(streaming.technician_load_of(current))
    assert _rows(kept.geo_view()) == _rows(streaming.geo_view_of(current))
    assert _rows(kept.status_trends()) == _rows(
        streaming.daily_metrics_of(current).select("metric_date", "status", "total_count"))


def test_views_from_messages_equal_the_newest_decoded_images(spark, data_root):
    """Records arrive shuffled in three parts, with a restart after each."""
    base = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="fieldops-messages-")
    source, root = os.path.join(work, "records"), os.path.join(work, "run")
    os.makedirs(source)
    for path in _split(os.path.join(base, "change_messages.parquet"), work, 3, seed=5):
        os.rename(path, os.path.join(source, os.path.basename(path)))
        for query in streaming.start_message_views(spark, source, root, available_now=True):
            streaming.run_to_end(query)
    kept = streaming.views_at(spark, f"{root}/views")

    events = streaming.message_events(Tables(spark, base).change_messages)
    newest = {}
    for r in changelog.cdc_live_events(events).collect():
        lowest = r.source_ts_ms is not None, r.source_ts_ms
        order = (r.event_ts, lowest, r.broker_ts, r.offset, r.topic, r.partition)
        if r.id not in newest or order > newest[r.id][0]:
            newest[r.id] = order, r
    current = spark.createDataFrame([tuple(r[f] for f in streaming.CURRENT_SCHEMA.fieldNames())
                                     for _, r in newest.values()], streaming.CURRENT_SCHEMA)
    assert _rows(kept.daily_metrics()) == _rows(streaming.daily_metrics_of(current))
    assert _rows(kept.technician_load()) == _rows(streaming.technician_load_of(current))
    assert _rows(kept.geo_view()) == _rows(streaming.geo_view_of(current))
    quarantine = decode_messages(Tables(spark, base).change_messages)[1]
    assert _rows(spark.read.parquet(f"{root}/events/quarantine").drop("batch")) == _rows(quarantine)


def test_message_ingest_stream_equals_batch_decode(spark, data_root):
    base = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="fieldops-ingest-")
    q = streaming.start_message_ingest(spark, os.path.join(base, "change_messages.parquet"), root, available_now=True)
    streaming.run_to_end(q)
    decoded, quarantine = decode_messages(Tables(spark, base).change_messages)
    got = spark.read.parquet(os.path.join(root, "decoded")).drop("batch")
    assert _rows(got) == _rows(decoded)
    assert quarantine.count() > 0
    assert decoded.select("topic", "partition", "offset").distinct().count() == decoded.count()


def test_completions_today_follow_the_date(spark, data_root):
    from datetime import datetime, timezone

    base = os.path.join(data_root, "odd")
    events = Tables(spark, base).intervention_changes
    work = tempfile.mkdtemp(prefix="fieldops-clock-")
    src_dir = os.path.join(work, "log")
    os.makedirs(src_dir)
    staged = _split(os.path.join(base, "intervention_changes.parquet"), work, 2, seed=3)
    root = os.path.join(work, "run")
    day1 = datetime(2024, 2, 28, 12, tzinfo=timezone.utc)
    day2 = datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc)
    for when, path in zip((day1, day2), staged):
        os.rename(path, os.path.join(src_dir, os.path.basename(path)))
        q = streaming.start_analytics_views(spark, src_dir, root, available_now=True,
                                            clock=lambda when=when: when)
        streaming.run_to_end(q)
    kept = streaming.views_at(spark, root)
    current = changelog.stream_latest_state(events)
    assert _rows(kept.technician_load()) == _rows(streaming.technician_load_of(current, day2))
