"""Streams share their tables with batch loads, survive restarts and repeats, and take new columns."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bag
from lakesift.plans import zones
from lakesift.sources import tables
from lakesift.streaming import derived, ingest


def _land(rows, root, batch):
    rows.coalesce(1).write.mode("append").parquet(f"{root}/{batch}")


def test_stream_and_batch_loads_share_a_raw_table(spark, workdir):
    root, raw, checkpoint = (f"{workdir}/{n}" for n in ("landing", "raw", "checkpoint"))
    run = lambda: ingest.start_raw_ingest(spark, root, raw, checkpoint).awaitTermination()
    _land(spark.createDataFrame([("a",), ("a",)], "v string"), root, 100)
    run()
    _land(spark.createDataFrame([("b", 1)], "v string, w int"), root, 200)
    zones.ingest_raw(spark, root, f"{workdir}/other")
    tables.replace_batch(spark.createDataFrame([("c", 2)], "v string, w int"), raw, 300)
    _land(spark.createDataFrame([("late",)], "v string"), root, 100)
    run()
    run()
    rows = tables.read_table(spark, raw).select("v", "w", "batch_id").collect()
    assert bag(rows) == bag([("a", None, 100), ("a", None, 100), ("late", None, 100), ("b", 1, 200), ("c", 2, 300)])


def test_rows_appended_once_stay_once_after_a_stop(spark, workdir, monkeypatch):
    rows = spark.createDataFrame([(i, i % 3) for i in range(9)], "v int, batch_id int")

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(tables, "_save_schema", stop)
    with pytest.raises(OSError):
        tables.append_once(rows, f"{workdir}/t", "first")
    monkeypatch.undo()
    for _ in range(2):
        tables.append_once(rows, f"{workdir}/t", "first")
    assert bag(tables.read_table(spark, f"{workdir}/t").collect()) == bag(rows.collect())
    # A batch load replaces the whole batch, streamed rows included; later ones are added again.
    tables.replace_batch(rows.limit(0), f"{workdir}/t", 1)
    tables.replace_batches(rows.where("v = 0"), f"{workdir}/t")
    tables.append_once(rows.where("v = 3"), f"{workdir}/t", "second")
    assert bag(tables.read_table(spark, f"{workdir}/t").collect()) == bag([(0, 0), (3, 0), (2, 2), (5, 2), (8, 2)])


def test_current_rows_do_not_depend_on_the_order_of_files(spark, workdir):
    old = spark.createDataFrame([("k1", 1, "x"), ("k2", 1, "x")], "id string, record_created_timestamp int, v string")
    new = spark.createDataFrame([("k1", 1, "y", 5), ("k1", 1, "y", None)],
                                "id string, record_created_timestamp int, v string, w int")
    found = []
    for name, arrivals in (("a", [(old, 100), (new, 200)]), ("b", [(new, 200), (old, 100), (new, 200), (old, 100)])):
        root, table, checkpoint = (f"{workdir}/{name}/{n}" for n in ("landing", "table", "checkpoint"))
        for rows, batch in arrivals:
            _land(rows, root, batch)
            ingest.start_current_rows(spark, root, table, checkpoint, "id").awaitTermination()
        found.append(bag(ingest.read_current_rows(spark, table).select("id", "v", "w", "batch_id").collect()))
    assert found[0] == found[1] == bag([("k1", "y", 5, 200), ("k2", "x", None, 100)])


def test_sessions_take_late_and_repeated_events(spark, workdir):
    # Hours and users of events made up for the test; the second file joins two sessions of user 1.
    hour = lambda h: h if h is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    files = [[(1, 1, 0, "purchase"), (2, 1, 10, "view"), (3, 2, 5, "view"), (4, None, 5, "view"), (5, 2, None, "view")],
             [(1, 1, 0, "purchase"), (6, 1, 5, "purchase"), (6, 1, 6, "view"), (7, 2, 12, None)], [(8, 1, -9, "view")]]
    root, table, checkpoint = (f"{workdir}/{n}" for n in ("events", "table", "checkpoint"))
    schema = "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string"
    for rows in files:
        spark.createDataFrame([(i, u, hour(h), e) for i, u, h, e in rows], schema).coalesce(1).write.mode("append").parquet(root)
        derived.start_event_sessions(spark.readStream.schema(schema).parquet(root), table, checkpoint).awaitTermination()
    found = derived.read_derived_table(spark, table).select("user_id", "session_start", "session_end", "events", "purchases")
    assert bag(found.collect()) == bag([
        (1, hour(-9), hour(-9), 1, 0), (1, hour(0), hour(10), 4, 2), (2, hour(5), hour(5), 1, 0), (2, hour(12), hour(12), 1, 0)])
    assert sorted(r.event_id for r in derived.read_set_aside(spark, table).collect()) == [4, 5]
