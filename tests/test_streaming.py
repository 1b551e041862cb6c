"""Streaming jobs on small streams the tests write themselves (all events are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketgraph.functions.events import EVENT_SCHEMA
from marketgraph.session import work_dir
from marketgraph.sources.graph_csv import read_csv, write_csv
from marketgraph.streaming.jobs import ActivityCounts, EdgeWeights, EventDedup, GraphSnapshots, run_to_completion

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _t(s):
    return None if s is None else DAY + dt.timedelta(seconds=s)


def _secs(ts):
    return int((ts.astimezone(UTC) - DAY).total_seconds())


def _event(ts, action, user="usr_1", city="Paris", product="prod_1", cat="Mode", seller="sel_1", price=1.0):
    return (_t(ts), user, city, product, cat, seller, action, price)


def _stage(spark, batches):
    """One Parquet file per batch in a fresh folder, with increasing modification times."""
    root = work_dir(spark, "test-stream")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for k, rows in enumerate(batches):
        tmp = os.path.join(root, f"tmp-{k}")
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"batch-{k:03d}.parquet")
        os.rename(os.path.join(tmp, part), dst)
        os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
    return root, landing


def _stream(spark, landing):
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)


@pytest.fixture()
def no_idle_batches(spark):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_watermark_lags_one_batch_and_decides_per_window(spark, no_idle_batches):
    batches = [
        [_event(5, "a"), _event(30, "a"), _event(None, "a"), _event(20, None)],
        [_event(10, "a"), _event(80, "b")],
        [_event(40, "c")],
        [_event(45, "d"), _event(15, "e")],
    ]
    root, landing = _stage(spark, batches)
    job = ActivityCounts(f"{root}/out")
    run_to_completion(spark, job.start(_stream(spark, landing), f"{root}/ckpt", {"availableNow": True},
                                       state_partitions=2))
    got = [(r["batch_id"], _secs(r["window_start"]), r["action_type"], r["event_count"])
           for r in job.changelog(spark).collect()]
    expected = sorted([
        (0, -30, "a", 1), (0, 0, "a", 2), (0, 30, "a", 1), (0, -30, None, 1), (0, 0, None, 1),
        (1, -30, "a", 2), (1, 0, "a", 3), (1, 30, "b", 1), (1, 60, "b", 1),
        (2, 0, "c", 1), (2, 30, "c", 1),
        (3, 30, "d", 1),
    ], key=lambda r: (r[0], r[1], r[2] or ""))
    assert sorted(got, key=lambda r: (r[0], r[1], r[2] or "")) == expected
    current = {(_secs(r["window_start"]), r["action_type"]): r["event_count"]
               for r in job.current(spark).collect()}
    assert current[(0, "a")] == 3 and len(current) == 10
    job.register(spark)
    assert spark.sql("SELECT sum(event_count) FROM action_counts").first()[0] == sum(current.values())


@pytest.mark.parametrize("rocksdb", [False, True])
def test_restart_neither_loses_nor_double_counts(spark, no_idle_batches, rocksdb):
    batches = [[_event(i * 7 + k, "a") for i in range(5)] for k in range(4)]
    root, landing = _stage(spark, batches[:2])
    job = ActivityCounts(f"{root}/out", delay_s=3600)
    ckpt = f"{root}/ckpt"
    run_to_completion(spark, job.start(_stream(spark, landing), ckpt, {"availableNow": True}, state_partitions=2,
                                       rocksdb=rocksdb))
    _, more = _stage(spark, batches[2:])
    for i, name in enumerate(sorted(os.listdir(more))):
        dst = os.path.join(landing, f"batch-{i + 2:03d}.parquet")
        os.rename(os.path.join(more, name), dst)
        os.utime(dst, (1_700_000_100 + i, 1_700_000_100 + i))
    run_to_completion(spark, job.start(_stream(spark, landing), ckpt, {"availableNow": True}, state_partitions=2,
                                       rocksdb=rocksdb))
    total = job.current(spark).agg(F.sum("event_count")).first()[0]
    assert total == 2 * 20


@pytest.mark.parametrize("job", ["weights", "dedup"])
def test_state_that_keeps_every_key_is_not_copied_for_each_batch(spark, no_idle_batches, job):
    root, landing = _stage(spark, [[_event(1, "VUES")], [_event(2, "VUES")]])
    start = EdgeWeights(f"{root}/out").start if job == "weights" else lambda stream, ckpt, now, **k: EventDedup().start(stream, f"{root}/out", ckpt, now, **k)
    query = start(_stream(spark, landing), f"{root}/ckpt", {"availableNow": True}, state_partitions=2)
    run_to_completion(spark, query)
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)


def _f1(spark):
    rows = [
        (5, "usr_1", "Paris", "prod_1", "Mode", "sel_1", "VUES", 10.0),
        (20, "usr_1", "Lyon", "prod_1", "Maison", "sel_1", "VUES", 10.0),
        (30, "usr_2", None, "prod_2", "Électronique", "sel_1", "ACHAT", 450.0),
        (40, None, "Nice", "prod_2", "Électronique", "sel_2", "ACHAT", 450.0),
        (50, "usr_3", "Lille", "prod_3", "Loisirs", None, "VOUT", 5.0),
        (60, "usr_2", "Metz", None, None, "sel_3", "ACHAT", 7.0),
        (None, "usr_4", "Brest", "prod_1", "Mode", "sel_2", "AIME", 10.0),
        (70, "usr_1", "Paris", "prod_2", "Mode", "sel_1", None, 1.0),
    ]
    return [(_t(r[0]),) + r[1:] for r in rows]


def test_snapshot_lifecycle(spark):
    f1 = _f1(spark)
    root = work_dir(spark, "snapshots")
    publisher = GraphSnapshots(root, keep=2)
    store = publisher.store(spark)

    def size():
        loaded = store.load()
        return None if loaded is None else (loaded[0].count(), loaded[1].count())

    def batch(rows):
        return spark.createDataFrame(rows, EVENT_SCHEMA)

    assert size() is None
    publisher(batch(f1[:4]), 0)
    assert size() == (6, 6)
    publisher(batch([]), 1)
    assert size() == (6, 6) and store.current_id() == 0
    publisher(batch(f1[4:]), 2)
    assert size() == (10, 3)
    publisher(batch(f1[:4]), 2)
    assert size() == (10, 3)
    write_csv(batch(f1[:2]).select(F.col("user_id").alias("id"), F.lit("User").alias("type"),
                                   F.col("user_city").alias("label")), f"{root}/batch=3/vertices")
    assert store.current_id() == 2 and size() == (10, 3)
    publisher(batch([(None,) * 8]), 4)
    assert size() == (0, 0)
    assert store.committed_ids() == [2, 4]


def test_csv_round_trip_keeps_hostile_values(spark):
    # Labels chosen to break naive CSV handling: separators, quotes, newlines, padding and backslashes.
    labels = ['a,"b"', None, "", " pad ", "line\nbreak", "NA", "É\\x", "tab\there"]
    rows = [(f"v{i}", "User", label) for i, label in enumerate(labels)] + [("007", "Seller", "007")]
    df = spark.createDataFrame(rows, "id string, type string, label string")
    path = work_dir(spark, "csv")
    write_csv(df, path)
    back = {r["id"]: r["label"] for r in read_csv(spark, path, "id string, type string, label string").collect()}
    expected = {r[0]: (None if r[2] == "" else r[2]) for r in rows}
    assert back == expected


def test_one_failing_query_stops_the_other(spark):
    root, landing = _stage(spark, [[_event(5, "a")], [_event(9, "a")]])

    def explode(df, batch_id):
        raise ValueError("made-up failure for the test")

    bad = (_stream(spark, landing).writeStream.foreachBatch(explode)
           .option("checkpointLocation", f"{root}/ckpt-bad").trigger(processingTime="1 second").start())
    good = (_stream(spark, landing).writeStream.format("noop")
            .option("checkpointLocation", f"{root}/ckpt-good").trigger(processingTime="1 second").start())
    with pytest.raises(Exception):
        run_to_completion(spark, bad, good)
    assert not good.isActive and not bad.isActive


def test_json_file_stream_reads_each_file_once_across_restarts(spark):
    from marketgraph.streaming.jobs import read_event_files

    root = work_dir(spark, "json-stream")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    # Landed files made up for the test: a valid object, an array of objects and a broken line.
    bodies = ['{"user_id": "u1", "price": 2.5, "timestamp": "2026-03-02T10:00:00+02:00"}',
              '[{"user_id": "u2"}, {"user_id": "u3", "extra": 1}]',
              '{"user_id": "u4"}\n{"user_id": \n']
    for i, body in enumerate(bodies):
        path = os.path.join(inbox, f"event_{i}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def run():
        q = (read_event_files(spark, inbox, max_files=2).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        run_to_completion(spark, q)
        return q

    q = run()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 2
    rows = spark.read.parquet(out)
    assert rows.count() == 5
    assert sorted(r[0] for r in rows.where("user_id is not null").select("user_id").collect()) == \
        ["u1", "u2", "u3", "u4"]
    first = rows.where("user_id = 'u1'").first()
    assert first["price"] == 2.5 and first["timestamp"].astimezone(UTC) == dt.datetime(2026, 3, 2, 8, tzinfo=UTC)
    run()
    assert spark.read.parquet(out).count() == 5


def _log_rows(rows):
    """Events with landing metadata: (event fields..., arrival seconds, source file)."""
    return [r[:8] + (_t(r[8]), r[9]) for r in rows]


LOG_SCHEMA_DDL = ("timestamp timestamp, user_id string, user_city string, product_id string, product_cat string, "
                  "seller_id string, action_type string, price double, arrival_time timestamp, source_file string")


def _stage_log(spark, batches):
    root = work_dir(spark, "test-log-stream")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for k, rows in enumerate(batches):
        tmp = os.path.join(root, f"tmp-{k}")
        spark.createDataFrame(_log_rows(rows), LOG_SCHEMA_DDL).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"batch-{k:03d}.parquet")
        os.rename(os.path.join(tmp, part), dst)
        os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
    stream = spark.readStream.schema(LOG_SCHEMA_DDL).option("maxFilesPerTrigger", 1).parquet(landing)
    return root, stream


def test_dedup_drops_redeliveries_and_keeps_first_copies(spark, no_idle_batches):
    from marketgraph.streaming.jobs import EventDedup

    e1 = (_t(5), "u1", "Paris", "p1", "Mode", "s1", "VUES", 1.0)
    e2 = (_t(6), "u1", "Paris", "p1", "Mode", "s1", "VUES", 1.0)
    e3 = (None, "u2", None, None, None, None, None, None)
    e4 = (_t(9), "u3", "Metz", "p2", "Jeux", "s2", "ACHAT", 3.0)
    batches = [[e1 + (10, "f1"), e2 + (10, "f1"), e3 + (11, "f1")],
               [e1 + (700, "f2"), e3 + (701, "f2")],
               [e4 + (1_200, "f3"), e2 + (1_300, "f3")]]
    root, stream = _stage_log(spark, batches)
    out = f"{root}/out"
    run_to_completion(spark, EventDedup(delay_s=3600).start(stream, out, f"{root}/ckpt", {"availableNow": True},
                                                            state_partitions=2))
    rows = sorted((r["user_id"], r["source_file"]) for r in spark.read.parquet(out).collect())
    # Copies of e1, e2 and e3 arrive within the hour and are dropped; the new event e4 is kept.
    assert rows == [("u1", "f1"), ("u1", "f1"), ("u2", "f1"), ("u3", "f3")]


def test_vertex_table_and_edge_weights_accumulate_across_batches(spark, no_idle_batches):
    from marketgraph.streaming.jobs import EdgeWeights, VertexTable

    b0 = [(_t(5), "u1", "Paris", "p1", "Mode", "s1", "VUES", 1.0, 10, "f1"),
          (_t(6), "u1", "Lyon", "p1", "Mode", "s1", "VUES", 1.0, 10, "f1")]
    b1 = [(_t(7), "u1", "Nice", "p2", "Jeux", "s1", "ACHAT", 1.0, 700, "f2"),
          (_t(8), "u2", "Metz", "p1", "Déco", "s2", "VUES", 1.0, 701, "f2")]
    root, stream = _stage_log(spark, [b0, b1])
    vt, ew = VertexTable(f"{root}/vertices"), EdgeWeights(f"{root}/weights")
    _, stream2 = _stage_log(spark, [b0, b1])
    run_to_completion(spark, vt.start(stream, f"{root}/ck-v", {"availableNow": True}),
                      ew.start(stream2, f"{root}/ck-w", {"availableNow": True}, state_partitions=2))
    vertices = {r["id"]: (r["type"], r["label"], r["batch_id"]) for r in vt.current(spark).collect()}
    assert vertices == {"u1": ("User", "Nice", 1), "p1": ("Product", "Déco", 1), "s1": ("Seller", "s1", 1),
                        "u2": ("User", "Metz", 1), "p2": ("Product", "Jeux", 1), "s2": ("Seller", "s2", 1)}
    weights = {(r["src"], r["dst"], r["relationship"]): (r["weight"], r["last_batch"])
               for r in ew.current(spark).collect()}
    assert weights == {("u1", "p1", "VUES"): (2, 0), ("u1", "p2", "ACHAT"): (1, 1), ("u2", "p1", "VUES"): (1, 1)}
