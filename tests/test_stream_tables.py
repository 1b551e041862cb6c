"""Tables kept by streams, the line reader with its quarantine, and the whole application (all events are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from marketgraph.functions.events import EVENT_FIELDS
from marketgraph.session import work_dir
from marketgraph.streaming.jobs import ActivityCounts, Application, GraphSnapshots, LandedEvents, read_event_lines, run_to_completion
from tests.test_streaming import _event, _stage, _stream, no_idle_batches

NOW = {"availableNow": True}
GOOD = {"timestamp": "2026-03-02T10:00:00.5", "user_id": "u", "user_city": "c", "product_id": "p", "product_cat": "k", "seller_id": "s",
        "action_type": "VUES", "price": 1.5}


def _changed(spark, *rows):
    return spark.createDataFrame(rows, "k string, v bigint").coalesce(1)


def test_graph_query_does_not_pack_its_batches(spark, monkeypatch, no_idle_batches):
    packed, key = [], "spark.sql.inMemoryColumnarStorage.compressed"
    before = spark.conf.get(key)
    call = GraphSnapshots.__call__
    monkeypatch.setattr(GraphSnapshots, "__call__", lambda self, batch, i: packed.append(batch.sparkSession.conf.get(key)) or call(self, batch, i))
    root, landing = _stage(spark, [[_event(0, "VUES")], [_event(1, "AIME", user="usr_2"), _event(2, "AIME", user="usr_3")]])
    job = GraphSnapshots(f"{root}/graph")
    run_to_completion(spark, job.start(_stream(spark, landing), f"{root}/checkpoint", NOW))
    assert packed == ["false", "false"] and spark.conf.get(key) == before
    assert {tuple(r) for r in job.sizes.read(spark).collect()} == {(3, 2, 0), (4, 3, 1)}


def test_graph_keeps_only_its_own_fields_in_memory(spark, monkeypatch):
    event = {"timestamp": dt.datetime(2026, 3, 2), "user_id": "u", "user_city": "c", "product_id": "p", "product_cat": "k", "seller_id": "s", "action_type": "VUES"}
    batch = spark.createDataFrame([event | {"price": 1.5, "source_file": "a.json"}])
    job, kept = GraphSnapshots(work_dir(spark, "graph")), []
    store = job.store(spark)
    publish = store.publish
    monkeypatch.setattr(store, "publish", lambda i, v, e, **more: kept.append(v._jdf.queryExecution().executedPlan().toString()) or publish(i, v, e, **more))
    job(batch, 0)
    assert [t.count() for t in store.load()] == [3, 2]
    fields = re.search(r"InMemoryRelation \[([^]]*)\]", kept[0])[1]
    assert {f.split("#")[0] for f in fields.split(", ")} == set(event)


def test_bad_lines_are_listed_once_and_mistyped_fields_are_null(spark):
    root = work_dir(spark, "lines")
    landing = f"{root}/inbox"
    os.makedirs(landing)
    odd = {"timestamp": [7, True, {}, "nope"], "price": ["abc", "12,50", True, []]}
    odd |= {f: [True, {"a": 1}, ["x"]] for f in GOOD if f not in odd}
    lines = [json.dumps(GOOD | {f: v}) for f, values in odd.items() for v in values]
    bad = ["{", "not json", "{}", " {} ", '{"x": 1}', "[1]", "[{}, {}]", "null", '{"user_id": null}', '{"user_id": ["u"]}']
    bodies = ["﻿" + json.dumps(GOOD) + "\r\n\n  \t\n" + "\n".join(lines), "\n".join(bad), json.dumps([GOOD, {}, {"user_id": 12.50}]), "",
              '{"user_id": 1.50, "extra": 1}', "{}\n{}"]
    bodies += ['{"timestamp": "2026-03-02T12:00:00+02:00"}']
    job = LandedEvents(f"{root}/out")
    for run in range(2):
        for i, body in list(enumerate(bodies))[run::2]:
            with open(f"{landing}/{i}.json", "w", encoding="utf-8", newline="") as f:
                f.write(body)
        run_to_completion(spark, job.start(read_event_lines(spark, landing, max_files=2), f"{root}/ckpt", NOW))
    files = job.events(spark).withColumn("n", F.regexp_extract("file_path", r"(\d)\.json", 1).cast("int"))
    rows = files.where("n = 0").select(*EVENT_FIELDS).collect()
    good = files.where("n = 2 AND user_city IS NOT NULL").select(*EVENT_FIELDS).first()
    assert len(rows) == 1 + len(lines) and sum(r == good for r in rows) == 1
    for f, values in odd.items():
        assert sum(r[f] is None for r in rows) == len(values)
    assert {r["user_id"] for r in files.where("n IN (2, 4)").collect()} == {"u", None, "12.5", "1.50"}
    assert files.where("n = 6 AND timestamp = TIMESTAMP'2026-03-02T10:00:00Z'").count() == 1
    found = sorted(r["line"] for r in job.quarantine(spark).collect())
    assert found == sorted([*bad, json.dumps([GOOD, {}, {"user_id": 12.50}]), "{}", "{}"])


def test_application_reports_every_batch_and_goes_on_after_a_restart(spark, no_idle_batches):
    batches = [[_event(5, "VUES"), _event(5, "ACHAT", user="usr_2"), _event(None, "VUES")], [_event(35, None)], [_event(40, "AIME"), _event(45, "AIME")]]
    root, landing = _stage(spark, batches[:2])
    app = Application(f"{root}/out", f"{root}/checkpoints", "counts_now", progress=True).start(_stream(spark, landing), NOW, state_partitions=2)
    assert spark.table("counts_now").columns == ["window_start", "window_end", "action_type", "event_count", "run_id", "batch_id"]
    app.await_end()
    assert spark.table("counts_now").count() == 6
    _, more = _stage(spark, batches[2:])
    os.rename(f"{more}/batch-000.parquet", f"{landing}/batch-002.parquet")
    app = Application(f"{root}/out", f"{root}/checkpoints", "counts_now", progress=True).start(_stream(spark, landing), NOW, state_partitions=2)
    assert spark.table("counts_now").count() == 6
    app.await_end()
    report = sorted(tuple(r) for r in app.report(spark).collect())
    assert report == [(0, 4, 4, 4), (1, 2, 3, 1), (2, 2, 3, 3)]
    assert sorted(tuple(r) for r in app.counts.progress(spark).collect()) == [(0, 4, 4), (1, 6, 6), (2, 8, 10)]
    assert app.graph.store(spark).current_id() == 2
