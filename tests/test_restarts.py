"""Jobs built anew on old checkpoints, backlog files, odd JSON bodies and backfills of a range that lost its events."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from marketgraph.plans import publish
from marketgraph.session import work_dir
from marketgraph.sources.tables import market_events
from marketgraph.streaming.jobs import EventDedup, run_to_completion, start_pipeline
from tests.test_streaming import _stage_log, _t, no_idle_batches

NOW = {"availableNow": True}


def _land(folder: str, name: str, second: int, action: str) -> None:
    event = {"timestamp": f"2026-03-02T10:00:{second:02d}", "user_id": "u1", "user_city": "Paris", "product_id": "p1",
             "product_cat": "Mode", "seller_id": "s1", "action_type": action, "price": 1.5}  # made up for the test
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(event, f)


def test_pipeline_started_anew_counts_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="mg-app-")
    landing = os.path.join(root, "inbox")
    os.makedirs(landing)
    for run, second in enumerate((1, 2)):
        _land(landing, f"{run}.json", second, "VUES")
        run_to_completion(spark, *start_pipeline(spark, landing, f"{root}/out", f"{root}/checkpoints", NOW))
        rows = spark.table("action_counts").collect()
        assert sorted(r["event_count"] for r in rows) == [run + 1] * 2  # two overlapping windows


def test_dedup_keeps_new_events_of_a_backlog_file(spark, no_idle_batches):
    first = (_t(5), "u1", "Paris", "p1", "Mode", "s1", "VUES", 1.0)
    old = (_t(6), "u2", "Metz", "p2", "Jeux", "s2", "ACHAT", 3.0)
    root, stream = _stage_log(spark, [[first + (90_000, "f1")], [first + (90_001, "f2")], [old + (10, "f3"), first + (11, "f3")]])
    run_to_completion(spark, EventDedup(delay_s=3600).start(stream, f"{root}/out", f"{root}/ckpt", NOW, state_partitions=2))
    assert sorted(r["user_id"] for r in spark.read.parquet(f"{root}/out").collect()) == ["u1", "u2"]


def test_backfill_clears_windows_whose_events_are_gone(spark, small_dir):
    utc = dt.timezone.utc
    table, events = work_dir(spark, "counts-table"), market_events(spark, small_dir)
    publish.backfill_window_counts(events, table, dt.datetime(2026, 3, 2, tzinfo=utc), dt.datetime(2026, 3, 3, tzinfo=utc))
    publish.backfill_window_counts(events.where("false"), table, dt.datetime(2026, 3, 2, tzinfo=utc), dt.datetime(2026, 3, 3, tzinfo=utc))
    assert spark.read.parquet(table).where("window_date = DATE'2026-03-02' AND event_count > 0").isEmpty()
