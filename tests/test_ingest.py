"""Landed JSON files: classification, field rules, quarantine and the incremental job."""

from __future__ import annotations

import datetime as dt

import pytest
from marketgraph.plans import ingest
from marketgraph.sources.tables import event_files
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

UTC = dt.timezone.utc

# File bodies made up for the test, covering each accept and reject rule.
BODIES = {
    "ok.json": '{"timestamp": "2026-03-02T10:45:59.602829", "user_id": "usr_1", "user_city": "Évry",'
               ' "product_id": "prod_1", "product_cat": "Mode", "seller_id": "sel_1",'
               ' "action_type": "VUES", "price": 12.5}',
    "pretty.json": '{\n  "user_id": "usr_2",\n  "price": "12.50"\n}\n',
    "lines.json": '{"user_id": "usr_3"}\n\n{"user_id": 42, "extra": 1}\n',
    "typed.json": '{"timestamp": "nope", "price": "12,50", "user_id": true, "seller_id": 7.10}',
    "offset.json": '{"timestamp": "2026-03-02T12:00:00+02:00", "price": "abc"}',
    "dupkey.json": '{"user_id": "first", "user_id": "last"}',
    "empty_obj.json": "{}",
    "null.json": None,
    "blank.json": " \n\t ",
    "truncated.json": '{"user_id": "usr_9", "price": 1',
    "array.json": '[{"user_id": "usr_1"}]',
    "number.json": "42",
    "bom.json": '﻿{"user_id": "usr_1"}',
    "mixed.json": '{"user_id": "a"}\n[1]\n',
    "badline.json": '{"user_id": "a"}\nnot json\n',
}


def _files(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = [(p, t0 + dt.timedelta(minutes=i * 20), len(b or ""), b) for i, (p, b) in enumerate(BODIES.items())]
    return spark.createDataFrame(rows, "file_path string, file_mtime timestamp, file_size bigint, body string")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_file_is_loaded_or_quarantined(spark, request, which):
    folder = request.getfixturevalue(which)
    files = ingest.event_files(spark, folder)
    loaded = ingest.event_file_ingest(spark, folder).select("file_path").distinct()
    rejected = ingest.event_file_quarantine(spark, folder).select("file_path")
    assert loaded.count() + rejected.count() == files.count()
    assert loaded.join(rejected, "file_path").count() == 0
    single = ingest.scan_json_events(spark, folder).select("file_path").distinct()
    assert single.join(loaded, "file_path", "left_anti").count() == 0


def test_landing_file_stats_matches_sql(spark, small_dir):
    assert_matches_sql(ingest.landing_file_stats(spark, small_dir), duck_for(small_dir),
                       ingest.LANDING_FILE_STATS_SQL)
