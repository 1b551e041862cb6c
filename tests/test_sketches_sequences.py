"""Approximate reports within their error bounds; sessions and runs against SQL and by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketgraph.operators.sequences import label_runs, sessions
from marketgraph.plans import sequences as s
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sequences_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    assert_matches_sql(s.user_sessions(spark, folder), con, s.USER_SESSIONS_SQL)
    assert_matches_sql(s.user_city_history(spark, folder), con, s.USER_CITY_HISTORY_SQL)


def test_runs_across_buckets_and_ties(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("u", t0, "A"), ("u", t0, "A"), ("u", t0 + dt.timedelta(seconds=70), "A"),
            ("u", t0 + dt.timedelta(seconds=200), "B"), ("u", t0 + dt.timedelta(seconds=200), "A"),
            ("u", t0 + dt.timedelta(hours=2), "A"), ("v", t0, "C")]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp, user_city string")
    got = sorted((r["user_id"], r["user_city"], r["valid_from"], r["valid_to"], r["events"])
                 for r in label_runs(df, "user_id", "timestamp", "user_city", bucket_s=60).collect())
    t200 = t0 + dt.timedelta(seconds=200)
    t2h = t0 + dt.timedelta(hours=2)
    utc = dt.timezone.utc
    assert [(a, b, c.astimezone(utc), d and d.astimezone(utc), e) for a, b, c, d, e in got] == [
        ("u", "A", t0, t200, 4), ("u", "A", t2h, None, 1), ("u", "B", t200, t2h, 1), ("v", "C", t0, None, 1)]


def test_sessions_split_only_on_long_gaps(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 29, tzinfo=dt.timezone.utc)
    rows = [("u", t0, "p1", "VUES"), ("u", t0 + dt.timedelta(minutes=30), "p2", "ACHAT"),
            ("u", t0 + dt.timedelta(minutes=61), "p1", "VUES"), ("u", t0 + dt.timedelta(minutes=61), "p1", "VUES")]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp, product_id string, action_type string")
    got = sorted((r["events"], r["products"], r["purchases"]) for r in sessions(df, 1800).collect())
    assert got == [(2, 1, 0), (2, 2, 1)]
