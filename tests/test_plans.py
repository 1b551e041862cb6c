"""Physical plans: pruning and pushdown reach the scan, no per-row Python, bounded top-k."""

from __future__ import annotations

import re

import pytest
from marketgraph.plans import activity, dashboard, graph_queries, quality, sequences, snapshots, watermarks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_read_two_columns_and_aggregate_partially(spark, small_dir):
    plan = _plan(activity.window_action_counts(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[timestamp" in scan and "action_type" in scan and "user_id" not in scan
    assert "partial_count" in plan


def test_purchase_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(activity.purchase_events(spark, small_dir))
    assert "PushedFilters: [IsNotNull(action_type), EqualTo(action_type,ACHAT)]" in plan


def test_newest_events_use_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject(limit=100" in _plan(dashboard.recent_events(spark, small_dir))


def test_vertices_read_the_log_once(spark, small_dir):
    plan = _plan(graph_queries.graph_vertices(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_labels_of_an_id_are_sorted_once_by_its_hash(spark, small_dir):
    plan = _plan(graph_queries.graph_vertices(spark, small_dir))
    assert re.findall(r" Sort \[(\w+)#", plan) == ["id_hash"]


@pytest.mark.parametrize("query", [
    activity.window_action_counts, graph_queries.graph_vertices, graph_queries.vertex_degrees,
    quality.id_type_collisions, quality.event_row_validation, sequences.user_sessions,
    sequences.user_city_history, snapshots.stream_counts_table, watermarks.watermark_dropped_contributions,
    activity.hourly_top_products,
], ids=lambda f: f.__name__)
def test_no_python_in_the_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hourly_top_products_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(activity.hourly_top_products(spark, small_dir))
    assert "WindowGroupLimit" in plan
