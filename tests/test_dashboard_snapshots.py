"""Dashboard and snapshot queries against their SQL statement."""

from __future__ import annotations

import pytest

from marketgraph.plans import dashboard as d
from marketgraph.plans import snapshots as s
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (d.recent_events, d.RECENT_EVENTS_SQL),
    (d.recent_action_counts, d.RECENT_ACTION_COUNTS_SQL),
    (d.recent_purchases_by_category, d.RECENT_PURCHASES_BY_CATEGORY_SQL),
    (s.graph_csv_load, s.GRAPH_CSV_LOAD_SQL),
    (s.graph_snapshot_diff, s.GRAPH_SNAPSHOT_DIFF_SQL),
    (s.snapshot_integrity_report, s.SNAPSHOT_INTEGRITY_REPORT_SQL),
    (s.stream_counts_table, s.STREAM_COUNTS_TABLE_SQL),
    (s.count_log_audit, s.COUNT_LOG_AUDIT_SQL),
    (s.snapshot_vertex_churn, s.SNAPSHOT_VERTEX_CHURN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "tiny_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), duck_for(folder), sql)


def test_recent_events_zero_gives_nothing(spark, small_dir):
    assert d.recent_events(spark, small_dir, n=0).count() == 0


def test_dashboard_refresh_sections(spark, small_dir):
    out = d.dashboard_refresh(spark, small_dir)
    sections = {r[0]: r[1] for r in out.groupBy("section").count().collect()}
    assert set(sections) >= {"vertex", "size", "action"}
    csv_load = s.graph_csv_load(spark, small_dir)
    assert sections["vertex"] == csv_load.where("kind = 'vertex'").select("id").distinct().count()
    total_actions = out.where("section = 'action'").groupBy().sum("count").first()[0]
    assert total_actions <= 100
