"""Graph CSV export and window-count backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketgraph.plans import graph_queries, publish
from marketgraph.session import work_dir
from marketgraph.sources.tables import market_events
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for


def test_graph_csv_export_reads_back_the_graph(spark, odd_dir):
    exported = publish.graph_csv_export(spark, odd_dir)
    expected = graph_queries.property_graph(spark, odd_dir)
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in expected.columns]
    assert_same_rows(spark_rows(exported), spark_rows(expected.select(*empty_to_null)))


def test_backfill_matches_sql(spark, small_dir):
    assert_matches_sql(publish.window_counts_backfill(spark, small_dir), duck_for(small_dir),
                       publish.WINDOW_COUNTS_BACKFILL_SQL)


def test_backfill_replaces_only_the_range(spark, small_dir):
    utc = dt.timezone.utc
    table = work_dir(spark, "counts-table")
    events = market_events(spark, small_dir)
    publish.backfill_window_counts(events, table, dt.datetime(2026, 3, 2, tzinfo=utc),
                                   dt.datetime(2026, 3, 3, tzinfo=utc))
    before = spark.read.parquet(table)
    outside = before.where("window_start < timestamp'2026-03-02 10:00:00Z' or "
                           "window_start >= timestamp'2026-03-02 11:00:00Z'")
    expected_outside = spark_rows(outside)
    n_before = before.count()
    # Backfill one hour from a log restricted to that hour's events plus a minute either side.
    part = events.where("timestamp >= timestamp'2026-03-02 09:59:00Z' and timestamp < timestamp'2026-03-02 11:01:00Z'")
    publish.backfill_window_counts(part, table, dt.datetime(2026, 3, 2, 10, tzinfo=utc),
                                   dt.datetime(2026, 3, 2, 11, tzinfo=utc))
    after = spark.read.parquet(table)
    assert_same_rows(spark_rows(after.where("window_start < timestamp'2026-03-02 10:00:00Z' or "
                                            "window_start >= timestamp'2026-03-02 11:00:00Z'")), expected_outside)
    assert after.count() == n_before
