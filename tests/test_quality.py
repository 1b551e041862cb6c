"""Data-quality reports against their SQL statement, plus the table writers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketgraph.plans import quality as q
from marketgraph.session import work_dir
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (q.event_row_validation, q.EVENT_ROW_VALIDATION_SQL),
    (q.price_band_violations, q.PRICE_BAND_VIOLATIONS_SQL),
    (q.unknown_action_report, q.UNKNOWN_ACTION_REPORT_SQL),
    (q.arrival_lag_stats, q.ARRIVAL_LAG_STATS_SQL),
    (q.label_conflicts_report, q.LABEL_CONFLICTS_SQL),
    (q.id_type_collisions, q.ID_TYPE_COLLISIONS_SQL),
    (q.exact_duplicate_events, q.EXACT_DUPLICATE_EVENTS_SQL),
    (q.redelivered_events, q.REDELIVERED_EVENTS_SQL),
    (q.event_dedup, q.EVENT_DEDUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), duck_for(folder), sql)


def test_id_collisions_count_a_row_once(spark):
    rows = [("a", "a", "a"), ("a", "p", "a"), ("b", "c", "a"), (None, "a", None)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, seller_id string")
    out = {r["id"]: (tuple(r["roles"]), r["rows"]) for r in q.id_collisions(df).collect()}
    assert out == {"a": (("User", "Product", "Seller"), 4)}


def test_split_validated_writes_both_tables(spark, odd_dir):
    validated = q.event_row_validation(spark, odd_dir)
    base = work_dir(spark, "validation")
    q.split_validated(validated, f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    assert clean.count() + quarantine.count() == validated.count()
    assert quarantine.where(F.size("problems") == 0).count() == 0
    assert "problems" not in clean.columns


def test_dedup_table_has_unique_events(spark, odd_dir):
    from marketgraph.functions.events import EVENT_FIELDS
    base = work_dir(spark, "dedup")
    from marketgraph.sources.tables import market_events
    q.write_deduplicated(market_events(spark, odd_dir), base)
    out = spark.read.parquet(base)
    assert out.count() == out.groupBy(*EVENT_FIELDS).count().count()
    assert out.count() == market_events(spark, odd_dir).select(*EVENT_FIELDS).distinct().count()
