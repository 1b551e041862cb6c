"""Properties of the graph builders on generated events, against brute-force versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketgraph.functions.events import EVENT_SCHEMA
from marketgraph.operators import graph as g

UTC = dt.timezone.utc
IDS = st.sampled_from(["a", "b", "usr_1", "USR_1", "prod_1", "sel_1", " a", None])
LABELS = st.sampled_from(["x", "y", "É", "", None])
ACTIONS = st.sampled_from(["VUES", "AIME", "ACHAT", "vues", " ACHAT", None])
TIMES = st.one_of(st.none(), st.integers(0, 5).map(lambda s: dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=UTC)))
EVENTS = st.lists(st.tuples(TIMES, IDS, LABELS, IDS, LABELS, IDS, ACTIONS, st.just(1.0)), max_size=12)


def _brute_vertices(rows):
    best = {}
    for ts, user, city, product, cat, seller, _action, _price in rows:
        for rank, (vid, vtype, label) in enumerate(((user, "User", city), (product, "Product", cat),
                                                    (seller, "Seller", seller))):
            if vid is None:
                continue
            key = (rank, ts is None, ts or dt.datetime.min.replace(tzinfo=UTC), label is None, label or "")
            if vid not in best or key < best[vid][0]:
                best[vid] = (key, vtype, label)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _brute_edges(rows):
    inter = sorted((u, p, a) for _, u, _, p, _, _, a, _ in rows
                   if u is not None and p is not None and a in ("VUES", "AIME", "ACHAT"))
    offers = sorted({(s, p, "PROPOSE") for _, _, _, p, _, s, _, _ in rows if s is not None and p is not None})
    return sorted(inter + offers)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS)
def test_graph_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    vertices = {r["id"]: (r["type"], r["label"]) for r in g.graph_vertices(df).collect()}
    assert vertices == _brute_vertices(rows)
    edges = sorted(tuple(r) for r in g.graph_edges(df).collect())
    assert edges == _brute_edges(rows)
    ids = {r["id"] for r in g.vertex_ids(df).collect()}
    assert ids == set(vertices)
    assert all(src in ids and dst in ids for src, dst, _ in edges)


def test_valid_edges_is_the_identity_on_one_batch(spark, small_dir):
    from pyspark.sql import functions as F

    from marketgraph.sources.tables import market_events
    events = market_events(spark, small_dir)
    nodes = g.graph_vertices(events).withColumn("batch_id", F.lit(0))
    links = g.graph_edges(events).withColumn("batch_id", F.lit(0))
    assert g.valid_edges(nodes, links).count() == links.count()
    assert g.dangling_edges(nodes, links).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, odd_dir):
    from marketgraph.operators.sequences import label_runs, sessions
    from marketgraph.operators.dedup import first_arrivals
    from marketgraph.sources.tables import market_events
    from tests.compare import assert_same_rows, spark_rows

    events = market_events(spark, odd_dir)
    shuffled = events.repartition(7, "source_file").sortWithinPartitions("price")
    for op in (g.graph_vertices, sessions, first_arrivals,
               lambda df: label_runs(df, "user_id", "timestamp", "user_city")):
        assert_same_rows(spark_rows(op(events)), spark_rows(op(shuffled)))
