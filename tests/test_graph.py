"""Graph queries against their SQL statement, on the small tables and the odd copy."""

from __future__ import annotations

import pytest

from marketgraph.plans import graph_queries as q
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (q.user_vertices, q.USER_VERTICES_SQL),
    (q.product_vertices, q.PRODUCT_VERTICES_SQL),
    (q.seller_vertices, q.SELLER_VERTICES_SQL),
    (q.vertex_candidates, q.VERTEX_CANDIDATES_SQL),
    (q.graph_vertices, q.GRAPH_VERTICES_SQL),
    (q.interaction_edges, q.INTERACTION_EDGES_SQL),
    (q.offer_edges, q.OFFER_EDGES_SQL),
    (q.graph_edges, q.GRAPH_EDGES_SQL),
    (q.property_graph, q.PROPERTY_GRAPH_SQL),
    (q.vertex_display, q.VERTEX_DISPLAY_SQL),
    (q.graph_size, q.GRAPH_SIZE_SQL),
    (q.vertex_degrees, q.VERTEX_DEGREES_SQL),
    (q.edge_weights, q.EDGE_WEIGHTS_SQL),
    (q.valid_edges, q.VALID_EDGES_SQL),
    (q.dangling_edge_report, q.DANGLING_EDGE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_graph_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), duck_for(folder), sql)


def test_repeats_of_a_vertex_are_reduced_before_anything_is_sorted(spark, tiny_dir):
    plan = q.graph_vertices(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("Exchange")[-1] and "HashAggregate" in plan.split("Exchange")[-1]


def test_ids_are_not_repeated_to_find_dangling_edges(spark, tiny_dir):
    assert "Generate" not in q.dangling_edge_report(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
