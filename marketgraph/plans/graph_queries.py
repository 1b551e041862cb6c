"""Graph queries over the event log: vertices, edges, the stacked graph and its statistics.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the tables registered as views under their names; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import graph as g
from marketgraph.sources.tables import graph_links, graph_nodes, market_events

# Vertex candidates of every event, repeats kept, with the event time.
_CANDIDATES_SQL = """
  SELECT user_id AS id, 'User' AS type, user_city AS label, timestamp AS ts, 0 AS r
    FROM market_events WHERE user_id IS NOT NULL
  UNION ALL
  SELECT product_id, 'Product', product_cat, timestamp, 1 FROM market_events WHERE product_id IS NOT NULL
  UNION ALL
  SELECT seller_id, 'Seller', seller_id, timestamp, 2 FROM market_events WHERE seller_id IS NOT NULL
"""

# One vertex per id: type order, then earliest time, then smallest label, nulls last.
_VERTICES_SQL = f"""
  SELECT id, type, label FROM (
    SELECT id, type, label,
           row_number() OVER (PARTITION BY id ORDER BY r, ts NULLS LAST, label NULLS LAST) AS rn
    FROM ({_CANDIDATES_SQL}) c) v
  WHERE rn = 1
"""

_INTERACTIONS_SQL = """
  SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM market_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND action_type IN ('VUES', 'AIME', 'ACHAT')
"""

_OFFERS_SQL = """
  SELECT DISTINCT seller_id AS src, product_id AS dst, 'PROPOSE' AS relationship FROM market_events
  WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
"""

_EDGES_SQL = f"{_INTERACTIONS_SQL} UNION ALL {_OFFERS_SQL}"

_IDS_SQL = """
  SELECT user_id AS id FROM market_events WHERE user_id IS NOT NULL
  UNION SELECT product_id FROM market_events WHERE product_id IS NOT NULL
  UNION SELECT seller_id FROM market_events WHERE seller_id IS NOT NULL
"""

USER_VERTICES_SQL = ("SELECT user_id AS id, 'User' AS type, user_city AS label "
                     "FROM market_events WHERE user_id IS NOT NULL")
PRODUCT_VERTICES_SQL = ("SELECT product_id AS id, 'Product' AS type, product_cat AS label "
                        "FROM market_events WHERE product_id IS NOT NULL")
SELLER_VERTICES_SQL = ("SELECT seller_id AS id, 'Seller' AS type, seller_id AS label "
                       "FROM market_events WHERE seller_id IS NOT NULL")
VERTEX_CANDIDATES_SQL = f"SELECT id, type, label FROM ({_CANDIDATES_SQL}) c"
GRAPH_VERTICES_SQL = _VERTICES_SQL
INTERACTION_EDGES_SQL = _INTERACTIONS_SQL
OFFER_EDGES_SQL = _OFFERS_SQL
GRAPH_EDGES_SQL = _EDGES_SQL
PROPERTY_GRAPH_SQL = f"""
  SELECT 'vertex' AS kind, id, type, label, NULL AS src, NULL AS dst, NULL AS relationship
  FROM ({_VERTICES_SQL}) v
  UNION ALL
  SELECT 'edge', NULL, NULL, NULL, src, dst, relationship FROM ({_EDGES_SQL}) e
"""
VERTEX_DISPLAY_SQL = f"""
  SELECT id, type, label,
         CASE type WHEN 'User' THEN '#4C9BE8' WHEN 'Seller' THEN '#5EBD7A'
                   WHEN 'Product' THEN '#F4A442' ELSE '#AAA' END AS color,
         CASE WHEN label IS NULL THEN type ELSE type || ' — ' || label END AS title
  FROM ({_VERTICES_SQL}) v
"""
GRAPH_SIZE_SQL = f"""
  SELECT (SELECT count(*) FROM ({_IDS_SQL}) i) AS num_vertices,
         (SELECT count(*) FROM ({_EDGES_SQL}) e) AS num_edges
"""
VERTEX_DEGREES_SQL = f"""
  WITH e AS ({_EDGES_SQL}), i AS ({_IDS_SQL})
  SELECT i.id,
    (SELECT count(*) FROM e WHERE e.src = i.id AND e.relationship <> 'PROPOSE') AS out_interactions,
    (SELECT count(*) FROM e WHERE e.src = i.id AND e.relationship = 'PROPOSE') AS out_offers,
    (SELECT count(*) FROM e WHERE e.dst = i.id AND e.relationship <> 'PROPOSE') AS in_interactions,
    (SELECT count(*) FROM e WHERE e.dst = i.id AND e.relationship = 'PROPOSE') AS in_offers
  FROM i
"""
EDGE_WEIGHTS_SQL = """
  SELECT user_id AS src, product_id AS dst, action_type AS relationship, count(*) AS weight,
         min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM market_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND action_type IN ('VUES', 'AIME', 'ACHAT')
  GROUP BY 1, 2, 3
"""
VALID_EDGES_SQL = """
  SELECT l.batch_id, l.src, l.dst, l.relationship FROM graph_links l
  WHERE EXISTS (SELECT 1 FROM graph_nodes n WHERE n.batch_id = l.batch_id AND n.id = l.src)
    AND EXISTS (SELECT 1 FROM graph_nodes n WHERE n.batch_id = l.batch_id AND n.id = l.dst)
"""
DANGLING_EDGE_REPORT_SQL = """
  SELECT batch_id, src, dst, relationship,
         CASE WHEN NOT hs AND NOT hd THEN 'both' WHEN NOT hs THEN 'src' ELSE 'dst' END AS missing
  FROM (SELECT l.*,
          EXISTS (SELECT 1 FROM graph_nodes n WHERE n.batch_id = l.batch_id AND n.id = l.src) AS hs,
          EXISTS (SELECT 1 FROM graph_nodes n WHERE n.batch_id = l.batch_id AND n.id = l.dst) AS hd
        FROM graph_links l) x
  WHERE NOT hs OR NOT hd
"""


def user_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One User vertex candidate per event naming a user."""
    return g.user_vertices(market_events(spark, folder))


def product_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One Product vertex candidate per event naming a product."""
    return g.product_vertices(market_events(spark, folder))


def seller_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One Seller vertex candidate per event naming a seller."""
    return g.seller_vertices(market_events(spark, folder))


def vertex_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All vertex candidates before deduplication."""
    return g.vertex_candidates(market_events(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's vertex table, one vertex per id."""
    return g.graph_vertices(market_events(spark, folder))


def interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """User-to-product edges typed by the action, repeats kept."""
    return g.interaction_edges(market_events(spark, folder))


def offer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One PROPOSE edge per distinct seller-product pair."""
    return g.offer_edges(market_events(spark, folder))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's edge table."""
    return g.graph_edges(market_events(spark, folder))


def property_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The property graph of the whole log, vertices and edges stacked."""
    vertices, edges = g.property_graph(market_events(spark, folder))
    return g.stack_graph(vertices, edges)


def vertex_display(spark: SparkSession, folder: str) -> DataFrame:
    """Colour and hover title of every vertex."""
    return g.vertex_display(g.graph_vertices(market_events(spark, folder)))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices and edges of the log's graph."""
    return g.graph_size(market_events(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degrees by edge type."""
    return g.vertex_degrees(market_events(spark, folder))


def edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted interaction edges."""
    return g.edge_weights(market_events(spark, folder))


def valid_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Published edges whose endpoints are vertices of their snapshot."""
    return g.valid_edges(graph_nodes(spark, folder), graph_links(spark, folder))


def dangling_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Published edges with a missing endpoint."""
    return g.dangling_edges(graph_nodes(spark, folder), graph_links(spark, folder))
