"""Graph algorithms over the event log's graph: connected components, PageRank, buyers' communities and the dense core.

The graph: vertices are the distinct user, product and seller ids; edges are
user-to-product interactions (repeats kept) and one seller-to-product offer
per distinct pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import PRODUCT, PURCHASE, USER
from marketgraph.operators import graph as g
from marketgraph.operators.communities import communities
from marketgraph.operators.components import connected_components as components
from marketgraph.operators.core import dense_core
from marketgraph.operators.pagerank import pagerank
from marketgraph.sources.tables import market_events


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component (smallest id) and component size of every vertex, edge direction ignored."""
    events = market_events(spark, folder)
    return components(g.vertex_ids(events), g.graph_edges(events))


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of every vertex of the interaction and offer graph."""
    events = market_events(spark, folder)
    return pagerank(g.vertex_ids(events), g.graph_edges(events))


def buyer_communities(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """Buyers and products grouped by who buys what, finer than connected components: products in a group share an audience."""
    edges = g.interaction_edges(market_events(spark, folder)).where(F.col("relationship") == PURCHASE)
    return communities(edges, rounds)


def interaction_core(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The users and products that keep at least ``k`` partners among each other once all casual ones are gone."""
    members = dense_core(g.interaction_edges(market_events(spark, folder)), k)
    return members.select(F.when(F.col("side") == "src", USER).otherwise(PRODUCT).alias("type"), "id", "partners")
