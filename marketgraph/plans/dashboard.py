"""The dashboard's data: newest events, action and purchase counts, and the refresh bundle.

"Newest" is by arrival of the file that carried an event (arrival_time, then
source_file, then event time, all descending), with the remaining columns as a
deterministic tiebreak.  The newest N rows are taken with a global top-k
(``TakeOrderedAndProject``), so no task ever sorts the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import LOG_FIELDS, PURCHASE
from marketgraph.operators import graph as g
from marketgraph.operators.ranking import ranked, top_k
from marketgraph.plans.snapshots import current_snapshot
from marketgraph.sources.tables import graph_links, graph_nodes, market_events, snapshot_commits

DEFAULT_N = 100

_NEWEST_ORDER_SQL = """arrival_time DESC, source_file DESC, timestamp DESC NULLS LAST,
  user_id ASC NULLS LAST, user_city ASC NULLS LAST, product_id ASC NULLS LAST,
  product_cat ASC NULLS LAST, seller_id ASC NULLS LAST, action_type ASC NULLS LAST, price ASC NULLS LAST"""

_RECENT_SQL = f"""
  SELECT *, CAST(row_number() OVER (ORDER BY {_NEWEST_ORDER_SQL}) AS INTEGER) AS rank
  FROM market_events QUALIFY rank <= 100
"""

RECENT_EVENTS_SQL = _RECENT_SQL

RECENT_ACTION_COUNTS_SQL = f"""
  SELECT action_type, count(*) AS count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, action_type) AS INTEGER) AS rank
  FROM ({_RECENT_SQL}) r WHERE action_type IS NOT NULL GROUP BY action_type
"""

RECENT_PURCHASES_BY_CATEGORY_SQL = f"""
  SELECT product_cat, count(*) AS achats,
         CAST(row_number() OVER (ORDER BY count(*) DESC, product_cat) AS INTEGER) AS rank
  FROM ({_RECENT_SQL}) r WHERE action_type = 'ACHAT' AND product_cat IS NOT NULL GROUP BY product_cat
"""


def newest_order() -> list[Column]:
    """Newest first by arrival, file and event time, then the other columns ascending."""
    rest = [c for c in LOG_FIELDS if c not in ("arrival_time", "source_file", "timestamp")]
    return ([F.col("arrival_time").desc(), F.col("source_file").desc(), F.col("timestamp").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in rest])


def newest_events(events: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The newest ``n`` events with ``rank`` 1 = newest; ``n = 0`` gives no rows."""
    return top_k(events.select(*LOG_FIELDS), newest_order(), n)


def action_counts(recent: DataFrame) -> DataFrame:
    """Rows per action (exact text), nulls left out, most frequent first."""
    counts = recent.where(F.col("action_type").isNotNull()).groupBy("action_type").agg(F.count("*").alias("count"))
    return ranked(counts, [F.desc("count"), F.asc("action_type")])


def purchases_by_category(recent: DataFrame) -> DataFrame:
    """Purchases per category among the given events, most frequent first."""
    buys = recent.where((F.col("action_type") == PURCHASE) & F.col("product_cat").isNotNull())
    counts = buys.groupBy("product_cat").agg(F.count("*").alias("achats"))
    return ranked(counts, [F.desc("achats"), F.asc("product_cat")])


def recent_events(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """The newest N events as the dashboard lists them: oldest of them first, rank 1 = newest."""
    return newest_events(market_events(spark, folder), n).orderBy(F.desc("rank"))


def recent_action_counts(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """Action counts among the newest N events."""
    return action_counts(newest_events(market_events(spark, folder), n))


def recent_purchases_by_category(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """Purchases per category among the newest N events; the limit comes first."""
    return purchases_by_category(newest_events(market_events(spark, folder), n))


def dashboard_refresh(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """Everything one dashboard refresh shows, as one long table keyed by ``section``.

    Sections: ``vertex`` (vertices of the newest committed snapshot with colour
    and title), ``edge`` (its drawable edges, both ends present), ``size``
    (vertex and edge counts of the snapshot, edges with repeats and before
    dropping undrawable ones), ``action`` (action counts over the newest N
    events) and ``purchase`` (purchases per category over them).
    """
    nodes, links = current_snapshot(graph_nodes(spark, folder), graph_links(spark, folder),
                                     snapshot_commits(spark, folder))
    vertices = nodes.select("id", "type", "label").distinct()
    shown = g.vertex_display(vertices)
    drawable = g.valid_edges(nodes, links)
    recent = newest_events(market_events(spark, folder), n)
    s = F.lit(None).cast("string")
    b = F.lit(None).cast("bigint")

    def row(section, id_=s, type_=s, label=s, color=s, title=s, src=s, dst=s, rel=s, name=s, count=b, rank=b):
        return [F.lit(section).alias("section"), id_.alias("id"), type_.alias("type"), label.alias("label"),
                color.alias("color"), title.alias("title"), src.alias("src"), dst.alias("dst"),
                rel.alias("relationship"), name.alias("name"), count.alias("count"), rank.alias("rank")]

    parts = [
        shown.select(*row("vertex", F.col("id"), F.col("type"), F.col("label"), F.col("color"), F.col("title"))),
        drawable.select(*row("edge", src=F.col("src"), dst=F.col("dst"), rel=F.col("relationship"))),
        vertices.agg(F.count("*").alias("c")).select(*row("size", name=F.lit("num_vertices"), count=F.col("c"))),
        links.agg(F.count("*").alias("c")).select(*row("size", name=F.lit("num_edges"), count=F.col("c"))),
        action_counts(recent).select(*row("action", name=F.col("action_type"), count=F.col("count"),
                                          rank=F.col("rank").cast("bigint"))),
        purchases_by_category(recent).select(*row("purchase", name=F.col("product_cat"), count=F.col("achats"),
                                                  rank=F.col("rank").cast("bigint"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
