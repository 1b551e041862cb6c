"""Connected components of an undirected graph with the large-star / small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (SoCC 2014).  Each round is a few aggregations and
joins over the edge list; the number of rounds grows with log(n), not with
the graph's diameter, and no round emits more edges than it reads.  A vertex
with a huge degree (a crawler account, the centre of a giant component) is
combined map-side in the min aggregation, and Spark splits its edges where
they meet the one minimum of each vertex.

Vertex labels are compared as strings (code-point order), so the label of a
component is its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.spread import join_facts
from marketgraph.session import work_root


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self loops dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's closed neighbourhood."""
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = sym.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m"))
    out = join_facts(sym, mins, ["u"]).where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and all its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    out = (join_facts(down, mins, ["u"]).select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(mins.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return _normalise(out)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger endpoint occurs once and no smaller one is also a larger one."""
    ends = (edges.select(F.col("b").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
            .unionByName(edges.select(F.col("a").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    roles = ends.groupBy("v").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.where((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("centre") == 1))).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component, size) for every vertex; ``edges`` has columns src and dst.

    ``component`` is the smallest id of the component; isolated vertices are
    their own component of size 1.  Each round's edge list is checkpointed to
    the session's checkpoint folder, which cuts the lineage and bounds what a
    lost executor recomputes.  Rounds stop when the edges form stars.
    """
    work_root(vertices.sparkSession)
    cur = _normalise(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    for _ in range(max_rounds):
        if _are_stars(cur):
            break
        cur = _small_star(_large_star(cur)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # Converged edges are stars (leaf, centre) whose centre is the component minimum.
    nearest = (cur.select(F.col("b").alias("id"), F.col("a").alias("m"))
               .unionByName(cur.select(F.col("a").alias("id"), F.col("a").alias("m")))
               .groupBy("id").agg(F.min("m").alias("m")))
    labelled = (vertices.select("id").distinct().join(nearest, "id", "left")
                .select("id", F.coalesce(F.least("id", "m"), F.col("id")).alias("component")))
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")
