"""PageRank on a directed multigraph, computed as a sparse linear system.

The rank vector solves r = (1 - d)/N + d * (P r + D/N), where P moves the rank
of a vertex along its out-edges in proportion to their multiplicity and D is
the rank held by vertices without out-edges, spread uniformly.  Because the
dangling and teleport terms are the same for every vertex, r is proportional
to the solution of x = 1 + d P x, and normalising x to sum 1 gives r exactly
(Del Corso, Gulli and Romani, "Fast PageRank Computation via a Sparse Linear
System", 2005).

x is summed as the series 1 + dP1 + (dP)^2 1 + ...  Each term is one join of
the weighted edge list with the previous term and one aggregation by target;
only vertices with a non-zero term take part, so on graphs without long paths
(here every edge ends at a product, which has no out-edges) the series ends
after a couple of terms.  On graphs with cycles it converges geometrically and
stops once the remaining tail provably changes no rank by more than
``rel_error`` (relative).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.spread import join_spread
from marketgraph.session import work_root


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, rel_error: float = 1e-5,
             max_terms: int = 1000) -> DataFrame:
    """(id, rank) for every vertex; ``edges`` has src, dst and an optional ``weight``.

    Parallel edges add up.  Ranks are positive and sum to 1.  Every series term
    is checkpointed to the session's checkpoint folder, so the lineage of the
    next term is one join long.
    """
    spark = vertices.sparkSession
    work_root(spark)
    if "weight" not in edges.columns:
        edges = edges.withColumn("weight", F.lit(1))
    w = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    links = join_spread(w, out, ["src"], F.col("dst")).select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("p"))
    links = links.checkpoint()
    ids = vertices.select("id").distinct().checkpoint()
    term = ids.select("id", F.lit(1.0).alias("y"))
    terms = [term]
    # The L1 norm of a term never grows by more than a factor d from one term to the next,
    # so the tail after a term of norm s is at most s * d / (1 - d).
    tail_factor = damping / (1.0 - damping)
    for _ in range(max_terms):
        term = (join_spread(links, term.withColumnRenamed("id", "src"), ["src"], F.col("dst"))
                .groupBy("dst").agg(F.sum(F.col("p") * F.col("y")).alias("y"))
                .withColumnRenamed("dst", "id")).checkpoint()
        norm = term.agg(F.sum("y")).first()[0]
        if not norm:
            break
        terms.append(term)
        if norm * tail_factor <= rel_error:
            break
    else:
        raise RuntimeError("pagerank series did not converge")
    allt = terms[0]
    for t in terms[1:]:
        allt = allt.unionByName(t)
    x = allt.groupBy("id").agg(F.sum("y").alias("x")).checkpoint()
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
