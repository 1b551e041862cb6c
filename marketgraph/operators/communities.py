"""Communities by label propagation in a graph of two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.spread import join_spread
from marketgraph.session import work_root


def communities(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """(id, community, size) of every vertex of ``edges`` (src, dst), self loops left out; parallel edges count each.

    Every vertex starts with its id as label. In each round first all vertices that are the dst of an edge, then all others take the
    label at the other end of most of their edges, the smallest if several have as many. Taking turns keeps labels from swapping back and forth.
    Votes are added up before they are shuffled, and those for a vertex with very many edges are spread, so one busy buyer or
    product doesn't decide how long a step takes. Each step is checkpointed.
    """
    work_root(edges.sparkSession)
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(False).alias("target")),
                   F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(True).alias("target")))
    links = pairs.select(F.explode(ends).alias("e"), "n").select("e.*", "n").checkpoint()
    labels = links.groupBy("id").agg(F.max("target").alias("first")).withColumn("label", F.col("id")).checkpoint()
    for step in range(2 * rounds):
        own = F.col("first") if step % 2 == 0 else ~F.col("first")
        votes = join_spread(links.select("id", F.col("other"), "n"), labels.select(F.col("id").alias("other"), "label"), ["other"], F.col("id"))
        votes = votes.groupBy("id", "label").agg(F.sum("n").alias("n"))
        won = votes.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"].alias("won"))
        labels = labels.join(won, "id").select("id", "first", F.when(own, F.col("won")).otherwise(F.col("label")).alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return join_spread(labels, sizes, ["label"], F.col("id")).select("id", F.col("label").alias("community"), "size")
