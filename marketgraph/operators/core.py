"""The dense core of a graph of two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.session import work_root


def dense_core(links: DataFrame, k: int = 5) -> DataFrame:
    """(side, id, partners) of the largest set in which each src is linked with at least ``k`` dst of the set, and the reverse.

    ``links`` has src and dst without nulls; repeats count once, and an id on both sides is two members. Members with too few partners are dropped, with
    their links, until none is left to drop. Only those dropped are looked up, never the busy ones, and each step is checkpointed.
    """
    work_root(links.sparkSession)
    live = links.select("src", "dst").distinct().checkpoint()
    while True:
        ends = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("id")) for side in ("src", "dst")])
        partners = live.select(F.explode(ends).alias("e")).groupBy("e.side", "e.id").agg(F.count(F.lit(1)).alias("partners"))
        few = partners.where(F.col("partners") < k).select("side", "id").checkpoint()
        if few.isEmpty():
            return partners
        for side in ("src", "dst"):
            live = live.join(few.where(F.col("side") == side).select(F.col("id").alias(side)), side, "left_anti")
        live = live.checkpoint()
