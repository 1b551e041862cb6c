"""Top-k helpers that keep the sort bounded.

A global top-k is planned as ``TakeOrderedAndProject``: every task keeps its
own k best rows and only those reach the final merge.  A per-group top-k
filters ``row_number() <= k``, which Spark turns into a partial window group
limit before the shuffle, so each map task forwards at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in ``rank``.

    The numbering window runs over at most ``k`` rows, after the limit.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank, F.lit(None).cast("int"))
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def ranked(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of a small, already bounded DataFrame by ``order``."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
