"""Joins with one row per key on one side and a key of any size on the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each key; keys have the same types in both.

    Facts are mostly an aggregate by these keys. Joined by the keys alone, they stay where they were added up, and then Spark can't split a
    partition with a hot key. Joined by a hash of the keys too, both sides are shuffled for the join, every row once, and it can.
    """
    rows, facts = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, facts))
    return rows.join(facts, ["_hash", *keys], how).drop("_hash")


def join_spread(rows: DataFrame, facts: DataFrame, keys: list[str], by: Column, how: str = "inner", salts: int = 16) -> DataFrame:
    """``rows`` joined with a few ``facts``, one row for each key.

    The rows of a key are spread over ``salts`` join keys by ``by``, for each of which its fact is repeated, however few rows a
    key has. Where there are many facts, :func:`join_facts` moves and holds less.
    """
    spread = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", F.pmod(F.hash(by), F.lit(salts))).join(spread, [*keys, "_salt"], how).drop("_salt")
