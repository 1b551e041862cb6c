"""Duplicate detection and removal on the event log.

An *event* is identified by its eight event fields (there is no event id);
nulls compare equal to nulls, which is how ``GROUP BY`` treats them.  A row is
an *exact repeat* when all ten columns, landing metadata included, are equal.
All three operators are single aggregations with partial aggregation before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.events import EVENT_FIELDS, LOG_FIELDS


def exact_duplicates(events: DataFrame) -> DataFrame:
    """Rows occurring more than once with all ten columns equal, with their number of copies."""
    return (events.groupBy(*LOG_FIELDS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def redelivered(events: DataFrame) -> DataFrame:
    """Events delivered under two or more source files, with first and last arrival.

    First reduced to one row per (event, file), so the distinct file count is a
    plain count in the second aggregation.
    """
    per_file = events.groupBy(*EVENT_FIELDS, "source_file").agg(
        F.min("arrival_time").alias("a0"), F.max("arrival_time").alias("a1"))
    return (per_file.groupBy(*EVENT_FIELDS)
            .agg(F.count("*").alias("files"), F.min("a0").alias("first_arrival"), F.max("a1").alias("last_arrival"))
            .where(F.col("files") >= 2))


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per distinct event: the copy with the smallest arrival_time, then source_file."""
    first = F.min(F.struct("arrival_time", "source_file")).alias("first")
    return (events.groupBy(*EVENT_FIELDS).agg(first)
            .select(*EVENT_FIELDS, F.col("first.arrival_time").alias("arrival_time"),
                    F.col("first.source_file").alias("source_file")))
