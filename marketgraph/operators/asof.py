"""As-of join: for each row, the last fact of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.operators.sequences import time_bucket


def join_last_before(rows: DataFrame, facts: DataFrame, keys: list[str], time: str, bucket_s: int = 3600) -> DataFrame:
    """``rows`` with a column ``fact``: the ``fact`` in ``facts`` of the same keys with the latest time not after the row's, or null.

    ``facts`` has the keys, the time and ``fact``, a struct, with one row for each key and time; keys and times must not be null. However far back
    it lies, a fact counts. Time is cut into buckets: rows meet the facts of their own bucket there, and those of earlier ones over
    one summary row per key and bucket, so a key with very many facts isn't ordered in one task.
    """
    have = [*keys, "_bucket"]
    rows, facts = (df.withColumn("_bucket", time_bucket(time, bucket_s)) for df in (rows, facts))
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    kind = rows.select(payload.alias("row")).schema["row"].dataType
    both = facts.select(*have, time, F.lit(None).cast(kind).alias("row"), "fact").unionByName(
        rows.select(*have, time, payload.alias("row"), F.lit(None).cast(facts.schema["fact"].dataType).alias("fact")))
    near = Window.partitionBy(*have).orderBy(time, F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("fact", F.last("fact", ignorenulls=True).over(near)).where("row IS NOT NULL")
    summary = both.groupBy(*have).agg(F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col(time))).alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*have, F.last("last", ignorenulls=True).over(earlier).alias("carried")).where("carried IS NOT NULL")
    return found.select(*have, "row", "fact").join(summary, have, "left").select("row.*", F.coalesce("fact", "carried").alias("fact")).drop("_bucket")
