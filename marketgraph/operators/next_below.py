"""For each row, the next fact of its key with a smaller value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.events import MICROS_PER_SECOND
from marketgraph.operators.spread import join_facts


def _floor(number: str, size: int) -> Column:
    """How many whole ``size`` lie below ``number``, also for negative ones."""
    return F.expr(f"({number} - pmod({number}, {size})) div {size}")


def join_next_below(rows: DataFrame, facts: DataFrame, key: str, time: str, value: str, widths: tuple[int, ...] = (600, 86_400)) -> DataFrame:
    """``rows`` with ``next_time`` and ``next_value``: the earliest fact of the same key that is later and smaller in ``value``, or null.

    Of several facts at that time, the smallest counts. Keys, times and values must not be null. Time is cut into steps of ``widths`` seconds, each a
    multiple of the one before, and the least value of every step is kept. A row first looks through the rest of its own short
    step, then through the later steps of its long one, then through all later long steps, and follows the first step that holds a
    smaller value down to the fact. So it never meets all facts of its key, however many there are.
    """
    sizes = [1, *[w * MICROS_PER_SECOND for w in widths]]
    nodes = facts.groupBy(F.col(key), F.unix_micros(time).alias("at")).agg(F.min(value).alias("least"))
    trees = []
    for size, above in zip(sizes, [*sizes[1:], None]):
        parent = F.lit(0).cast("long") if above is None else _floor("at", above // size)
        nodes = nodes.withColumn("parent", parent)
        trees.append(nodes.groupBy(key, F.col("parent").alias("_step")).agg(F.sort_array(F.collect_list(F.struct("at", "least"))).alias("_nodes")))
        nodes = nodes.groupBy(key, F.col("parent").alias("at")).agg(F.min("least").alias("least"))

    def look(found: DataFrame, level: int, step: Column, after: Column) -> DataFrame:
        """Follows the first smaller node of ``level`` in ``step``; rows whose step is null stay as they are."""
        met = join_facts(found.withColumn("_step", step), trees[level], [key, "_step"], "left")
        first = F.get(F.filter("_nodes", lambda n: (n["at"] > after) & (n["least"] < F.col(value))), F.lit(0))
        return met.withColumn("_first", first).withColumns({
            "_level": F.when(F.col("_first").isNotNull(), F.lit(level)).otherwise(F.col("_level")),
            "_found": F.coalesce("_first", "_found")}).drop("_nodes", "_first", "_step")

    found = rows.withColumns({"_micros": F.unix_micros(time), "_level": F.lit(None).cast("int"),
                              "_found": F.lit(None).cast(trees[0].schema["_nodes"].dataType.elementType)})
    for level, size in enumerate(sizes):
        own = _floor("_micros", sizes[level + 1]) if level + 1 < len(sizes) else F.lit(0).cast("long")
        found = look(found, level, F.when(F.col("_level").isNull(), own), _floor("_micros", size))
    for level in range(len(sizes) - 2, -1, -1):
        found = look(found, level, F.when(F.col("_level") == level + 1, F.col("_found.at")), F.lit(-(1 << 63)))
    return found.withColumns({"next_time": F.timestamp_micros("_found.at"), "next_value": F.col("_found.least")}).drop("_micros", "_level", "_found")
