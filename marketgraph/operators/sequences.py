"""Per-user sequence operators that stay balanced when one user holds a large share of rows.

Ordering all of a user's rows in one window partition would put a hot
account (a crawler) into a single task.  Both operators here first cut time
into epoch-aligned buckets: row-level windows only run inside one
(user, bucket), and the hand-over between buckets runs over one summary row
per non-empty (user, bucket), whose number is bounded by the time span, not
by the user's row count.

* :func:`sessions` splits activity at gaps longer than G.  With buckets of
  width G no gap inside a bucket can exceed G, so sessions are unions of
  consecutive buckets and no row-level window is needed at all.
* :func:`label_runs` finds maximal runs of equal labels in (time, label)
  order, e.g. the intervals during which a user's city stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.events import MICROS_PER_SECOND, PURCHASE


def time_bucket(ts: str, seconds: int) -> Column:
    """The number of the epoch-aligned stretch of ``seconds`` in which a time lies."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts))
    return ((micros - F.pmod(micros, F.lit(step))) / step).cast("long")


def sessions(events: DataFrame, gap_s: int = 1800) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events, products, purchases.

    A new session starts at a user's first row and at every row more than
    ``gap_s`` seconds after the previous one.
    """
    rows = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "timestamp", "product_id", "action_type",
                    time_bucket("timestamp", gap_s).alias("b")))
    buckets = rows.groupBy("user_id", "b").agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.count("*").alias("n"),
        F.count(F.when(F.col("action_type") == PURCHASE, True)).alias("buys"))
    by_user = Window.partitionBy("user_id").orderBy("b")
    gap = F.unix_micros(F.col("lo")) - F.unix_micros(F.lag("hi").over(by_user))
    starts = buckets.withColumn("new", F.when(gap.isNull() | (gap > gap_s * MICROS_PER_SECOND), 1).otherwise(0))
    numbered = starts.withColumn("sid", F.sum("new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    numbered = numbered.withColumn("session_start", F.min("lo").over(Window.partitionBy("user_id", "sid")))
    per_session = numbered.groupBy("user_id", "session_start").agg(
        F.max("hi").alias("session_end"), F.sum("n").alias("events"), F.sum("buys").alias("purchases"))
    products = (rows.where(F.col("product_id").isNotNull()).select("user_id", "b", "product_id").distinct()
                .join(numbered.select("user_id", "b", "session_start"), ["user_id", "b"])
                .groupBy("user_id", "session_start").agg(F.countDistinct("product_id").alias("products")))
    return (per_session.join(products, ["user_id", "session_start"], "left")
            .select("user_id", "session_start", "session_end", "events",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "purchases"))


def label_runs(items: DataFrame, key: str, ts: str, label: str, bucket_s: int = 60) -> DataFrame:
    """Maximal runs of equal ``label`` per ``key`` in (``ts``, ``label``) order.

    Output: key, label, valid_from (first time of the run), valid_to (first
    time of the key's next run, null for the last) and events (rows in the
    run, repeats counted).  Rows with a null key, time or label are ignored.
    """
    elems = (items.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(label).isNotNull())
             .groupBy(key, ts, label).agg(F.count("*").alias("n"))
             .withColumn("b", time_bucket(ts, bucket_s)))
    in_bucket = Window.partitionBy(key, "b").orderBy(ts, label)
    elems = elems.select(key, "b", ts, label, "n",
                         F.lag(label).over(in_bucket).alias("prev_label"),
                         (F.sum("n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
                          - F.col("n")).alias("local_pos"))
    summary = elems.groupBy(key, "b").agg(
        F.max(F.struct(ts, label)).alias("last"), F.sum("n").alias("rows"))
    over_buckets = Window.partitionBy(key).orderBy("b")
    summary = summary.select(
        key, "b", F.lag("last").over(over_buckets)[label].alias("carried_label"),
        F.coalesce(F.sum("rows").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy(key)).alias("key_rows"))
    elems = elems.join(summary, [key, "b"])
    pred = F.coalesce(F.col("prev_label"), F.col("carried_label"))
    heads = (elems.where(pred.isNull() | (pred != F.col(label)))
             .select(key, "b", ts, label, (F.col("before") + F.col("local_pos")).alias("pos"), "key_rows"))
    heads_in_bucket = Window.partitionBy(key, "b").orderBy(ts, label)
    heads = heads.select("*", F.lead(ts).over(heads_in_bucket).alias("next_ts"),
                         F.lead("pos").over(heads_in_bucket).alias("next_pos"))
    first_heads = heads.groupBy(key, "b").agg(F.min(F.struct(ts, "pos")).alias("f"))
    first_heads = first_heads.select(key, "b", F.lead("f").over(Window.partitionBy(key).orderBy("b")).alias("nf"))
    heads = heads.join(first_heads, [key, "b"])
    next_ts = F.coalesce(F.col("next_ts"), F.col("nf")[ts])
    next_pos = F.coalesce(F.col("next_pos"), F.col("nf.pos"), F.col("key_rows"))
    return heads.select(key, label, F.col(ts).alias("valid_from"), next_ts.alias("valid_to"),
                        (next_pos - F.col("pos")).cast("bigint").alias("events"))
