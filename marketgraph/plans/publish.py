"""Publishing jobs: graph snapshots as CSV, and backfills of the window-counts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import MICROS_PER_SECOND, utc_day
from marketgraph.operators import graph as g
from marketgraph.operators.windows import DEFAULT_SIZE_S, DEFAULT_SLIDE_S, window_action_counts
from marketgraph.session import work_dir
from marketgraph.sources.graph_csv import SnapshotStore
from marketgraph.sources.tables import market_events

WINDOW_COUNTS_BACKFILL_SQL = """
  WITH t AS (SELECT epoch_us(timestamp) AS us, action_type FROM market_events WHERE timestamp IS NOT NULL),
       b AS (SELECT us - ((us % 30000000) + 30000000) % 30000000 AS s0, action_type FROM t),
       w AS (SELECT s0 AS ws, action_type FROM b UNION ALL SELECT s0 - 30000000, action_type FROM b)
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
         action_type, count(*) AS event_count
  FROM w WHERE ws >= epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')
           AND ws < epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00')
  GROUP BY ws, action_type
"""

DEFAULT_FROM = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DEFAULT_TO = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def export_graph(events: DataFrame, root: str, keep: int = 3) -> int:
    """Publish the graph of ``events`` as a new committed CSV snapshot under ``root``; returns its id.

    The new snapshot replaces the previous one for readers as soon as its
    commit marker is written.
    """
    store = SnapshotStore(events.sparkSession, root, keep)
    current = store.current_id()
    batch_id = 0 if current is None else current + 1
    vertices, edges = g.property_graph(events)
    store.publish(batch_id, vertices, edges)
    return batch_id


def graph_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The log's graph published as CSV and read back, vertices and edges stacked."""
    root = work_dir(spark, "graph-export")
    export_graph(market_events(spark, folder), root)
    vertices, edges = SnapshotStore(spark, root).load()
    return g.stack_graph(vertices, edges)


def _ts_lit(t: dt.datetime):
    micros = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * MICROS_PER_SECOND
    return F.timestamp_micros(F.lit(micros))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def backfill_window_counts(events: DataFrame, table: str, start: dt.datetime = DEFAULT_FROM,
                           end: dt.datetime = DEFAULT_TO, size_s: int = DEFAULT_SIZE_S,
                           slide_s: int = DEFAULT_SLIDE_S) -> None:
    """Recompute the windows starting in [start, end) and replace exactly those in ``table``.

    The table is Parquet partitioned by ``window_date`` (UTC date of the
    window start).  Only events that can fall in a window of the range are
    read (the time filter reaches the Parquet scan).  Windows of the range's
    dates outside the range are carried over, and the dates are replaced with
    dynamic partition overwrite, so every other date is never touched.  A date
    that has lost all its windows keeps one row without a window: Spark
    replaces a partition only by rows.
    """
    spark = events.sparkSession
    lo, hi = _ts_lit(start), _ts_lit(end)
    relevant = events.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi + F.expr(f"INTERVAL {size_s} SECONDS")))
    fresh = (window_action_counts(relevant, size_s, slide_s)
             .where((F.col("window_start") >= lo) & (F.col("window_start") < hi))
             .withColumn("window_date", utc_day(F.col("window_start"))))
    if _exists(spark, table):
        first, last = utc_day(lo), utc_day(hi - F.expr("INTERVAL 1 MICROSECOND"))
        kept = (spark.read.parquet(table).where(F.col("window_date").between(first, last))
                .where((F.col("window_start") < lo) | (F.col("window_start") >= hi)))
        merged = fresh.unionByName(kept.select(*fresh.columns))
        dates = spark.range(1).select(F.explode(F.sequence(first, last)).alias("window_date"))
        lost = dates.join(merged.select("window_date"), "window_date", "left_anti")
        merged = merged.unionByName(lost, allowMissingColumns=True)
        staged = work_dir(spark, "backfill-stage")
        merged.write.parquet(staged)
        merged = spark.read.parquet(staged)
    else:
        merged = fresh
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_date").parquet(table))


def window_counts_backfill(spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_FROM,
                           end: dt.datetime = DEFAULT_TO) -> DataFrame:
    """Window counts of [start, end) recomputed from the full log into a counts table, as stored."""
    table = work_dir(spark, "window-counts")
    backfill_window_counts(market_events(spark, folder), table, start, end)
    lo, hi = _ts_lit(start), _ts_lit(end)
    return (spark.read.parquet(table).where((F.col("window_start") >= lo) & (F.col("window_start") < hi))
            .select("window_start", "window_end", "action_type", "event_count"))
