"""Audits and readers of published graph snapshots and of the window-count changelog.

A snapshot is the vertex rows (graph_nodes) and edge rows (graph_links) of one
micro-batch; it counts as published only once its commit marker exists.  The
window-count changelog holds, per batch, the new running total of every
(window, action) the batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgraph.operators import graph as g
from marketgraph.sources.tables import graph_links, graph_nodes, snapshot_commits, window_count_log

GRAPH_CSV_LOAD_SQL = """
  WITH cur AS (SELECT max(batch_id) AS b FROM snapshot_commits)
  SELECT 'vertex' AS kind, id, type, label, NULL AS src, NULL AS dst, NULL AS relationship
  FROM (SELECT DISTINCT id, type, label FROM graph_nodes WHERE batch_id = (SELECT b FROM cur)) v
  UNION ALL
  SELECT 'edge', NULL, NULL, NULL, src, dst, relationship FROM graph_links WHERE batch_id = (SELECT b FROM cur)
"""

GRAPH_SNAPSHOT_DIFF_SQL = """
  WITH c AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM snapshot_commits),
       v AS (SELECT DISTINCT batch_id, id FROM graph_nodes),
       e AS (SELECT DISTINCT batch_id, src, dst, relationship FROM graph_links)
  SELECT c.batch_id, c.prev AS prev_batch_id,
    (SELECT count(*) FROM v WHERE v.batch_id = c.batch_id AND NOT EXISTS
       (SELECT 1 FROM v p WHERE p.batch_id = c.prev AND p.id = v.id)) AS vertices_added,
    (SELECT count(*) FROM v WHERE v.batch_id = c.prev AND NOT EXISTS
       (SELECT 1 FROM v n WHERE n.batch_id = c.batch_id AND n.id = v.id)) AS vertices_removed,
    (SELECT count(*) FROM e WHERE e.batch_id = c.batch_id AND NOT EXISTS
       (SELECT 1 FROM e p WHERE p.batch_id = c.prev AND p.src = e.src AND p.dst = e.dst
          AND p.relationship = e.relationship)) AS edges_added,
    (SELECT count(*) FROM e WHERE e.batch_id = c.prev AND NOT EXISTS
       (SELECT 1 FROM e n WHERE n.batch_id = c.batch_id AND n.src = e.src AND n.dst = e.dst
          AND n.relationship = e.relationship)) AS edges_removed
  FROM c
"""

SNAPSHOT_INTEGRITY_REPORT_SQL = """
  WITH b AS (SELECT batch_id FROM graph_nodes UNION SELECT batch_id FROM graph_links
             UNION SELECT batch_id FROM snapshot_commits),
       n AS (SELECT batch_id, count(*) AS node_rows, count(DISTINCT id) AS vertices FROM graph_nodes GROUP BY 1),
       nd AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT batch_id, id, type, label FROM graph_nodes) x
              GROUP BY 1),
       l AS (SELECT batch_id, count(*) AS link_rows FROM graph_links GROUP BY 1)
  SELECT b.batch_id, c.batch_id IS NOT NULL AS committed,
         coalesce(n.node_rows, 0) AS node_rows, coalesce(l.link_rows, 0) AS link_rows,
         coalesce(n.vertices, 0) AS vertices, coalesce(n.node_rows, 0) - coalesce(nd.d, 0) AS duplicated_nodes,
         CASE WHEN c.batch_id IS NOT NULL AND coalesce(n.node_rows, 0) = 0 AND coalesce(l.link_rows, 0) = 0
              THEN 'empty' WHEN c.batch_id IS NOT NULL THEN 'ok' ELSE 'uncommitted' END AS status
  FROM b LEFT JOIN snapshot_commits c USING (batch_id) LEFT JOIN n USING (batch_id)
       LEFT JOIN nd USING (batch_id) LEFT JOIN l USING (batch_id)
"""

STREAM_COUNTS_TABLE_SQL = """
  SELECT run_id, window_start, max(window_end) AS window_end, action_type, arg_max(event_count, batch_id) AS event_count
  FROM window_count_log GROUP BY run_id, window_start, action_type
"""

COUNT_LOG_AUDIT_SQL = """
  WITH k AS (SELECT run_id, batch_id, window_start, action_type,
                    min(event_count) AS lo, max(event_count) AS hi, count(DISTINCT event_count) AS vals
             FROM window_count_log GROUP BY 1, 2, 3, 4),
       p AS (SELECT *, max(hi) OVER (PARTITION BY run_id, window_start, action_type ORDER BY batch_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi FROM k),
       r AS (SELECT run_id, batch_id, count(*) AS rows FROM window_count_log GROUP BY 1, 2),
       d AS (SELECT run_id, batch_id, count(*) AS distinct_rows
             FROM (SELECT DISTINCT * FROM window_count_log) x GROUP BY 1, 2),
       a AS (SELECT run_id, batch_id, count(*) FILTER (WHERE lo < prev_hi) AS decreases,
                    count(*) FILTER (WHERE vals > 1) AS conflicts FROM p GROUP BY 1, 2)
  SELECT r.run_id, r.batch_id, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS replayed,
         a.decreases, a.conflicts
  FROM r JOIN d USING (run_id, batch_id) JOIN a USING (run_id, batch_id)
"""

SNAPSHOT_VERTEX_CHURN_SQL = """
  WITH c AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM snapshot_commits),
       v AS (SELECT DISTINCT batch_id, id, type, label FROM graph_nodes)
  SELECT c.batch_id, c.prev AS prev_batch_id, n.id, o.type AS old_type, o.label AS old_label,
         n.type AS new_type, n.label AS new_label
  FROM c JOIN v n ON n.batch_id = c.batch_id JOIN v o ON o.batch_id = c.prev AND o.id = n.id
  WHERE o.type IS DISTINCT FROM n.type OR o.label IS DISTINCT FROM n.label
"""


def current_snapshot(nodes: DataFrame, links: DataFrame, commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex and edge rows of the newest committed snapshot; none if there is none.

    The newest batch id is a scalar subquery, which the scans get as a filter: they skip what belongs to other snapshots only.
    """
    newest = lambda: F.col("batch_id") == commits.agg(F.max("batch_id")).scalar()
    return nodes.where(newest()), links.where(newest())


def load_current_graph(nodes: DataFrame, links: DataFrame, commits: DataFrame) -> DataFrame:
    """The newest committed snapshot, distinct vertex rows and all edge rows, stacked."""
    cur_nodes, cur_links = current_snapshot(nodes, links, commits)
    return g.stack_graph(cur_nodes.select("id", "type", "label").distinct(),
                         cur_links.select("src", "dst", "relationship"))


def committed_sequence(commits: DataFrame) -> DataFrame:
    """Committed batch ids with the previous committed id.

    The window runs over commit markers only: one row per published
    micro-batch, not per event.
    """
    return commits.select("batch_id").distinct().withColumn(
        "prev_batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")))


def _set_changes(items: DataFrame, seq: DataFrame, key: list[str], added: str, removed: str) -> DataFrame:
    cur = items.join(seq.select("batch_id"), "batch_id").select(
        "batch_id", *key, F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    prev = items.withColumnRenamed("batch_id", "prev_batch_id").join(
        seq.where(F.col("prev_batch_id").isNotNull()), "prev_batch_id").select(
        "batch_id", *key, F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    both = cur.unionByName(prev).groupBy("batch_id", *key).agg(F.max("cur").alias("c"), F.max("prev").alias("p"))
    return both.groupBy("batch_id").agg(
        F.count(F.when((F.col("c") == 1) & (F.col("p") == 0), True)).alias(added),
        F.count(F.when((F.col("c") == 0) & (F.col("p") == 1), True)).alias(removed))


def snapshot_diff(nodes: DataFrame, links: DataFrame, commits: DataFrame) -> DataFrame:
    """Vertices and edges added and removed by each committed snapshot against the previous one."""
    seq = committed_sequence(commits)
    v = _set_changes(nodes.select("batch_id", "id").distinct(), seq, ["id"], "vertices_added", "vertices_removed")
    e = _set_changes(links.select("batch_id", "src", "dst", "relationship").distinct(), seq,
                     ["src", "dst", "relationship"], "edges_added", "edges_removed")
    out = seq.join(v, "batch_id", "left").join(e, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("batch_id", "prev_batch_id",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("vertices_added", "vertices_removed", "edges_added", "edges_removed")])


def vertex_churn(nodes: DataFrame, commits: DataFrame) -> DataFrame:
    """Vertices whose type or label differ between a committed snapshot and the previous one.

    One row per (batch, id, old row, new row) pair that differs; an id kept
    with the same type and label gives no row, nor does an added or removed id.
    """
    seq = committed_sequence(commits).where(F.col("prev_batch_id").isNotNull())
    rows = nodes.select("batch_id", "id", "type", "label").distinct()
    new = rows.join(seq, "batch_id").select("batch_id", "prev_batch_id", "id", F.col("type").alias("new_type"),
                                            F.col("label").alias("new_label"))
    old = rows.select(F.col("batch_id").alias("prev_batch_id"), "id", F.col("type").alias("old_type"),
                      F.col("label").alias("old_label"))
    j = new.join(old, ["prev_batch_id", "id"])
    changed = ~F.col("old_type").eqNullSafe(F.col("new_type")) | ~F.col("old_label").eqNullSafe(F.col("new_label"))
    return j.where(changed).select("batch_id", "prev_batch_id", "id", "old_type", "old_label", "new_type",
                                   "new_label")


def snapshot_integrity(nodes: DataFrame, links: DataFrame, commits: DataFrame) -> DataFrame:
    """Per batch: committed or not, rows per table, distinct vertices, repeated node rows, status."""
    nb = F.lit(None).cast("bigint")
    per_row = nodes.groupBy("batch_id", "id", "type", "label").agg(F.count("*").alias("c"))
    node_stats = per_row.groupBy("batch_id").agg(
        F.sum("c").alias("node_rows"), F.count("*").alias("distinct_rows"), F.countDistinct("id").alias("vertices"))
    parts = [
        node_stats.select("batch_id", F.lit(False).alias("committed"), "node_rows", nb.alias("link_rows"),
                          "vertices", "distinct_rows"),
        links.groupBy("batch_id").agg(F.count("*").alias("link_rows")).select(
            "batch_id", F.lit(False).alias("committed"), nb.alias("node_rows"), "link_rows",
            nb.alias("vertices"), nb.alias("distinct_rows")),
        commits.select("batch_id", F.lit(True).alias("committed"), nb.alias("node_rows"), nb.alias("link_rows"),
                       nb.alias("vertices"), nb.alias("distinct_rows")),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    z = F.lit(0).cast("bigint")
    agg = allp.groupBy("batch_id").agg(
        F.max("committed").alias("committed"),
        F.coalesce(F.sum("node_rows"), z).alias("node_rows"), F.coalesce(F.sum("link_rows"), z).alias("link_rows"),
        F.coalesce(F.sum("vertices"), z).alias("vertices"),
        (F.coalesce(F.sum("node_rows"), z) - F.coalesce(F.sum("distinct_rows"), z)).alias("duplicated_nodes"))
    status = (F.when(F.col("committed") & (F.col("node_rows") == 0) & (F.col("link_rows") == 0), "empty")
              .when(F.col("committed"), "ok").otherwise("uncommitted"))
    return agg.withColumn("status", status)


def current_window_counts(log: DataFrame) -> DataFrame:
    """Latest running total per (run, window, action) of an update-mode changelog.

    Taking the value of the largest batch id (not a sum) is what makes
    replayed batches and old versions harmless.
    """
    return (log.groupBy("run_id", "window_start", "action_type")
            .agg(F.max("window_end").alias("window_end"),
                 F.max_by("event_count", "batch_id").alias("event_count"))
            .select("run_id", "window_start", "window_end", "action_type", "event_count"))


def audit_count_log(log: DataFrame) -> DataFrame:
    """Per run and batch: rows, distinct rows, replayed rows, decreasing and conflicting keys."""
    key = ["run_id", "window_start", "action_type"]
    per_key = log.groupBy("run_id", "batch_id", "window_start", "action_type").agg(
        F.min("event_count").alias("lo"), F.max("event_count").alias("hi"),
        F.countDistinct("event_count").alias("vals"))
    earlier = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    per_key = per_key.withColumn("prev_hi", F.max("hi").over(earlier))
    flags = per_key.groupBy("run_id", "batch_id").agg(
        F.count(F.when(F.col("lo") < F.col("prev_hi"), True)).alias("decreases"),
        F.count(F.when(F.col("vals") > 1, True)).alias("conflicts"))
    rows = (log.groupBy(*log.columns).agg(F.count("*").alias("c"))
            .groupBy("run_id", "batch_id").agg(F.sum("c").alias("rows"), F.count("*").alias("distinct_rows")))
    return (rows.join(flags, ["run_id", "batch_id"])
            .select("run_id", "batch_id", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("replayed"), "decreases", "conflicts"))


def graph_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The current published graph: the newest committed snapshot, stacked."""
    return load_current_graph(graph_nodes(spark, folder), graph_links(spark, folder), snapshot_commits(spark, folder))


def graph_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between consecutive committed snapshots."""
    return snapshot_diff(graph_nodes(spark, folder), graph_links(spark, folder), snapshot_commits(spark, folder))


def snapshot_vertex_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices relabelled or retyped between consecutive committed snapshots."""
    return vertex_churn(graph_nodes(spark, folder), snapshot_commits(spark, folder))


def snapshot_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every snapshot batch."""
    return snapshot_integrity(graph_nodes(spark, folder), graph_links(spark, folder),
                              snapshot_commits(spark, folder))


def stream_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current-value table of the window-count changelog."""
    return current_window_counts(window_count_log(spark, folder))


def count_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the window-count changelog."""
    return audit_count_log(window_count_log(spark, folder))
