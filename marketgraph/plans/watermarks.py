"""What the watermark of the streaming window counts drops, and how it moves, computed over the whole log.

The event log is cut into micro-batches by arrival interval (10 minutes by
default) and the stream's watermark rules are applied batch by batch (see
:mod:`marketgraph.operators.arrivals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import arrivals as a
from marketgraph.sources.tables import market_events

# Batch k is the k-th non-empty 10-minute arrival interval; its watermark is the largest
# event time of batches <= k-2, truncated to milliseconds, minus 10 seconds.
_MODEL_SQL = """
  WITH e AS (SELECT *, epoch_us(arrival_time) // 600000000 AS iv FROM market_events),
       b AS (SELECT iv, row_number() OVER (ORDER BY iv) - 1 AS batch_id FROM (SELECT DISTINCT iv FROM e) x),
       eb AS (SELECT e.*, b.batch_id FROM e JOIN b USING (iv)),
       pb AS (SELECT batch_id, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
                     count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS no_time,
                     max(timestamp) AS bmax FROM eb GROUP BY batch_id),
       wm AS (SELECT batch_id, first_arrival, last_arrival, rows, no_time,
                     max(bmax) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS max_ts,
                     max(epoch_us(bmax)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                       AS hi FROM pb),
       wmk AS (SELECT *, hi - hi % 1000 - 10000000 AS wm_us FROM wm),
       c AS (SELECT eb.batch_id, us - ((us % 30000000) + 30000000) % 30000000 - k * 30000000 AS ws, action_type
             FROM (SELECT *, epoch_us(timestamp) AS us FROM eb WHERE timestamp IS NOT NULL) eb,
                  (SELECT 0 AS k UNION ALL SELECT 1) ks),
       cc AS (SELECT c.*, wmk.wm_us IS NULL OR c.ws + 60000000 > wmk.wm_us AS counted
              FROM c JOIN wmk USING (batch_id))
"""

STREAM_LATE_DATA_SQL = _MODEL_SQL + """
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, action_type,
         count(*) AS event_count
  FROM cc WHERE counted GROUP BY ws, action_type
"""

STREAM_WINDOW_UPDATES_SQL = _MODEL_SQL + """
  SELECT batch_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
         action_type, sum(n) OVER (PARTITION BY ws, action_type ORDER BY batch_id) AS event_count
  FROM (SELECT batch_id, ws, action_type, count(*) AS n FROM cc WHERE counted GROUP BY ALL) x
"""

WATERMARK_DROPPED_CONTRIBUTIONS_SQL = _MODEL_SQL + """
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, action_type,
         count(*) AS dropped
  FROM cc WHERE NOT counted GROUP BY ws, action_type
"""

STREAM_BATCH_PROGRESS_SQL = _MODEL_SQL + """
  SELECT batch_id, first_arrival, last_arrival, rows, no_time, max_ts,
         make_timestamp(wm_us) AS watermark FROM wmk
"""


def watermark_dropped_contributions(spark: SparkSession, folder: str, interval_s: int = a.DEFAULT_INTERVAL_S,
                                    delay_s: int = a.DEFAULT_DELAY_S) -> DataFrame:
    """Window contributions the watermark dropped as late, per window and action."""
    return a.dropped_counts(market_events(spark, folder), interval_s, delay_s)


def stream_batch_progress(spark: SparkSession, folder: str, interval_s: int = a.DEFAULT_INTERVAL_S,
                          delay_s: int = a.DEFAULT_DELAY_S) -> DataFrame:
    """Per micro-batch: rows, rows without time, arrival range, event-time high mark and watermark."""
    return a.batch_progress(market_events(spark, folder), interval_s, delay_s).drop("interval")
