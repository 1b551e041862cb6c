"""Per-user timelines: activity sessions and city validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators.sequences import label_runs, sessions
from marketgraph.sources.tables import market_events

USER_SESSIONS_SQL = """
  WITH r AS (SELECT user_id, timestamp, product_id, action_type FROM market_events
             WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
       f AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                             OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000
                            THEN 1 ELSE 0 END AS s
             FROM r WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
       g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp, s DESC
                                    ROWS UNBOUNDED PRECEDING) AS sid FROM f)
  SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
         count(DISTINCT product_id) AS products, count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases
  FROM g GROUP BY user_id, sid
"""

USER_CITY_HISTORY_SQL = """
  WITH r AS (SELECT user_id, user_city, timestamp FROM market_events
             WHERE user_id IS NOT NULL AND user_city IS NOT NULL AND timestamp IS NOT NULL),
       f AS (SELECT *, CASE WHEN lag(user_city) OVER w IS DISTINCT FROM user_city THEN 1 ELSE 0 END AS s
             FROM r WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, user_city)),
       g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp, user_city, s DESC
                                    ROWS UNBOUNDED PRECEDING) AS rid FROM f),
       runs AS (SELECT user_id, rid, min(user_city) AS user_city, min(timestamp) AS valid_from,
                       count(*) AS events FROM g GROUP BY user_id, rid)
  SELECT user_id, user_city, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY rid) AS valid_to, events
  FROM runs
"""


def user_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Each user's activity split at gaps longer than 30 minutes."""
    return sessions(market_events(spark, folder), gap_s)


def user_city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's city as validity intervals, consecutive events in one city merged."""
    runs = label_runs(market_events(spark, folder), "user_id", "timestamp", "user_city")
    return runs.select("user_id", "user_city", "valid_from", "valid_to", "events")
