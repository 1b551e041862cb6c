"""Event-time window aggregations.

Sliding windows use Spark's ``window`` expression: half-open ``[start, end)``
intervals aligned to the epoch, so with a 60 s size and a 30 s slide every
event falls in two windows.  Spark expands each row into its windows inside
the scan stage and aggregates partially before the shuffle, so the shuffle
carries at most one row per (window, group) and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SIZE_S = 60
DEFAULT_SLIDE_S = 30


def window_column(size_s: int = DEFAULT_SIZE_S, slide_s: int | None = DEFAULT_SLIDE_S, ts: str = "timestamp") -> Column:
    """The window struct of ``ts``; tumbling when ``slide_s`` is None or equals the size."""
    if slide_s is None or slide_s == size_s:
        return F.window(ts, f"{size_s} seconds")
    if size_s % slide_s:
        raise ValueError("the slide must divide the window size")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct column by window_start and window_end."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest)


def grouped_window_counts(df: DataFrame, size_s: int = DEFAULT_SIZE_S, slide_s: int | None = DEFAULT_SLIDE_S,
                          key: str = "action_type") -> DataFrame:
    """``count(*)`` as event_count per (window, key); works on batch and streaming input."""
    return (df.groupBy(window_column(size_s, slide_s).alias("window"), F.col(key))
            .agg(F.count("*").alias("event_count")))


def window_action_counts(events: DataFrame, size_s: int = DEFAULT_SIZE_S,
                         slide_s: int | None = DEFAULT_SLIDE_S) -> DataFrame:
    """Events per action in sliding windows over the whole history (nothing is late)."""
    timed = events.where(F.col("timestamp").isNotNull()).select("timestamp", "action_type")
    return flatten_window(grouped_window_counts(timed, size_s, slide_s))


def window_distinct_users(events: DataFrame, size_s: int = DEFAULT_SIZE_S,
                          slide_s: int | None = DEFAULT_SLIDE_S) -> DataFrame:
    """Distinct users per (window, action).

    Spark plans the distinct count in two aggregation phases (first on
    window, action and user), so a hot user is reduced map-side.
    """
    timed = (events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
             .select("timestamp", "action_type", "user_id"))
    agg = (timed.groupBy(window_column(size_s, slide_s).alias("window"), F.col("action_type"))
           .agg(F.countDistinct("user_id").alias("users")))
    return flatten_window(agg)
