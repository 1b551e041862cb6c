"""Read the project's Parquet tables from a folder.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def market_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed event log: eight event fields plus arrival_time and source_file."""
    return read_table(spark, folder, "market_events")


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing listing: file_path, file_mtime, file_size and body."""
    return read_table(spark, folder, "event_files")


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex rows of published snapshots: batch_id, id, type, label."""
    return read_table(spark, folder, "graph_nodes")


def graph_links(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows of published snapshots: batch_id, src, dst, relationship."""
    return read_table(spark, folder, "graph_links")


def snapshot_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commit markers of snapshots: batch_id, committed_at, attempt."""
    return read_table(spark, folder, "snapshot_commits")


def window_count_log(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of streamed window counts, as written in update mode."""
    return read_table(spark, folder, "window_count_log")


def category_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Plausible price band per category: category, min_price, max_price."""
    return read_table(spark, folder, "category_bands")
