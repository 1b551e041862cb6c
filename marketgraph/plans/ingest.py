"""Loading landed JSON event files into typed tables.

The batch scan, the incremental ingest job and the quarantine list share one
parser (see :mod:`marketgraph.sources.json_files`).  The ingest job is
idempotent: every run writes its rows under its own run folder and records the
files it handled in a file log last; readers only see runs present in the log,
and a new run only takes files the log does not hold yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import EVENT_FIELDS
from marketgraph.session import work_dir
from marketgraph.sources import json_files as jf
from marketgraph.sources.tables import event_files

LANDING_FILE_STATS_SQL = r"""
  SELECT date_trunc('hour', file_mtime) AS hour, count(*) AS files, sum(file_size) AS bytes,
         count(*) FILTER (WHERE body IS NULL) AS unreadable,
         count(*) FILTER (WHERE body IS NOT NULL AND NOT regexp_matches(body, '[^ \t\n\x0B\f\r]')) AS empty,
         coalesce(sum(CASE WHEN body IS NULL THEN 0 ELSE
           len(list_filter(regexp_split_to_array(body, '\r\n|\r|\n'),
                           lambda s: regexp_matches(s, '[^ \t\n\x0B\f\r]'))) END), 0) AS lines
  FROM event_files GROUP BY 1
"""


def scan_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the files that hold exactly one JSON object, with file_path and file_mtime."""
    return jf.accepted_events(event_files(spark, folder), single_object_only=True)


def event_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every accepted file (one object or JSON Lines of objects), ingested into a table and read back."""
    target = work_dir(spark, "ingested-events")
    if ingest_event_files(spark, event_files(spark, folder), target) is None:
        return jf.accepted_events(event_files(spark, folder))  # no files: no rows
    return read_ingested(spark, target)


def event_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files that cannot be loaded, with the reason."""
    return jf.quarantined_files(event_files(spark, folder))


def event_file_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Events saved from files that ingest rejects whole, added to a table and read back.

    The files of which anything was lost, to be sent again, are in that table's ``quarantine``.
    """
    target, columns = work_dir(spark, "recovered-events"), ["file_path", *EVENT_FIELDS]
    if ingest_event_files(spark, event_files(spark, folder), target, jf.recovered_files) is None:
        return jf.typed_rows(jf.recovered_files(event_files(spark, folder))).select(*columns)  # no files: no rows
    return read_ingested(spark, target).select(*columns)


def landed_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and value types the landed files hold, how often, and since when: shows a changed producer."""
    return jf.field_types(event_files(spark, folder))


def landing_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, unreadable and empty files and non-blank lines per landing hour."""
    return jf.landing_stats(event_files(spark, folder))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed_file_log(spark: SparkSession, target: str) -> DataFrame | None:
    """The files already handled by committed ingest runs (file_path, run_id), if any."""
    log = f"{target}/files"
    return spark.read.parquet(log) if _exists(spark, log) else None


def ingest_event_files(spark: SparkSession, files: DataFrame, target: str,
                       parse: Callable[[DataFrame], DataFrame] = jf.parsed_files) -> str | None:
    """Ingest the files not yet handled into ``target``; returns the run id, or None if nothing was new.

    ``parse`` adds the objects of each file and the reason why it is not, or not all, taken.
    Writes their rows to ``target/events/run_id=<id>``, files with a reason to
    ``target/quarantine/run_id=<id>`` and, last, the handled paths to
    ``target/files``.  A run that stops before its log write leaves no trace
    readers can see, and the next run takes its files again.
    """
    done = committed_file_log(spark, target)
    new = files if done is None else files.join(done.select("file_path"), "file_path", "left_anti")
    run_id = f"run-{uuid.uuid4().hex[:16]}"  # never read back as a number
    staged = work_dir(spark, "parsed-files")  # parsed once; each table reads only the columns it needs, in parts of bounded size
    parse(new.select("file_path", "file_mtime", "file_size", "body")).drop("body").write.option("parquet.block.size", 32 << 20).parquet(staged)
    parsed = spark.read.parquet(staged)
    if parsed.isEmpty():
        return None
    jf.typed_rows(parsed).write.mode("overwrite").parquet(f"{target}/events/run_id={run_id}")
    (parsed.where(F.col("parsed.reason").isNotNull())
     .select("file_path", "file_mtime", "file_size", F.col("parsed.reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{target}/quarantine/run_id={run_id}"))
    (parsed.select("file_path", F.lit(run_id).alias("run_id"))
     .write.mode("append").parquet(f"{target}/files"))
    return run_id


def read_ingested(spark: SparkSession, target: str, table: str = "events") -> DataFrame:
    """Rows of committed ingest runs from ``target/<table>`` (events or quarantine)."""
    data = spark.read.parquet(f"{target}/{table}")
    runs = committed_file_log(spark, target).select("run_id").distinct()
    return data.join(runs, "run_id", "left_semi").drop("run_id")
