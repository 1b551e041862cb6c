"""Graph snapshots as headered UTF-8 CSV with commit markers.

Layout under a snapshot root::

    batch=<id>/vertices/part-*.csv   id,type,label
    batch=<id>/edges/part-*.csv      src,dst,relationship
    _commits/<id>                    written after both tables

A snapshot is published only once its marker exists, so a reader never sees
half of a snapshot or a vertex table paired with another batch's edges.
Publishing a batch id that is already committed does nothing, which makes a
replayed micro-batch harmless.  Readers take the highest committed id.

CSV dialect: a quote inside a quoted value is written twice,
values keep leading and trailing spaces, and readers parse quoted newlines.
Every value survives a round trip except that an empty string reads back as
null, as in common CSV tools.  All columns are read as strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERTEX_CSV_SCHEMA = "id string, type string, label string"
EDGE_CSV_SCHEMA = "src string, dst string, relationship string"

CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered UTF-8 CSV dataset at ``path``, replacing what is there."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` with an all-string ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


class Files:
    """Minimal Hadoop file system access (works for local paths, HDFS and object stores)."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self._jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(self._conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return self.fs.exists(self.path(*parts))

    def touch(self, *parts: str, text: str = "") -> None:
        out = self.fs.create(self.path(*parts), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def modified_ms(self, uri: str) -> int:
        """When the file at ``uri``, as Spark's readers name it, was last changed."""
        return self.fs.getFileStatus(self._jvm.org.apache.hadoop.fs.Path(self._jvm.java.net.URI(uri))).getModificationTime()

    def delete(self, *parts: str) -> None:
        self.fs.delete(self.path(*parts), True)


class SnapshotStore:
    """Committed graph snapshots under one root folder, one per batch id.

    ``keep`` bounds how many snapshots published by this store object stay on
    storage; older ones it published are removed after a newer commit.
    Snapshots found from earlier runs are never removed.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._fs = Files(spark, self.root)
        self._published: list[int] = []

    def committed_ids(self) -> list[int]:
        return sorted(int(n) for n in self._fs.list_names("_commits") if n.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists("_commits", str(batch_id))

    def publish(self, batch_id: int, vertices: DataFrame, edges: DataFrame, before_commit: Callable[[], None] = lambda: None) -> bool:
        """Write both tables of ``batch_id`` and commit them; False when already committed."""
        if self.is_committed(batch_id):
            return False
        write_csv(vertices.select("id", "type", "label"), f"{self.root}/batch={batch_id}/vertices")
        write_csv(edges.select("src", "dst", "relationship"), f"{self.root}/batch={batch_id}/edges")
        before_commit()
        self._fs.touch("_commits", str(batch_id), text=str(batch_id))
        self._published.append(batch_id)
        self._prune()
        return True

    def _prune(self) -> None:
        while len(self._published) > self.keep:
            old = self._published.pop(0)
            self._fs.delete("_commits", str(old))
            self._fs.delete(f"batch={old}")

    def current_id(self) -> int | None:
        ids = self.committed_ids()
        return ids[-1] if ids else None

    def load(self, batch_id: int | None = None) -> tuple[DataFrame, DataFrame] | None:
        """(vertices, edges) of ``batch_id`` or of the newest committed snapshot; None if none."""
        if batch_id is None:
            batch_id = self.current_id()
        if batch_id is None or not self.is_committed(batch_id):
            return None
        base = f"{self.root}/batch={batch_id}"
        return (read_csv(self.spark, f"{base}/vertices", VERTEX_CSV_SCHEMA),
                read_csv(self.spark, f"{base}/edges", EDGE_CSV_SCHEMA))
