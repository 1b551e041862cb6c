"""Structured Streaming jobs on the event stream.

Every job reads a streaming DataFrame of events and keeps its progress in its
own checkpoint folder, so a stopped or failed job resumes where it left off:
no input is lost or counted twice.  Sinks are idempotent per batch id: a
``foreachBatch`` writer overwrites the folder of its batch id, so a batch
that is replayed after a failure rewrites the same rows.

* :class:`ActivityCounts`  watermarked sliding-window counts per action,
  kept in a table that shows every batch as soon as it ends.
* :class:`GraphSnapshots`  the property graph of each micro-batch alone,
  published as a committed CSV snapshot.
* :class:`EdgeWeights`, :class:`PurchasesByCategory`  running aggregates
  kept in Spark's state store and in a table.
* :class:`VertexTable`  a cumulative vertex table: each batch's vertices
  replace the rows of the ids they contain.
* :class:`LandedEvents`  the events of landed JSON files, and the lines that
  hold none.
* :class:`Application`  counts and graph side by side, started with one call.
* :class:`EventDedup`  drops repeated deliveries of an event that are read
  within some time of the first.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.functions.events import EVENT_FIELDS, EVENT_SCHEMA, PURCHASE
from marketgraph.operators import graph as g
from marketgraph.operators.windows import DEFAULT_SIZE_S, DEFAULT_SLIDE_S, flatten_window, grouped_window_counts
from marketgraph.sources.graph_csv import SnapshotStore
from marketgraph.sources.json_files import line_events
from marketgraph.streaming.tables import BatchLog, FoldedTable

DEFAULT_DELAY_S = 10
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def read_event_lines(spark: SparkSession, path: str, max_files: int = 10, options: dict | None = None) -> DataFrame:
    """Stream the events of new JSON files under ``path``, at most ``max_files`` files per trigger.

    Each line is a record: an object gives one row, an array of objects one row per element, any other line a row of nulls. Missing
    and mistyped fields are null. Text timestamps without an offset are UTC. ``file_path`` is the file each row came from, ``bad_line`` the
    exact line of a row without any usable field. A byte-order mark at the start of a file is skipped.
    """
    reader = spark.readStream.format("text").option("maxFilesPerTrigger", max_files).options(**(options or {}))
    return line_events(reader.load(path).select("value", F.col("_metadata.file_path").alias("file_path")))


def read_event_files(spark: SparkSession, path: str, fmt: str = "json", max_files: int = 10,
                     schema=EVENT_SCHEMA, options: dict | None = None) -> DataFrame:
    """Stream new event files under ``path`` with a fixed schema, at most ``max_files`` per trigger.

    JSON is read as by :func:`read_event_lines`. ``file_path`` is the file each row came from.
    """
    if fmt == "json":
        return read_event_lines(spark, path, max_files, options).drop("bad_line")
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files).options(**(options or {}))
    return reader.load(path).withColumn("file_path", F.col("_metadata.file_path"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Each batch saves what it changed; counting the keys would look up every one that is written.
ROCKSDB_CONF = {"changelogCheckpointing.enabled": "true", "trackTotalNumberOfRows": "false"}


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]):
    """Temporarily set what a new query is created with; the query keeps it."""
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _state_partitions(spark: SparkSession, n: int | None, rocksdb: bool = False):
    """Temporarily set what a new stateful query is created with: state partitions and store.

    Both settings are recorded in the query's checkpoint, so a restart keeps them.
    RocksDB keeps large state (every edge or key ever seen) off the JVM heap, and a batch costs what
    it changes; the store on the heap copies all of its state for each batch.
    """
    conf = {}
    if n is not None:
        conf["spark.sql.shuffle.partitions"] = str(n)
    if rocksdb:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        conf |= {f"spark.sql.streaming.stateStore.rocksdb.{k}": v for k, v in ROCKSDB_CONF.items()}
    return _settings(spark, conf)


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict, mode: str, name: str | None,
           state_partitions: int | None, rocksdb: bool = False) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        w = w.queryName(name)
    with _state_partitions(df.sparkSession, state_partitions, rocksdb):
        return w.start()


class ActivityCounts:
    """Sliding-window action counts with an event-time watermark.

    Late contributions (to windows that end at or before the watermark) are
    dropped and closed windows leave the state store.  Each trigger writes
    the new running total of every (window, action) it changed to the
    counts table under ``root``, see :class:`FoldedTable`.  With ``progress``, the size of
    the table is recorded after each batch.
    """

    def __init__(self, root: str, size_s: int = DEFAULT_SIZE_S, slide_s: int = DEFAULT_SLIDE_S,
                 delay_s: int = DEFAULT_DELAY_S, run_id: str | None = None, fold_every: int = 20, progress: bool = False):
        self.root = root.rstrip("/")
        self.table = FoldedTable(self.root, ["window_start", "window_end", "action_type"],
                                 "window_start timestamp, window_end timestamp, action_type string, event_count bigint, run_id string", fold_every)
        self.sizes = BatchLog(f"{self.root}/sizes", "table_rows bigint, counted bigint") if progress else None
        self.size_s, self.slide_s, self.delay_s = size_s, slide_s, delay_s
        self.run_id = run_id or uuid.uuid4().hex[:16]

    def counts(self, events: DataFrame) -> DataFrame:
        """The stateful aggregation, before any sink."""
        timed = events.select("timestamp", "action_type").withWatermark("timestamp", f"{self.delay_s} seconds")
        return grouped_window_counts(timed, self.size_s, self.slide_s)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(flatten_window(df).withColumn("run_id", F.lit(self.run_id)), batch_id)
        if self.sizes:
            size = F.count(F.lit(1)).alias("table_rows"), F.coalesce(F.sum("event_count"), F.lit(0)).alias("counted")
            self.sizes.write(self.table.current(df.sparkSession, batch_id).agg(*size), batch_id)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
              name: str | None = None, state_partitions: int | None = None,
              rocksdb: bool = False) -> StreamingQuery:
        return _start(self.counts(events), self, checkpoint, trigger, "update", name, state_partitions, rocksdb)

    def changelog(self, spark: SparkSession) -> DataFrame:
        """Every emitted row: batch_id, window_start, window_end, action_type, event_count, run_id."""
        return self.table.changes.read(spark)

    def current(self, spark: SparkSession) -> DataFrame:
        """Counts table: the latest running total per (window, action).

        A root belongs to one checkpoint, so batch ids go on after a restart whichever run wrote them.
        """
        return self.table.current(spark).select("window_start", "window_end", "action_type", "event_count")

    def progress(self, spark: SparkSession) -> DataFrame:
        """(batch_id, table_rows, counted): rows and total of the counts table after each batch."""
        return self.sizes.read(spark).select("batch_id", "table_rows", "counted")

    def register(self, spark: SparkSession, name: str = "action_counts") -> DataFrame:
        """Expose the counts table as a temporary view ``name`` for SQL users, before its first batch too.

        Each batch that this object writes shows in the view as soon as it ends.
        """
        return self.table.register(spark, name)


class GraphSnapshots:
    """Publishes the property graph of every non-empty micro-batch as a committed CSV snapshot.

    An empty batch publishes nothing, so the previous snapshot stays current;
    a batch of malformed records (all-null rows) is not empty and publishes an
    empty graph.  Late events are included: no watermark applies.  The size of each
    published graph is kept when the graph itself has been replaced.
    """

    def __init__(self, root: str, keep: int = 3):
        self.root = root.rstrip("/")
        self.sizes = BatchLog(f"{self.root}/sizes", "vertices bigint, edges bigint")
        self.keep = keep
        self._store: SnapshotStore | None = None

    def store(self, spark: SparkSession) -> SnapshotStore:
        if self._store is None:
            self._store = SnapshotStore(spark, self.root, self.keep)
        return self._store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store(batch.sparkSession)
        if store.is_committed(batch_id):
            return
        batch = batch.select(*g.GRAPH_FIELDS).persist()
        try:
            if batch.isEmpty():
                return
            vertices, edges = g.property_graph(batch)
            counts = Observation(), Observation()
            rows = F.count(F.lit(1)).alias("rows")
            observed = vertices.observe(counts[0], rows), edges.observe(counts[1], rows)
            store.publish(batch_id, *observed, before_commit=lambda: self.sizes.write(batch.sparkSession.range(1, numPartitions=1).select(
                *[F.lit(c.get["rows"]).cast("bigint").alias(name) for c, name in zip(counts, ("vertices", "edges"))]), batch_id))
        finally:
            batch.unpersist()

    def start(self, events: DataFrame, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
              name: str | None = None) -> StreamingQuery:
        # A batch is in memory for seconds only: packing it costs more than it saves.
        with _settings(events.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}):
            return _start(events, self, checkpoint, trigger, "append", name, None)


class _KeyedAggregate:
    """A running aggregate in the state store, whose changed rows each batch takes into a table."""

    key: list[str] = []
    columns = ""
    large_state = False

    def __init__(self, root: str, fold_every: int = 20):
        self.root = root.rstrip("/")
        self.table = FoldedTable(self.root, self.key, self.columns, fold_every)

    def aggregate(self, events: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(self, events: DataFrame, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
              name: str | None = None, state_partitions: int | None = None,
              rocksdb: bool | None = None) -> StreamingQuery:
        rocksdb = self.large_state if rocksdb is None else rocksdb
        return _start(self.aggregate(events), self.table.write, checkpoint, trigger, "update", name, state_partitions, rocksdb)

    def changelog(self, spark: SparkSession) -> DataFrame:
        return self.table.changes.read(spark)


class EdgeWeights(_KeyedAggregate):
    """Interaction edge weights accumulated over the whole stream. Every edge stays in the state, which is in RocksDB by default."""

    key = ["src", "dst", "relationship"]
    columns = "src string, dst string, relationship string, weight bigint"
    large_state = True

    def aggregate(self, events: DataFrame) -> DataFrame:
        return g.interaction_edges(events).groupBy(*self.key).agg(F.count("*").alias("weight"))

    def current(self, spark: SparkSession) -> DataFrame:
        """src, dst, relationship, weight and the last batch that changed the edge."""
        return self.table.current(spark).withColumnRenamed("batch_id", "last_batch")


class PurchasesByCategory(_KeyedAggregate):
    """Running purchase counts per category over the whole stream."""

    key = ["product_cat"]
    columns = "product_cat string, achats bigint"

    def aggregate(self, events: DataFrame) -> DataFrame:
        buys = events.where((F.col("action_type") == PURCHASE) & F.col("product_cat").isNotNull())
        return buys.groupBy("product_cat").agg(F.count("*").alias("achats"))

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark).drop("batch_id")


class VertexTable:
    """A cumulative vertex table across micro-batches.

    Each batch's vertices (one per id, chosen as in the graph) replace the rows of the ids that they
    contain. Rewriting a replayed batch changes nothing.
    """

    def __init__(self, root: str, fold_every: int = 20):
        self.root = root.rstrip("/")
        self.table = FoldedTable(self.root, ["id"], "id string, type string, label string", fold_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(g.graph_vertices(batch), batch_id)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
              name: str | None = None) -> StreamingQuery:
        return _start(events, self, checkpoint, trigger, "append", name, None)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark)


class EventDedup:
    """Drops repeated deliveries of an event, keeping dedup state only within a watermark.

    Two rows are the same event when the eight event fields are equal (nulls
    equal).  The watermark runs on the time at which the stream reads a row, so
    no row is ever late: neither an event time hours in the future nor a
    backlog file makes an event that was never seen disappear.  An event's
    state is kept for ``delay_s`` after it was read; a copy read within that
    time is dropped.  As that is nearly every event, the state is in RocksDB by default.
    """

    def __init__(self, delay_s: int = 6 * 3600):
        self.delay_s = delay_s

    def deduplicate(self, events: DataFrame) -> DataFrame:
        return (events.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", f"{self.delay_s} seconds")
                .dropDuplicatesWithinWatermark(EVENT_FIELDS).drop("_read_at"))

    def start(self, events: DataFrame, path: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
              name: str | None = None, state_partitions: int | None = None,
              rocksdb: bool = True) -> StreamingQuery:
        w = (self.deduplicate(events).writeStream.outputMode("append").format("parquet")
             .option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger))
        if name:
            w = w.queryName(name)
        with _state_partitions(events.sparkSession, state_partitions, rocksdb):
            return w.start()


class LandedEvents:
    """Takes the events of landed files into a table, and lines without any usable field into another.

    Both tables are written by the same pass over a batch, which a replay writes anew, so no event and no bad line is there twice.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        event = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
        self.table = BatchLog(f"{self.root}/events", f"{event}, file_path string, bad_line string, bad boolean")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Bad lines lie in a folder of their own, so neither table reads the other's files.
        batch.withColumn("bad", F.col("bad_line").isNotNull()).write.mode("overwrite").partitionBy("bad").parquet(
            f"{self.table.root}/batch_id={batch_id}")

    def start(self, lines: DataFrame, checkpoint: str, trigger: dict = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
        """``lines`` as :func:`read_event_lines` gives them."""
        return _start(lines, self, checkpoint, trigger, "append", name, None)

    def events(self, spark: SparkSession) -> DataFrame:
        """Every row of every batch, those of nulls too: the event fields, file_path and batch_id."""
        return self.table.read(spark).select(*EVENT_FIELDS, "file_path", "batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """(batch_id, file_path, line) of every line without a usable field, so that its file can be sent again."""
        return self.table.read(spark).where("bad").select("batch_id", "file_path", F.col("bad_line").alias("line"))


class Application:
    """The counting and the graph query side by side on one source of events, each with a checkpoint of its own.

    Started again with the same folders, both go on where they stopped. While they run, the counts are the view ``view`` and the newest graph
    is ``graph.store(spark).load()``.
    """

    def __init__(self, root: str, checkpoints: str, view: str = "action_counts", **counts):
        self.checkpoints, self.view = checkpoints.rstrip("/"), view
        self.counts, self.graph = ActivityCounts(f"{root}/activity_counts", **counts), GraphSnapshots(f"{root}/graph_snapshots")
        self.queries: tuple[StreamingQuery, ...] = ()

    def start(self, events: DataFrame, trigger: dict = DEFAULT_TRIGGER, state_partitions: int | None = None) -> Application:
        """Start both queries; the counts can be queried at once."""
        self.counts.register(events.sparkSession, self.view)
        self.queries = (self.counts.start(events, f"{self.checkpoints}/counts", trigger, state_partitions=state_partitions),
                        self.graph.start(events, f"{self.checkpoints}/graph", trigger))
        return self

    def await_end(self, poll_s: float = 1.0) -> None:
        """Wait until either query ends, then end the other: after a failure at once, otherwise when it has taken in what is there now."""
        while all(q.isActive for q in self.queries):
            time.sleep(poll_s)
        failed = [q.exception() for q in self.queries if q.exception() is not None]
        for q in self.queries:
            if q.isActive and not failed:
                q.processAllAvailable()
            q.stop()
        failed = failed or [q.exception() for q in self.queries if q.exception() is not None]
        if failed:
            raise RuntimeError(f"a streaming query failed: {failed[0]}")

    def report(self, spark: SparkSession) -> DataFrame:
        """(batch_id, window_updates, vertices, edges): what each batch changed in the counts, and the size of its graph."""
        updates = self.counts.changelog(spark).groupBy("batch_id").agg(F.count(F.lit(1)).alias("window_updates"))
        found = updates.join(self.graph.sizes.read(spark), "batch_id", "full")
        return found.select("batch_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("window_updates", "vertices", "edges")])


def start_pipeline(spark: SparkSession, landing: str, root: str, checkpoints: str, trigger: dict = DEFAULT_TRIGGER,
                   view: str = "action_counts") -> tuple[StreamingQuery, ...]:
    """Start the :class:`Application` over a landing folder of JSON files; returns its two queries."""
    return Application(root, checkpoints, view).start(read_event_files(spark, landing), trigger).queries


def run_to_completion(spark: SparkSession, *queries: StreamingQuery, poll_s: int = 5) -> None:
    """Wait until every query has finished; the first failure stops all of them and is raised.

    Only the given queries are checked: termination of other queries of the
    session wakes the wait but does not stop these.
    """
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
            if not any(q.isActive for q in queries):
                return
            spark.streams.resetTerminated()
            try:
                spark.streams.awaitAnyTermination(poll_s)
            except Exception:
                pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
