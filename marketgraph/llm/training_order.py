"""Token sequences written in training order: binary shards of fixed-size records, shuffled by a keyed permutation.

Every sequence gets a global slot by a Feistel permutation of its number, so the order needs no sort key
to be stored or drawn, and the record of any slot lies at a known place of a known shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgraph.llm.common import documents, mix, pieces, stored
from marketgraph.llm.tokens import shared_encoder, vocabulary_text
from marketgraph.session import work_dir

END = 49407


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """The slots, from 0 to ``size`` - 1, of ``numbers`` of the same range; each slot belongs to one number.

    A Feistel network permutes the numbers of the next even count of bits; a result beyond ``size`` is
    permuted again until it lies within.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + r * 7_919) % (1 << 63))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, vocabulary: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, number, doc_ids, n_tokens, ids): all documents' ids, each closed by an end token, cut every ``length`` tokens.

    ``ids`` are unsigned little-endian 16-bit. The last sequence of a partition may be shorter; ``number`` counts from 0 in each ``part``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = shared_encoder(vocabulary), TaskContext.get().partitionId(), 0
        tokens, ids, ends = np.zeros(0, np.uint16), [], np.zeros(0, np.int64)

        def cut(whole: int) -> pa.RecordBatch:
            nonlocal number, tokens, ids, ends
            starts = np.arange(0, whole, length)
            stops = np.minimum(starts + length, whole)
            first, last = np.searchsorted(ends, starts, side="right"), np.searchsorted(ends, stops, side="left") + 1
            out = pa.RecordBatch.from_arrays([
                pa.array([part] * len(starts), pa.int32()), pa.array(number + np.arange(len(starts))),
                pa.array([ids[a:b] for a, b in zip(first, last)], pa.list_(pa.int64())), pa.array(stops - starts, pa.int32()),
                pa.array([tokens[a:b].astype("<u2").tobytes() for a, b in zip(starts, stops)], pa.binary())],
                ["part", "number", "doc_ids", "n_tokens", "ids"])
            number += len(starts)
            rest = int(np.searchsorted(ends, whole, side="right"))
            tokens, ids, ends = tokens[whole:], ids[rest:], ends[rest:] - whole
            return out

        for batch in pieces(batches, most=4 << 20):
            new, stops = encoder.encode(batch.column("text"))
            ends = np.concatenate([ends, len(tokens) + stops[1:] + np.arange(1, len(stops))])
            tokens = np.concatenate([tokens, np.insert(new, stops[1:], END).astype(np.uint16)])
            ids += batch.column("id").to_pylist()
            yield cut(len(tokens) // length * length)
        if len(tokens):
            yield cut(len(tokens))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "part int, number long, doc_ids array<long>, n_tokens int, ids binary")


def write_training_order(docs: DataFrame, path: str, vocabulary: str, key: int = 20_260_302, length: int = 2048,
                         shard_size: int = 4096, tasks: int = 50_000, **columns: str) -> DataFrame:
    """Write all sequences of ``docs`` as ``path``/shard-*.bin and return (slot, shard, position, doc_ids, n_tokens, ids_crc32).

    Slot s lies in shard s // ``shard_size`` at byte ``position``, in ``length`` 16-bit ids, filled up with the end token.
    All shards are there when this returns; the rows it gives are stored too. A task writes whole shards, ``tasks`` at most run,
    each shard under a name of its own and then renamed, so a task that runs again replaces it whole.
    A null text is an empty one, which gives an end token alone; repeated rows are written as often as they occur.
    ``path`` needs a file system that pyarrow can write.
    """
    made = stored(sequences(docs, vocabulary, length, **columns), "sequences")
    parts = made.groupBy("part").agg(F.max("number").alias("last"))  # a row for each partition
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum(F.col("last") + 1).over(order), F.lit(0)).alias("before"))
    total = made.count()
    stride = 2 * length

    @F.pandas_udf("long")
    def slot(numbers):
        import pandas as pd
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(path)
        shard, out = None, None

        def name(x: int) -> str:
            return f"{folder}/shard-{x:08d}.bin"

        draft = f".{TaskContext.get().taskAttemptId()}"

        def close() -> None:
            out.close()
            where.move(name(shard) + draft, name(shard))

        for batch in batches:
            crcs = []
            for own, ids in zip(batch.column("shard").to_pylist(), batch.column("ids").to_pylist()):
                if own != shard:
                    if out:
                        close()
                    shard, out = own, where.open_output_stream(name(own) + draft)
                out.write(ids + END.to_bytes(2, "little") * (length - len(ids) // 2))
                crcs.append(zlib.crc32(ids))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("slot", "shard")], pc.multiply(
                pc.subtract(batch.column("slot"), pc.multiply(batch.column("shard"), shard_size)), stride),
                batch.column("doc_ids"), batch.column("n_tokens"), pa.array(crcs, pa.int64())],
                ["slot", "shard", "position", "doc_ids", "n_tokens", "ids_crc32"])
        if out:
            close()

    where, folder = fs.FileSystem.from_uri(path)
    where.create_dir(folder, recursive=True)
    placed = made.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    placed = placed.withColumn("shard", F.expr(f"slot div {shard_size}")).select("slot", "shard", "doc_ids", "n_tokens", "ids")
    shards = max(1, -(-total // shard_size))
    tasks = min(shards, tasks)
    written = (placed.repartitionById(tasks, F.expr(f"cast(shard * {tasks} div {shards} AS int)")).sortWithinPartitions("slot")
               .mapInArrow(write, "slot long, shard long, position long, doc_ids array<long>, n_tokens int, ids_crc32 long"))
    return stored(written, "training-order-index")


def read_training_order(path: str, first: int, count: int, length: int = 2048, shard_size: int = 4096) -> np.ndarray:
    """``count`` records from slot ``first`` on, a row each: what a run that stopped before ``first`` goes on with."""
    where, folder = fs.FileSystem.from_uri(path)
    out = []
    while count > 0:
        shard, at = divmod(first, shard_size)
        here = min(count, shard_size - at)
        with where.open_input_file(f"{folder}/shard-{shard:08d}.bin") as f:
            f.seek(at * 2 * length)
            out.append(np.frombuffer(f.read(here * 2 * length), "<u2").reshape(-1, length))
        if len(out[-1]) < here:
            break
        first, count = first + here, count - here
    return np.concatenate(out) if out else np.zeros((0, length), np.uint16)


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens written to binary shards in training order: where each sequence lies and what it holds."""
    return write_training_order(documents(spark, folder), work_dir(spark, "training-order"), vocabulary_text())
