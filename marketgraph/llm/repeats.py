"""Passages that occur in more than one place, found through minimisers.

A text is a row of elements, bytes or words. A window is ``width`` consecutive elements; its minimiser is the
least hash of the shorter grams in it. Equal windows have equal minimisers, so each minimiser has a bucket of its own, to
which consecutive windows that share it travel as one string. Only minimisers that occur twice are followed up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketgraph.llm.common import hash_sequences, pieces, ragged, steps, stored, whole_groups, window_least, with_group


@dataclass(frozen=True)
class Elements:
    """How texts fall into elements, and what makes a window count as repeated.

    ``codes`` gives a number for each element of all texts and where each text begins and ends; ``parts`` the values of
    ranges of elements as one array of strings; ``settle``, for the strings of whole buckets, their keys, the ids of their
    texts, where in those they start and how many windows each has, whether each window is repeated.
    """

    width: int
    gram: int
    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    parts: Callable[[pa.Array, np.ndarray, np.ndarray], pa.Array]
    settle: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    other_text: bool  # the other occurrence must be in another text
    first_stays: bool = False  # within texts as well, only windows found earlier too count


def runs(codes: np.ndarray, ends: np.ndarray, width: int, gram: int, most: int = 256) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows and minimiser of each run of at most ``most`` windows that share one.

    Last, whether the minimiser occurs twice within the run, so that windows of the run may equal each other.
    """
    count = np.maximum(np.diff(ends) - width + 1, 0)
    if not count.sum():
        return (*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, bool))
    grams = hash_sequences(codes, gram)
    place = ragged(ends[:-1], count)
    least = window_least(grams, width - gram + 1)[place]
    text, start, leaves = np.repeat(np.arange(len(count)), count), steps(count), grams[place] == least
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (start[1:] == 0)]))
    size = np.diff(first, append=len(least))
    cuts = -(-size // most)  # counted from where a run begins, so that equal passages are cut alike wherever they lie
    first = np.repeat(first, cuts) + steps(cuts) * most
    size = np.diff(first, append=len(least))
    leaves[first + size - 1] = False  # where the minimiser leaves the window and the next one has it still
    return text[first], start[first], size, least[first].view(np.int64), np.logical_or.reduceat(leaves, first)


def spans(start: np.ndarray, count: np.ndarray, hit: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of hit windows, as row, first element and end. ``hit`` has all rows' windows, of which each row has ``count``."""
    row = np.repeat(np.arange(len(count)), count)
    place = np.repeat(start, count) + steps(count)
    row, place = row[hit], place[hit]
    if not len(row):
        return row, place, place
    first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 1)]))
    last = np.append(first[1:], len(row)) - 1
    return row[first], place[first], place[last] + width


def identity(id_col: str, text_col: str) -> Column:
    """The id as a number; texts without one come after all others."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64(text_col), F.lit(1 << 61)))


def repeated_spans(docs: DataFrame, kind: Elements, bucket: int = 20_000) -> DataFrame:
    """(id, spans): for each text with repeated windows, the stretches (start, stop) that they cover. ``docs`` has id and text.

    A bucket is settled in one task. One with over ``bucket`` strings would not fit there; its windows are
    counted one by one in Spark instead, by 128-bit hashes, which no group size can overload. Pass the table to
    :func:`without` as it is passed here: both then read the same shuffled texts.
    """
    width = kind.width

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40  # tells repeated rows apart
        for batch in pieces(batches, most=1 << 20):
            text, start, count, key, twice = runs(*kind.codes(batch.column("text")), width, kind.gram)
            run = np.stack([batch.column("id").to_numpy()[text], at + np.arange(len(text)), start, count, twice], 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(key), pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * 5), pa.array(run.ravel()))], ["key", "run"])
            at += len(text)

    # Both sides of the join have the same two columns, so the runs are found and shuffled once.
    found = docs.mapInArrow(find, "key long, run array<long>")
    ids, row, start, count, twice = (F.get("one.run", F.lit(i)) for i in range(5))
    differs = ids != F.get("two.run", F.lit(0)) if kind.other_text else (row != F.get("two.run", F.lit(1))) | (twice == 1)
    met = found.alias("one").join(found.alias("two"), (F.col("one.key") == F.col("two.key")) & differs, "left_semi").select(
        "key", ids.alias("id"), start.cast("int").alias("start"), count.cast("int").alias("n"))
    met = stored(met, "repeated-minimisers")
    sizes = met.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > bucket)
    large = stored(sizes.select("key"), "large-buckets")

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=1 << 20):
            lists = batch.column("runs")
            inner = lists.flatten()
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            start, count = (inner.field(c).to_numpy() for c in ("start", "n"))
            yield pa.RecordBatch.from_arrays([
                inner.field("key"), batch.column("id").take(pa.array(text)), inner.field("start"), inner.field("n"),
                kind.parts(batch.column("text"), text, np.stack([start, start + count + width - 1], 1))], ["key", "id", "start", "n", "string"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", "string", 4 << 20):
            table = table.combine_chunks()
            count, start, ids = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "start", "id"))
            hit = kind.settle(table.column("string").chunk(0), table.column("key").to_numpy(), ids, start, count)
            row, first, stop = spans(start, count, hit, width)
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(first.astype(np.int32)), pa.array(stop.astype(np.int32))], ["id", "start", "stop"])

    def with_runs(own: DataFrame) -> DataFrame:
        return docs.join(own.groupBy("id").agg(F.collect_list(F.struct("key", "start", "n")).alias("runs")), "id")

    cut = "id long, start int, stop int"
    small = met.join(large, "key", "left_anti")
    covered = (with_runs(small).mapInArrow(strings, "key long, id long, start int, n int, string binary")
               .repartition("key").sortWithinPartitions("key").mapInArrow(settle, cut))

    if not large.isEmpty():
        def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, most=1 << 20):
                codes, ends = kind.codes(batch.column("text"))
                lists = batch.column("runs")
                inner, text = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                start, count = (inner.field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                place = ragged(ends[text] + start, count)
                one, two = hash_sequences(codes, width), hash_sequences(codes ^ np.uint64(0xA5A5A5A55A5A5A5A), width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(one[place].view(np.int64)), pa.array(two[place].view(np.int64)),
                    batch.column("id").take(pa.array(np.repeat(text, count))), pa.array(ragged(start, count).astype(np.int32))], ["one", "two", "id", "start"])

        single = stored(with_runs(met.join(large, "key", "left_semi")).mapInArrow(windows, "one long, two long, id long, start int"), "windows")
        grouped = with_group(single, ["one", "two"], F.struct("id", "start"), {"first": F.min(F.struct("id", "start")), "size": F.count(F.lit(1))},
                             {"first": lambda n: F.min(n), "size": lambda n: F.sum(n)})
        later = F.struct("id", "start") > F.col("first") if kind.first_stays else F.col("size") > 1
        again = grouped.where(F.col("id") > F.col("first.id") if kind.other_text else later)
        covered = covered.unionByName(again.select("id", "start", (F.col("start") + width).cast("int").alias("stop")))
    return covered.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def without(docs: DataFrame, found: DataFrame, size: Callable[[pa.Array], np.ndarray],
            keep: Callable[[pa.Array, list[np.ndarray]], pa.Array]) -> DataFrame:
    """Every row of ``docs`` (id, text and others) with n, n_removed, n_spans and the ``kept`` rest of its text."""
    kinds = docs.drop("text").schema
    names = kinds.names

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=4 << 20):
            removed = []
            for own in batch.column("spans"):
                pairs = np.array([(x["start"], x["stop"]) for x in own.as_py() or ()], np.int64).reshape(-1, 2)
                if len(pairs):  # sorted by start: join what touches
                    reach = np.maximum.accumulate(pairs[:, 1])
                    first = np.flatnonzero(np.append(True, pairs[1:, 0] > reach[:-1]))
                    pairs = np.stack([pairs[first, 0], reach[np.append(first[1:], len(pairs)) - 1]], 1)
                removed.append(pairs)
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c) for c in names], pa.array(size(batch.column("text")), pa.int64()),
                pa.array([int((p[:, 1] - p[:, 0]).sum()) for p in removed], pa.int64()), pa.array([len(p) for p in removed], pa.int64()),
                keep(batch.column("text"), removed)], [*names, "n", "n_removed", "n_spans", "kept"])

    schema = StructType([*kinds.fields, *[StructField(c, LongType()) for c in ("n", "n_removed", "n_spans")], StructField("kept", BinaryType())])
    # The condition holds for all rows; with it, the texts are shuffled as for repeated_spans and need not be again.
    return docs.where(F.col("id").isNotNull()).join(found, "id", "left").mapInArrow(cut, schema)
