"""How quality filters interact: what each one removes in every order in which they could run.

A document fails some of up to five filters. Its survival word has one bit for each set of filters, set if
the document passes all of them. Adding up those bits over a part of the corpus gives the survivors of every set, and
from these follow all orders: a step removes the survivors of the filters before it less those of the filters up to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import SPACE, documents, stored, with_group
from marketgraph.sources.tables import read_table

#: Filters that a 32-bit word can hold.
MOST_FILTERS = 5


def survival_words(filters: int) -> np.ndarray:
    """The word of each set of failed filters: bit s is set if none of the filters in s is among them."""
    sets = np.arange(1 << filters, dtype=np.uint32)
    return (((sets[:, None] & sets) == 0) * (np.uint32(1) << sets)).sum(1, dtype=np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders take three words of equal weight to one of that weight and one of twice the weight, all bits
    at once, until two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * n:]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survivors(judged: DataFrame, filters: list[str], labels: list[str], part: str) -> DataFrame:
    """(part, counts): for each part the survivors of every set of filters, of all documents and then of each label."""
    words, groups = survival_words(len(filters)), len(labels) + 1
    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    marks = sum((F.coalesce(F.col(x), F.lit(False)).cast("int") * (1 << i) for i, x in enumerate(labels)), F.lit(0))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            at = parts.indices.to_numpy()
            order = np.argsort(at, kind="stable")
            own, marked = words[batch.column("failed").to_numpy()[order]], batch.column("marks").to_numpy()[order]
            ends = np.searchsorted(at[order], np.arange(len(parts.dictionary) + 1))
            counts = [np.concatenate([positional_popcount(own[a:b])] + [positional_popcount(own[a:b][marked[a:b] >> i & 1 == 1]) for i in range(groups - 1)])
                      for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array([c.tolist() for c in counts], pa.list_(pa.int64()))], ["part", "counts"])

    some = judged.select(F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed"), marks.alias("marks"))
    total = F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(32 * groups)])
    return some.mapInArrow(count, "part string, counts array<long>").groupBy("part").agg(total.alias("counts"))


def interactions(judged: DataFrame, filters: list[str], labels: dict[str, str] | None = None, part: str = "part") -> DataFrame:
    """One row for each part, order of the filters and step of that order, zeros included.

    ``judged`` has one row per document with its part, a boolean for each of at most five ``filters`` (true: the document fails it;
    names of one letter) and one for each of ``labels``, a map from column names to names of result columns. A null counts as
    false, a null part as the empty string. Columns: part, filter_order, step (from 1), and the documents of the part that
    are ``kept`` after the step and ``removed`` by it; those ``redundant``, which fail its filter but are gone already; ``unique_fails``, which
    fail no other filter; of each label those removed; and ``shapley``, what the filter removes in all orders together. A table without
    rows has no parts and gives no rows. Other columns of ``judged`` are ignored; repeated rows count each.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters fit a survival word")
    labels = labels or {}
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[f] for f in order) for order in orders]
    after = np.cumsum(1 << orders, 1)
    before, each, whole = after - (1 << orders), 1 << orders, (1 << len(filters)) - 1
    columns = ["kept", "removed", "redundant", "unique_fails", *labels.values(), "shapley"]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                every, *marked = np.array(counts).reshape(-1, 32)
                removed = every[before] - every[after]
                shapley = np.bincount(orders.ravel(), removed.ravel(), len(filters)).astype(np.int64)[orders]
                found = [every[after], removed, every[0] - every[each] - removed, every[whole - each] - every[whole],
                         *[m[before] - m[after] for m in marked], shapley]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * orders.size), pa.array(np.repeat(names, len(filters)).tolist(), pa.string()),
                    pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))), *[pa.array(f.ravel()) for f in found],
                ], ["part", "filter_order", "step", *columns])

    return survivors(judged, filters, list(labels), part).mapInArrow(
        report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself. A null text is empty.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the characters are capitals A to Z. D: it has a symbol.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return {
        "A": counts["all"] < 200,
        "B": 100 * counts["distinct"].cast("long") < 50 * counts["all"].cast("long"),
        "C": 100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")).cast("long") > 2 * F.length(whole).cast("long"),
        "D": whole.rlike(r"[#$%&*|]"),
    }


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the four filters of :func:`text_failures` and of E, which drops repeats of an earlier text, by source.

    A text fails E if a document with a smaller id has the same one, whatever becomes of that document; a missing id is larger than all
    others. ``labels`` (doc_id, quality, toxic) says which documents are good or toxic; without a row there, a document is neither.
    """
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                        *[c.alias(name) for name, c in text_failures(F.col("text")).items()])
    found = with_group(stored(found, "failed-filters"), ["digest"], F.col("doc_id"), {"first": F.min("doc_id")}, {"first": lambda n: F.min(n)})
    found = found.withColumn("E", F.coalesce(F.col("first") < F.col("doc_id"), F.col("first").isNotNull() & F.col("doc_id").isNull()))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(found.join(marks, "doc_id", "left"), list("ABCDE"), {"good": "good_lost", "toxic": "toxic_lost"})


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit over every document."""
    return audited_filters(documents(spark, folder), read_table(spark, folder, "labels"))
