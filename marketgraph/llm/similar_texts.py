"""Near-duplicate texts: a Jaccard join on word shingles with banded MinHash LSH and exact verification.

Each text's signature falls into bands of one fixed length, the longest with which pairs at the wanted similarity share
a band with the wanted probability. Texts that share a band and have similar sketches form groups; within a group every pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import documents, hash_sequences, hash_strings, mix, pieces, split_words, row_order, stored, whole_groups, with_group, with_row_keys, without_rows
from marketgraph.llm.repeats import identity
from marketgraph.operators.components import connected_components
from marketgraph.operators.spread import join_spread

#: Texts in a block; a group's blocks are compared two by two.
BLOCK = 512


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The longest prefix with which pairs of this ``similarity`` share one in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``size`` consecutive words, sorted. A shorter text is one shingle, one without words has none."""
    words, ends = split_words(texts)
    codes = hash_strings(words)
    whole, out = hash_sequences(codes, size), []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        n = end - start
        out.append(np.unique(whole[start:end - size + 1]) if n >= size else hash_sequences(codes[start:end], n) if n else codes[:0])
    return out


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minimums for each set, none of which is empty."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(values * f, first) for f in factors], 1)


def roots(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest member of each member's component, for links between ``one`` and ``two``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, one, least)
        np.minimum.at(new, two, least)
        np.minimum.at(new, root[one], least)
        np.minimum.at(new, root[two], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def sketch_roots(sketches: np.ndarray, near: float) -> np.ndarray:
    """The first member of each row's component, where rows of which a share of ``near`` agrees are linked."""
    root, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left) > 1:
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            like = (sketches[left] == sketches[todo.pop()]).mean(1) >= near
            root[left[like]] = first
            todo += left[like].tolist()
            left = left[~like]
    return root


def bytes_table(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Binary values of one length as the rows of a table."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(values), -1)


def similar_sketches(entries: DataFrame, near: float, most: int = BLOCK) -> DataFrame:
    """(src, dst): links that join all texts of a bucket whose sketches agree by ``near``, directly or over others.

    ``entries`` has key, id and sketch. A task gives at most one link for each text of a bucket. In a bucket of over
    ``most`` texts, those like its first text are linked to it, each by itself. The others are dealt into blocks, and
    each block meets every other block of the bucket, so that no two texts go uncompared unless both are like the first.
    """
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", "sketch", 1 << 20):
            keys, ids = (table.column(c).to_numpy() for c in ("key", "id"))
            sketches, root = bytes_table(table.column("sketch")), ids.copy()
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                root[a:b] = ids[a:b][sketch_roots(sketches[a:b], near)]
            own = root != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(root[own])], ["src", "dst"])

    def linked(rows: DataFrame) -> DataFrame:
        return rows.select("key", "id", "sketch").repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, "src long, dst long")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                like = (bytes_table(batch.column("sketch")) == bytes_table(batch.column("model"))).mean(1) >= near
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "id", "sketch", "first")), pa.array(like)],
                                                 ["key", "id", "sketch", "first", "like"])

    large = stored(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where(F.col("n") > most).drop("n"), "large-buckets")
    if large.isEmpty():
        return linked(entries).distinct()
    models = large.join(entries.select("key", F.col("id").alias("first"), F.col("sketch").alias("model")), ["key", "first"])
    judged = stored(join_spread(entries, models, ["key"], F.col("id")).select("key", "id", "sketch", "first", "model")
                    .mapInArrow(judge, "key long, id long, sketch binary, first long, like boolean"), "judged-sketches")
    blocks = lambda like: F.ceil(F.count(F.when(F.col("like") == like, 1)) / most).cast("int")
    sizes = judged.groupBy("key").agg(blocks(True).alias("done"), blocks(False).alias("open")).where("open > 0")
    other = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = F.pmod(F.hash("id"), F.when(F.col("like"), F.col("done")).otherwise(F.col("open")))
    with_done = F.transform(other("done"), lambda b: F.xxhash64("key", F.lit("done"), own, b))
    with_open = F.transform(other("open"), lambda b: F.xxhash64("key", F.lit("open"), F.least(own, b), F.greatest(own, b)))
    dealt = join_spread(judged, sizes, ["key"], F.col("id")).select("id", "sketch", F.explode(
        F.when(F.col("like"), F.transform(other("open"), lambda b: F.xxhash64("key", F.lit("done"), b, own)))
        .otherwise(F.concat(with_done, with_open))).alias("key"))
    return (linked(entries.join(large, "key", "left_anti")).unionByName(linked(dealt))
            .unionByName(judged.where("like AND id != first").select(F.col("id").alias("src"), F.col("first").alias("dst"))).distinct())


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    often = uses > 1
    keep = often[column]
    column, owner = (np.cumsum(often) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, int(often.sum()), width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], column[part] - at] = 1
        out += table @ table.T
    return out


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: float = 0.8,
                  recall: float = 0.9999, trees: int = 20, longest: int = 8) -> DataFrame:
    """(id, class_id, n_links) of every row.

    Two texts are linked if the sets of their ``size``-word shingles have a Jaccard similarity of at least ``similarity``.
    ``n_links`` is the number of other rows linked to a row, ``class_id`` the smallest id reached over links. Texts of
    fewer words than ``size`` equal only each other; null texts and those without words have no links. Rows without
    an id take part, with a class_id of over 2^62 if no other has a smaller one. Equal sets are one entry in the join, so copies make no pairs;
    every link between different sets is compared exactly and counted where it is found, never sent on.
    """
    length = prefix_length(trees, longest, similarity, recall)
    count = trees * length
    near = similarity - 5 * np.sqrt(similarity * (1 - similarity) / count)  # a sketch this far off has a chance of one in millions
    docs = docs.select(F.col(id_col).alias("own"), identity(id_col, text_col).alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=2 << 20):
            sets = shingles(batch.column("text"), size)
            full = [i for i, x in enumerate(sets) if len(x)]
            own = [sets[i] for i in full]
            if own:
                least = minhashes(own, count)
                keys = np.stack([mix(hash_rows(least[:, t * length:(t + 1) * length]) + np.uint64(t)) for t in range(trees)], 1)
                sketch = (least >> np.uint64(40)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(full)), pa.array([int(mix(x).sum()) & 0x7FFFFFFFFFFFFFFF for x in own], pa.int64()),
                    pa.array([int(x.sum()) & 0x7FFFFFFFFFFFFFFF for x in own], pa.int64()),
                    pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64())), pa.array([x.tobytes() for x in sketch], pa.binary())],
                    ["id", "one", "two", "keys", "sketch"])

    signed = stored(docs.mapInArrow(sign, "id long, one long, two long, keys array<long>, sketch binary"), "signatures")
    groups = with_group(signed.select("id", "one", "two"), ["one", "two"], F.col("id"), {"rep": F.min("id"), "copies": F.count(F.lit(1))},
                        {"rep": lambda n: F.min(n), "copies": lambda n: F.sum(n)})
    groups = stored(groups.select("id", "rep", "copies"), "equal-sets")
    reps = groups.where("id = rep").select("id", "copies").distinct()

    # Bands: entries whose band another text has too, with their sketches.
    entries = signed.join(reps, "id", "left_semi").dropDuplicates(["id"]).select("id", F.explode("keys").alias("key"))
    other = entries.select(F.col("key").alias("same"), F.col("id").alias("other"))
    met = entries.join(other, (F.col("key") == F.col("same")) & (F.col("id") != F.col("other")), "left_semi")
    met = met.groupBy("id").agg(F.collect_list("key").alias("keys")).join(signed.select("id", "sketch").dropDuplicates(["id"]), "id")

    met = stored(met.select("id", "sketch", "keys"), "shared-prefixes")
    links = similar_sketches(met.select("id", "sketch", F.explode("keys").alias("key")), near)
    links = stored(links, "similar-sketches")
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    found = stored(connected_components(ends, links), "similar-groups")

    # Groups: their texts once for each pair of blocks, compared exactly.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.hash("id"), blocks)
    pairs = found.join(reps, "id").select("id", "copies", F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(
        F.xxhash64("component", F.least(b, own), F.greatest(b, own)).alias("key"), (own <= b).alias("first"), (own == b).alias("inner"))).alias("pairs"))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=1 << 20):
            sets = shingles(batch.column("text"), size)
            lists = batch.column("pairs")
            inner, row = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            yield pa.RecordBatch.from_arrays([
                inner.field("key"), inner.field("first"), inner.field("inner"), batch.column("id").take(pa.array(row)),
                batch.column("copies").take(pa.array(row)), pa.array([sets[i].tobytes() for i in row], pa.binary())],
                ["key", "first", "inner", "id", "copies", "set"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", "set", 2 << 20):
            keys, ids, copies = (table.column(c).to_numpy() for c in ("key", "id", "copies"))
            first, inner = (table.column(c).to_numpy() for c in ("first", "inner"))
            sets = [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()]
            sizes, linked, root = np.array([len(x) for x in sets]), np.zeros(len(ids), np.int64), ids.copy()
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                shared, n = common_shingles(sets[a:b]), sizes[a:b]
                like = shared >= similarity * (n[:, None] + n[None, :] - shared) - 1e-3
                np.fill_diagonal(like, False)
                if not inner[a]:  # two blocks: links within one are counted elsewhere
                    like &= first[a:b, None] != first[None, a:b]
                linked[a:b] = like @ copies[a:b]
                root[a:b] = ids[a:b][roots(b - a, *np.nonzero(like))]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root), pa.array(linked)], ["id", "root", "linked"])

    kept = docs.select("id", "text").join(pairs, "id").dropDuplicates(["id"])
    compared = (kept.mapInArrow(gather, "key long, first boolean, inner boolean, id long, copies long, set binary")
                .repartition("key").sortWithinPartitions("key", "id").mapInArrow(compare, "id long, root long, linked long"))
    compared = stored(compared, "compared")
    classes = connected_components(compared.select("id"), compared.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst")))
    facts = compared.groupBy("id").agg(F.sum("linked").alias("linked")).join(classes, "id").select(F.col("id").alias("rep"), "linked", "component")
    salts = 32  # a set with many copies has one row here and many in the groups
    spread = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    facts = groups.distinct().withColumn("salt", F.pmod(F.hash("id"), F.lit(salts))).join(spread, ["rep", "salt"], "left").select(
        "id", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return docs.select("own", "id").join(facts, "id", "left").select(
        F.col("own").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def hash_rows(table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row."""
    out = np.zeros(len(table), np.uint64)
    for column in table.T:
        out = mix(out + column)
    return out


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near-duplicates and the number of documents it is linked to."""
    return similar_texts(documents(spark, folder))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that another of their class, with a smaller id, stands for."""
    whole, rows, key = with_row_keys(docs)
    classes = similar_texts(rows, "row_key").where("n_links > 0").select("row_key", "class_id")
    classes = stored(classes.join(rows.select("row_key", row_order().alias("row")), "row_key"), "classes")
    found = with_group(classes, ["class_id"], F.col("row_key"), {"first": F.min("row")}, {"first": lambda n: F.min(n)})
    return without_rows(whole, found.where("row_key != first.row_key"), key)
