"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of centres, one from each, is a cell of a grid. Every vector is filed in
the cell of its nearest centres. To find its partners it visits the cells in the order of its distance to them, as far
as partners are expected, and is compared there with all vectors on file, exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import steps, stored
from marketgraph.llm.similar_texts import roots
from marketgraph.operators.components import connected_components
from marketgraph.operators.spread import join_spread
from marketgraph.sources.tables import read_table


def finite(vector: Column) -> Column:
    """Whether a vector is there and no component is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def of_one_length(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with null in place of each ``vector`` that is empty or of another length than most."""
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return stored(rows.withColumn("vector", F.when(F.size("vector") == (usual["n"] if usual else 0), F.col("vector"))), "vectors")


def vector_table(values: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a table of doubles."""
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def directions(x: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; first by its largest component, so that no square is too large or too small."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centres(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` centres of the rows by k-means, from rows spread over the sample."""
    found = x[np.linspace(0, len(x) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(x, found).argmin(1)
        sums, uses = np.zeros_like(found), np.bincount(nearest, minlength=count)
        np.add.at(sums, nearest, x)
        found[uses > 0] = sums[uses > 0] / uses[uses > 0, None]
    return found


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all points."""
    return (x ** 2).sum(1)[:, None] - 2 * x @ points.T + (points ** 2).sum(1)


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much further than its own cell a vector looks for partners."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, threshold: float, recall: float) -> MultiIndex:
        """From directions in ``sample``, with about ``cells`` cells.

        The reach is measured on partners made from the sample: vectors turned away by the angle of ``threshold``, the
        farthest that still count, towards other vectors of the sample.
        """
        half, count = sample.shape[1] // 2, max(1, min(round(cells ** 0.5), len(sample)))
        if count == 1:
            return cls(np.zeros((1, half)), np.zeros((1, sample.shape[1] - half)), 0.0)
        index = cls(centres(sample[:, :half], count), centres(sample[:, half:], count), 0.0)
        one, two = index.halves(sample)
        away = np.roll(sample, 1, 0)
        away = away - (away * sample).sum(1)[:, None] * sample
        norm = np.linalg.norm(away, axis=1)
        partners = threshold * sample + (1 - threshold ** 2) ** 0.5 * away / np.maximum(norm, 1e-9)[:, None]
        a, b = (d.argmin(1) for d in index.halves(partners))
        rows = np.flatnonzero(norm > 1e-9)
        further = (one[rows, a[rows]] + two[rows, b[rows]]) - (one.min(1) + two.min(1))[rows]
        reach = float(np.quantile(further, recall)) if len(rows) else 0.0
        return cls(index.first, index.second, reach)

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances(x[:, :self.first.shape[1]], self.first), distances(x[:, self.first.shape[1]:], self.second)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of each cell that a row visits, its own first.

        Both halves' centres are sorted by distance. For each next centre of the first half, those of the second
        are taken as long as both distances together stay within reach.
        """
        one, two = self.halves(x)
        by_one, by_two = one.argsort(1, kind="stable"), two.argsort(1, kind="stable")
        one, two = np.take_along_axis(one, by_one, 1), np.take_along_axis(two, by_two, 1)
        limit, rows, cells = one[:, 0] + two[:, 0] + self.reach, [], []
        for i in range(one.shape[1]):
            live = np.flatnonzero(one[:, i] + two[:, 0] <= limit) if i else np.arange(len(x))
            if not len(live):
                break
            n = np.maximum((one[live, i, None] + two[live] <= limit[live, None]).sum(1), i == 0)
            row = np.repeat(live, n)
            rows.append(row)
            cells.append(by_one[row, i] * two.shape[1] + by_two[row, steps(n)])
        return np.concatenate(rows), np.concatenate(cells)


def filed(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """(cell, home, node, copies, vector): each vector in its own cell (home), and for each cell that it visits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                row, cell = index.visits(directions(vector_table(part.column("vector"))))
                own = np.arange(part.num_rows)  # the first visits of the table are those to the own cells
                row, home = np.concatenate([own, row]), np.arange(len(own) + len(row)) < len(own)
                first = np.zeros(part.num_rows, np.int64)
                first[row[len(own):][::-1]] = cell[::-1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([first, cell]).astype(np.int32)), pa.array(home), *[part.column(c).take(pa.array(row)) for c in ("node", "copies", "vector")],
                ], ["cell", "home", "node", "copies", "vector"])

    return vectors.mapInArrow(run, f"cell int, home boolean, node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}")


def linked(entries: DataFrame, threshold: float, block: int) -> DataFrame:
    """(node, links, root): for each visitor the rows it links with, and a node that joins all that are linked, in each pair of blocks.

    Vectors on file in a cell and its visitors are dealt into blocks of about ``block``; each pair of blocks is a
    group of its own, so that no group grows with the cell. A group gives at most one row for each of its vectors, not one for each pair.
    """
    sizes = entries.groupBy("cell").agg(*[F.ceil(F.count_if(side) / block).cast("int").alias(n) for n, side in (("shelves", F.col("home")), ("parties", ~F.col("home")))])
    dealt = entries.join(F.broadcast(sizes), "cell")  # as many rows as the grid has cells, see near_vectors
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), F.greatest(F.col(n), F.lit(1))).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1)
    key = ["cell", "shelf", "party"]
    homes = dealt.where("home").withColumn("shelf", own("shelves")[0]).withColumn("party", F.explode(every("parties")))
    guests = dealt.where("NOT home").withColumn("party", own("parties")[0]).withColumn("shelf", F.explode(every("shelves")))

    def compare(home: pa.Table, guest: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if home.num_rows and guest.num_rows:
            x, y = (directions(vector_table(t.column("vector").combine_chunks())) for t in (guest, home))
            at, to, copies = (t.column(c).to_numpy() for t, c in ((guest, "node"), (home, "node"), (home, "copies")))
            near = (x @ y.T >= threshold) & (at[:, None] != to)
            one, two = np.nonzero(near)
            links = np.bincount(one, copies[two], len(at)).astype(np.int64)
            nodes, place = np.unique(np.concatenate([at[one], to[two]]), return_inverse=True)
            root = nodes[roots(len(nodes), place[:len(one)], place[len(one):])]
            met = links > 0
            out = [np.concatenate([at[met], nodes]), np.concatenate([links[met], np.zeros(len(nodes), np.int64)]), np.concatenate([at[met], root])]
        return pa.table(out, ["node", "links", "root"])

    columns = [*key, "node", "copies", "vector"]
    guests = guests.select(*[F.col(c).alias(c) for c in columns])  # columns of its own, apart from those of homes
    return homes.select(columns).groupBy(*key).cogroup(guests.groupBy(*key)).applyInArrow(compare, "node long, links long, root long")


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, recall: float = 0.999,
                 sample: int = 20_000, cell: int = 4000, most_cells: int = 65_536, block: int = 2048) -> DataFrame:
    """(id, n_links, component_id, kept) of every row: with how many others its cosine is at least ``threshold``, and its group.

    ``component_id`` is the smallest id that the row reaches over links, and ``kept`` marks the rows that have it. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing; so do those of another length than most. Equal
    vectors are compared once and count each. Repeated rows count each too. A row without an id is kept only if no row in its group has one.

    The codebooks are fitted on at most ``sample`` vectors; every vector is filed and looks for partners. There is a grid cell for every ``cell``
    vectors, up to ``most_cells``; ``recall`` is the share of partners at the very threshold that the visited cells hold.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = of_one_length(rows.withColumn("vector", F.when(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.col("vector"))))
    rows = rows.withColumn("key", F.xxhash64("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("key", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count = nodes.count()
    known = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow().column("vector").combine_chunks()
    if not count:
        alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    else:
        index = MultiIndex.fit(directions(vector_table(known)), min(most_cells, count // cell + 1), threshold, recall)
        found = stored(linked(stored(filed(nodes.select("node", "copies", "vector"), index), "visits"), threshold, block), "links")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        groups = connected_components(found.select(F.col("node").alias("id")), found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
        facts = nodes.join(links, "node", "left").join(groups.select(F.col("id").alias("node"), "component"), "node", "left")
        facts = facts.withColumn("component", F.coalesce("component", "node"))
        least = facts.groupBy("component").agg(F.min("first").alias("component_id"))
        facts = facts.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        alone = rows.where("vector IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")).unionByName(
            join_spread(rows.join(nodes.select("key", "vector", "node"), ["key", "vector"]).select("id", "node"), facts, ["node"], F.col("id"))
            .select("id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``embeddings`` table with its links and its group."""
    return near_vectors(read_table(spark, folder, "embeddings"))
