"""Hard negatives: for an anchor and rows like it, the most similar rows of other labels that aren't too similar.

Rows are compared by the inner product of their quantised vectors. A row is stored as a few one-bit codes: the signs of its
rotated vector, then of what these leave over, each with its alignment, the length of the vector along that code. Bit counts against
an anchor estimate the product, and what the codes leave over bounds the error (Cauchy-Schwarz). Only rows whose interval reaches
the best ones' are scored in full, so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.llm.common import stored
from marketgraph.llm.near_vectors import finite, of_one_length, vector_table

#: One-bit codes of a row, and bits of an anchor's quantised components.
CODES, PLANES = 4, 6
#: Quantised components are held within this, so that sums of products stay exact.
LARGEST = 1 << 20


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


@dataclass(frozen=True)
class Codes:
    """Rows as one-bit codes: bits (row, code, 64-bit word), alignments (row, code), and the length of what is left over."""

    bits: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, turn: np.ndarray) -> Codes:
        """The codes of the rows of ``x``, rotated by ``turn``, whose size is a multiple of 64."""
        left, size = x @ turn[:x.shape[1]], len(turn)
        bits, aligned = [], []
        for _ in range(CODES):
            up = left >= 0
            along = np.abs(left).sum(1) / size ** 0.5
            left = left - np.where(up, 1, -1) * (along / size ** 0.5)[:, None]
            bits.append(np.packbits(up, 1).view(np.uint64))
            aligned.append(along)
        return cls(np.stack(bits, 1), np.stack(aligned, 1), np.linalg.norm(left, axis=1))

    def intervals(self, anchor: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest possible inner product of each row with ``anchor``.

        The rotated anchor is rounded to PLANES bits a component, so that its product with a code is a sum of bit counts; the rounding
        counts as error.
        """
        q, size = anchor @ turn[:len(anchor)], len(turn)
        low, top = q.min(), (1 << PLANES) - 1
        step = max((q.max() - low) / top, 1e-9)
        level = np.rint((q - low) / step).astype(np.uint8)
        lost = np.linalg.norm(q - low - step * level)
        products = np.zeros(self.aligned.shape)
        for p in range(PLANES):
            plane = np.packbits(level >> p & 1).view(np.uint64)
            products += (1 << p) * np.bitwise_count(self.bits & plane).sum(2, dtype=np.int64)
        products = 2 * (low * np.bitwise_count(self.bits).sum(2, dtype=np.int64) + step * products) - (low * size + step * level.sum(dtype=np.int64))
        middle = (products * self.aligned).sum(1) / size ** 0.5
        error = self.rest * np.linalg.norm(q) + lost * self.aligned.sum(1) + 1e-6 * (1 + np.abs(middle))
        return middle - error, middle + error


def best(x: np.ndarray, codes: Codes, turn: np.ndarray, ids: np.ndarray, anchor: np.ndarray, allowed: np.ndarray, ranges: list[tuple[int, int]],
         most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores, the places and scores of the first ``most`` allowed rows in it: highest scores first, ties by id.

    A row is scored only if its interval meets a range and reaches the ``most``-th largest of the least scores that surely lie in it.
    """
    low, high = codes.intervals(anchor, turn)
    wanted = np.zeros(len(x), bool)
    for least, largest in ranges:
        sure = low[allowed & (low >= least) & (high <= largest)]
        bar = np.partition(sure, len(sure) - most)[len(sure) - most] if len(sure) >= most else least
        wanted |= (high >= max(bar, least)) & (low <= largest)
    at = np.flatnonzero(wanted & allowed)
    scores = (x[at] @ anchor).astype(np.int64)  # sums of whole numbers far below 2^53
    order = np.lexsort((ids[at], -scores))
    at, scores = at[order], scores[order]
    out = []
    for least, largest in ranges:
        own = np.flatnonzero((scores >= least) & (scores <= largest))[:most]
        out.append((at[own], scores[own]))
    return out


def searched(rows: DataFrame, anchors: DataFrame, most: int, same: bool, chunk: int, party: int) -> DataFrame:
    """(anchor, of, row, id, score): for each anchor and each of its ranges, the first ``most`` rows of the table with its label, or with others.

    ``rows`` and ``anchors`` have row, id, label and vector, ``anchors`` also ``ranges``: what each is for (of), the least and the largest
    score. The rows are dealt into chunks and the anchors into parties of bounded size; each chunk meets each party in a group of its own.
    """
    chunks, parties = max(1, -(-rows.count() // chunk)), max(1, -(-anchors.count() // party))
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    table = rows.select("row", "id", "label", "vector", own(chunks).alias("chunk"), every(parties).alias("party"))
    queries = anchors.select(*[F.col(c).alias(c) for c in ("row", "label", "vector", "ranges")], own(parties).alias("party"), every(chunks).alias("chunk"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if left.num_rows and right.num_rows:
            x, q = (vector_table(t.column("vector").combine_chunks()) for t in (left, right))
            row, label = left.column("row").to_numpy(), left.column("label").to_numpy()
            ids = left.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
            turn = rotation(-(-x.shape[1] // 64) * 64)
            codes = Codes.of(x, turn)
            for r, anchor in zip(right.select(["row", "label", "ranges"]).to_pylist(), q):
                allowed = (label == r["label"]) & (row != r["row"]) if same else label != r["label"]
                ranges = [(s["least"], s["largest"]) for s in r["ranges"]]
                for s, (at, scores) in zip(r["ranges"], best(x, codes, turn, ids, anchor, allowed, ranges, most)):
                    found.append((np.full(len(at), r["row"]), np.full(len(at), s["of"]), at, scores))
        anchor, of, at, scores = (np.concatenate(c) for c in zip(*found))
        return pa.table([pa.array(anchor), pa.array(of), pa.array(row[at]) if len(at) else pa.array(at), left.column("id").take(pa.array(at)), pa.array(scores)],
                        ["anchor", "of", "row", "id", "score"])

    found = table.groupBy("chunk", "party").cogroup(queries.groupBy("chunk", "party")).applyInArrow(search, "anchor long, of long, row long, id long, score long")
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(table: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256,
                   positives: int = 5, negatives: int = 10, least: int = 30, largest: int = 90, chunk: int = 8192, party: int = 2048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for each anchor and positive, the hardest negatives.

    Each component becomes floor(scale * x), held within LARGEST; a score is the inner product of two such vectors. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores, its negatives for each of them the ``negatives`` rows of other
    labels with the highest scores from ``least`` to ``largest`` per cent of the positive's. Ties go to the smaller id, a missing id comes last.
    Rows whose label or vector is null take no part, nor do vectors that are empty, hold null or non-finite components or have another length than
    most. Repeated rows count each. Anchors without positives or negatives give no rows. The work grows with anchors times rows.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor"))
    whole = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    rows = rows.where(F.col("label").isNotNull() & finite(F.col("vector"))).withColumn("vector", F.transform("vector", whole))
    rows = of_one_length(rows.withColumn("row", F.monotonically_increasing_id())).where("vector IS NOT NULL")
    anchors = rows.where("anchor")
    span = lambda of, low, high: F.struct(of.alias("of"), low.cast("long").alias("least"), high.cast("long").alias("largest"))
    every = F.array(span(F.lit(-1).cast("long"), F.lit(-(1 << 62)), F.lit(1 << 62)))
    near = stored(searched(rows, anchors.withColumn("ranges", every), positives, True, chunk, party), "positives")
    near = near.select(F.col("anchor").alias("row"), F.col("row").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ranges = near.groupBy("row").agg(F.collect_list(span(
        F.col("of"), F.ceil(least * F.col("positive_score") / 100), F.floor(largest * F.col("positive_score") / 100))).alias("ranges"))
    asked = stored(anchors.join(ranges, "row"), "anchors")
    found = searched(rows, asked, negatives, False, chunk, party).select(
        F.col("anchor").alias("row"), "of", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["row", "of"]).join(asked.select("row", F.col("id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
