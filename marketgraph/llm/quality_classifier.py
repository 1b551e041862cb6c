"""A quality classifier: regularised quadratic discriminant analysis over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import documents, hash_sequences, hash_strings, pieces, split_words, stored, text_bytes, with_row_keys, without_rows
from marketgraph.sources.tables import read_table

FEATURES = ["words", "word_length", "distinct_words", "repeated_pairs", "capitals", "digits", "marks", "symbols", "bars", "line_length"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text, transformed so that ordinary texts lie close together. Null counts as empty."""
    data, ends = text_bytes(texts)
    words, at = split_words(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    kind = np.zeros(256, np.uint8)
    for k, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"#*$%&<>@=+~^_{}[]\\/", b"|", b"\n"), 1):
        kind[list(chars)] = k
    kinds = kind[data]
    counts = np.array([[np.count_nonzero(kinds[a:b] == k) for k in range(1, 7)] for a, b in zip(ends[:-1], ends[1:])]).reshape(-1, 6)
    size, n = np.diff(ends), np.diff(at)
    codes = hash_strings(words)
    pairs = hash_sequences(codes, 2)
    for i in range(len(texts)):
        own = codes[at[i]:at[i + 1]]
        if len(own):
            out[i, 2] = len(np.unique(own)) / len(own) ** 0.9
        if len(own) > 1:
            two = pairs[at[i]:at[i + 1] - 1]
            out[i, 3] = (len(two) - len(np.unique(two))) / (len(two) + 60)  # a passage told twice in a short text is no junk
    some = np.maximum(size, 1)
    out[:, 0] = np.log1p(n)
    out[:, 1] = np.log1p(size / np.maximum(n, 1))
    out[:, 3:9] = np.sqrt(np.column_stack([out[:, 3], counts[:, :5] / some[:, None]]))
    out[:, 9] = np.log1p(size / (counts[:, 5] + 1))
    return out


@dataclass(frozen=True)
class Discriminant:
    """The density of each class, as its mean, the inverse of its covariance's Cholesky factor and a constant."""

    means: np.ndarray
    inverses: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float) -> Discriminant:
        """From each class's number of rows, sum of rows and sum of outer products."""
        counts = np.maximum(counts, 1)
        means = sums / counts[:, None]
        own = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = (own * counts[:, None, None]).sum(0) / counts.sum()
        target = np.diag(np.maximum(np.diag(pooled), 1e-4))
        factors = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * target)
        constants = np.log(counts / counts.sum()) - np.log(np.einsum("kii->ki", factors)).sum(1)
        return cls(means, np.linalg.inv(factors), constants)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1: the difference of the log-densities, from the Mahalanobis distances."""
        logs = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.inverses, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """(id, row, x): the statistics of each row's text. ``row`` is the number in ``row_col``, null without one."""
    row = F.col(row_col) if row_col else F.lit(None)
    docs = docs.select(F.col(id_col).alias("id"), row.cast("long").alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=1 << 20):
            x = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES)), pa.array(x.ravel()))], ["id", "row", "x"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, row long, x array<double>")


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """A discriminant from rows of (x, label), with label 0 or 1; rows with another or a null label don't count.

    Tasks add up counts, sums and products; only those totals reach the driver. A class without rows gets the
    mean 0 and the pooled spread.
    """
    n = len(FEATURES)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + n + n * n))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, n)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(total.tolist())], ["label", "sums"])

    sums = labelled.where("label IN (0, 1)").select("x", F.col("label").cast("int").alias("label")).mapInArrow(add, "label int, sums array<double>")
    rows = sums.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("v")).collect()
    total = np.zeros((2, 1 + n + n * n))
    for r in rows:
        total[r["label"], r["pos"]] = r["v"]
    return Discriminant.fit(total[:, 0], total[:, 1:1 + n], total[:, 1 + n:].reshape(2, n, n), shrinkage)


def held_out(id_col: str = "doc_id"):
    """Rows that the classifier never learns from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3,
                   row_col: str | None = None) -> DataFrame:
    """(id, held_out, score, predicted) of every row: how likely it is of good quality. With ``row_col``, that column too.

    ``labels`` has the id and ``quality``. Only the text decides a score; null and empty texts get one too. Repeated rows
    get the same score. Without any labels all rows score the same.
    """
    rows = stored(statistics(docs, id_col, text_col, row_col), "text-statistics")
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col("quality").alias("label"))
    model = fit(rows.join(known, "id"))

    @F.pandas_udf("double")
    def score(x):
        import pandas as pd
        return pd.Series(model.score(np.array(x.to_list()).reshape(-1, len(FEATURES))))

    scored = rows.withColumn("score", score("x"))
    row = [F.col("row").alias(row_col)] if row_col else []
    return scored.select(*row, F.col("id").alias(id_col), held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that aren't held out."""
    return quality_scores(documents(spark, folder), read_table(spark, folder, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those the classifier rejects."""
    whole, rows, key = with_row_keys(docs)
    bad = quality_scores(rows, read_table(spark, folder, "labels"), row_col="row_key").where("predicted = 0").select("row_key")
    return without_rows(whole, bad, key)
