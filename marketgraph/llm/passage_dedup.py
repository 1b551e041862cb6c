"""Repeated word passages: windows counted exactly in the buckets of their minimisers; the first document keeps its copy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import documents, hash_strings, ragged, split_words, steps
from marketgraph.llm.repeats import Elements, identity, repeated_spans, without


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, ends = split_words(texts)
    return hash_strings(words), ends


def _strings(texts: pa.Array, text: np.ndarray, ranges: np.ndarray) -> pa.Array:
    words, ends = split_words(texts)
    words = words.to_numpy(zero_copy_only=False)
    return pa.array([" ".join(words[a:b]).encode() for a, b in ends[text][:, None] + ranges], pa.binary())


def window_ranks(codes: np.ndarray, width: int) -> np.ndarray:
    """A rank for every window of ``width`` codes; equal ranks mean equal windows. Sorts pairs of ranks of half the length."""
    rank, span = codes, 1
    while span < width:
        step = min(span, width - span)
        pair = rank[:-step].astype(np.int64) * (int(rank.max()) + 1) + rank[step:]
        rank, span = np.unique(pair, return_inverse=True)[1], span + step
    return rank


def first_owner(width: int):
    """Marks the windows that also occur in a text with a smaller id."""
    def settle(strings: pa.Array, keys: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        coded = strings.dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary.cast(pa.string())
        owner = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(owner, which, ids)
        words, ends = split_words(distinct)
        windows = np.diff(ends) - width + 1
        rank = window_ranks(words.dictionary_encode().indices.to_numpy(), width)[ragged(ends[:-1], windows)]
        first = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, rank, np.repeat(owner, windows))
        return first[rank][ragged((np.cumsum(windows) - windows)[which], count)] < np.repeat(ids, count)
    return settle


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50, gram: int = 16) -> DataFrame:
    """Every row with the words left after removing passages that a document with a smaller id has too.

    A word goes if a window of ``width`` words that covers it also starts in such a document; windows are judged on
    the input. Gives the id, n (words), n_removed, n_spans and ``kept``, the other words joined by single spaces in UTF-8.
    Null and short texts lose nothing. Texts without an id come after all others. Rows repeated with
    their id are one document to each other; different texts need different ids.
    """
    kind = Elements(width, gram, _codes, _strings, first_owner(width), other_text=True)
    docs = docs.select(F.col(id_col).alias("own"), identity(id_col, text_col).alias("id"), F.col(text_col).alias("text"))

    def keep(texts: pa.Array, removed: list[np.ndarray]) -> pa.Array:
        words, ends = split_words(texts)
        words, out = words.to_numpy(zero_copy_only=False), []
        for start, end, own in zip(ends[:-1], ends[1:], removed):
            stay = np.ones(end - start, bool)
            for a, b in own:
                stay[a:b] = False
            out.append(" ".join(words[start:end][stay]).encode())
        return pa.array(out, pa.binary())

    found = repeated_spans(docs, kind)
    return without(docs, found, lambda t: np.diff(split_words(t)[1]), keep).drop("id").withColumnRenamed("own", id_col)


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeated passages, and a digest of the rest."""
    return repeated_passages(documents(spark, folder)).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
