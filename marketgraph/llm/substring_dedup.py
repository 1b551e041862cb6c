"""Repeated byte strings: suffix arrays over the buckets in which equal strings meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm.common import documents, ragged, text_bytes, with_row_keys
from marketgraph.llm.repeats import Elements, identity, repeated_spans, without
from marketgraph.llm.suffix_array import common_prefixes, suffix_array


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, ends = text_bytes(texts)
    return data.astype(np.uint64), ends


def _strings(texts: pa.Array, text: np.ndarray, ranges: np.ndarray) -> pa.Array:
    data, ends = text_bytes(texts)
    data = data.tobytes()
    return pa.array([data[a:b] for a, b in (ends[text][:, None] + ranges).tolist()], pa.binary())


def _closed(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All strings in one text, each closed by a byte that no text has, and where each starts."""
    data, ends = text_bytes(strings)
    starts = ends[:-1] + np.arange(len(strings))
    text = np.full(len(data) + len(strings), 0xFF, np.uint8)
    text[ragged(starts, np.diff(ends))] = data
    return text, starts


def found_twice(width: int):
    """Marks the windows that start anywhere else too.

    Strings equal as a whole are counted first. The suffix array is built over the distinct ones, but for
    those that are alone in their bucket and occur often: all their windows are repeated anyway.
    """
    def settle(strings: pa.Array, keys: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        coded = strings.dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary
        often = np.bincount(which, minlength=len(distinct)) > 1
        key = np.empty(len(distinct), np.int64)
        key[which] = keys
        _, bucket, size = np.unique(key, return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(~often | (size[bucket] > 1))
        lengths = pc.binary_length(distinct).to_numpy().astype(np.int64)
        windows = lengths - width + 1
        first = np.cumsum(windows) - windows
        hit = np.repeat(often, windows)
        if len(open_):
            text, starts = _closed(distinct.take(pa.array(open_)))
            before, shared = common_prefixes(text, suffix_array(text))
            twice = shared >= width
            twice[before[twice]] = True
            hit[ragged(first[open_], windows[open_])] |= twice[ragged(starts, windows[open_])]
        return hit[ragged(first[which], count)]
    return settle


def found_before(width: int):
    """Marks the windows that start earlier too: in a text with a smaller id, or further left in the same one."""
    def settle(strings: pa.Array, keys: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        coded = strings.dictionary_encode()
        text, starts = _closed(coded.dictionary)
        order = suffix_array(text)
        _, shared = common_prefixes(text, order)
        alike = np.empty(len(text), np.int64)
        alike[order] = np.cumsum(shared[order] < width)  # equal windows follow each other in the order of suffixes
        alike = alike[ragged(starts[coded.indices.to_numpy()], count)]
        rows = np.lexsort((start, ids))
        before = np.empty(len(rows), np.int64)
        before[rows] = np.cumsum(count[rows]) - count[rows]
        place = ragged(before, count)
        first = np.full(int(alike.max(initial=0)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, alike, place)
        return place > first[alike]
    return settle


def cut(docs: DataFrame, width: int, gram: int, first_stays: bool = False) -> DataFrame:
    """``docs`` (own, id and text) with n, n_removed, n_spans and ``kept`` in place of the text, as :func:`repeated_substrings` gives them.

    With ``first_stays``, the first copy of a repeated string is kept, and what is left of characters that were cut in two goes.
    """
    def keep(texts: pa.Array, removed: list[np.ndarray]) -> pa.Array:
        data, ends = text_bytes(texts)
        data, out = data.tobytes(), []
        for start, end, own in zip(ends[:-1].tolist(), ends[1:].tolist(), removed):
            edges = [start, *(start + own).ravel().tolist(), end]
            parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            out.append(b"".join([p.decode("utf-8", "ignore").encode() for p in parts] if first_stays else parts))
        return pa.array(out, pa.binary())

    settle = found_before(width) if first_stays else found_twice(width)
    found = repeated_spans(docs, Elements(width, gram, _codes, _strings, settle, other_text=False, first_stays=first_stays))
    return without(docs, found, lambda t: pc.fill_null(pc.binary_length(t), 0), keep).drop("id")


def repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200, gram: int = 64) -> DataFrame:
    """Every row with the bytes left after removing all that a string of ``width`` bytes found twice covers.

    Texts are compared as UTF-8; the other occurrence may be in the same text or overlap. Strings are judged on
    the input and never reach from one text into another. Gives the id, n (bytes), n_removed, n_spans and ``kept``,
    the other bytes joined. Null and short texts lose nothing. Rows repeated with their id repeat each other; different texts need different ids.
    """
    docs = docs.select(F.col(id_col).alias("own"), identity(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    return cut(docs, width, gram).withColumnRenamed("own", id_col)


def documents_without_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, those removed as repeated strings, and a digest of the rest."""
    return repeated_substrings(documents(spark, folder)).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_substrings(spark: SparkSession, docs: DataFrame, folder: str, width: int = 200, gram: int = 64) -> DataFrame:
    """The documents with repeated strings cut out of their texts, but for the first copy of each; n_chars follows the text.

    The first copy is the one in the row that comes first, or furthest left in a row, so no passage is lost altogether.
    The other columns travel with the text, so no join has to bring them back.
    """
    whole, _, key = with_row_keys(docs)
    others = F.struct(F.col("text").isNull().alias("none"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    rows = cut(whole.select(others.alias("own"), F.col(key).alias("id"), "text"), width, gram, first_stays=True)
    text = F.when(~F.col("own.none"), F.col("kept").cast("string"))
    made = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[made.get(c, F.col(f"own.row.`{c}`")).alias(c) for c in docs.columns])
