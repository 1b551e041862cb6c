"""Packing of documents into training sequences, in order, with the cuts chosen by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketgraph.llm.common import documents, pieces
from marketgraph.llm.tokens import shared_encoder, vocabulary_text


def best_cuts(places: np.ndarray, tolls: np.ndarray, width: int) -> np.ndarray:
    """The cheapest choice of ``places`` at which sequences of at most ``width`` tokens end.

    ``places`` ascend from 0 to the number of tokens, never more than ``width`` apart. A sequence costs
    its padding up to ``width`` and the toll of its end. As padding falls with each token, the best start of a
    sequence has the least cost + place of those within reach; a queue of rising values yields it,
    which every place enters and leaves once.
    """
    at, toll = places.tolist(), tolls.tolist()
    value, back = [0.0] * len(at), [0] * len(at)  # value: cost up to a place, plus the place
    queue = deque([0])
    for end in range(1, len(at)):
        while at[queue[0]] < at[end] - width:
            queue.popleft()
        back[end] = start = queue[0]
        value[end] = value[start] + width + toll[end]
        while queue and value[queue[-1]] >= value[end]:
            queue.pop()
        queue.append(end)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def cut_block(tokens: int, documents_end: np.ndarray, sentences_end: np.ndarray, width: int, inside: int, sentence: int) -> np.ndarray:
    """Where the sequences over ``tokens`` tokens begin and end; see :func:`pack`."""
    places = np.union1d(np.concatenate([[0, tokens], documents_end]), sentences_end)
    # Places inside a sentence: a whole sequence after each boundary, and on through stretches without one.
    more = [places[:-1] + width] + [np.arange(places[i] + width, places[i + 1], width) for i in np.flatnonzero(np.diff(places) > width)]
    more = np.concatenate(more)
    places = np.union1d(places, more[more < tokens])
    tolls = np.full(len(places), inside)
    tolls[np.isin(places, sentences_end)] = sentence
    tolls[np.isin(places, documents_end)] = 0
    return best_cuts(places, tolls, width)


def without_padding(cuts: np.ndarray, width: int, inside: int) -> np.ndarray:
    """``cuts`` with badly filled sequences cut on into powers of two, where that costs less than their padding."""
    out = [cuts[:1]]
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        n = end - start
        bits = [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]
        out.append(start + np.cumsum(bits) if width - n > inside * (len(bits) - 1) else np.array([end]))
    return np.concatenate(out)


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", width: int = 4096, end_id: int = 2,
         inside: int = 64, sentence: int = 4) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most ``width`` tokens, in the order of the rows.

    Each document is its text's ids and ``end_id``; a null or empty text has that one only. Sequences end at
    ends of documents (free), of sentences (``sentence`` tokens' worth of padding) or, where a sentence is longer
    than a sequence or to fill a rest, inside a sentence (``inside``). A sequence is padded to ``width`` unless its
    length is a power of two.

    A row is a piece of one document in one sequence: id, start (its tokens before the piece), length,
    ids (unsigned little-endian 32-bit), doc_tokens, sequence_id, offset (in the sequence). Each task packs its own
    partition in blocks, so memory doesn't grow with it. The rows must come in the same order if a
    task runs again, as from files or a checkpoint. Repeated rows are packed as often as they occur.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        stops = np.array([p.removesuffix("</w>")[-1:] in (".", "!", "?") and p.endswith("</w>") for p in encoder.pieces])
        number = TaskContext.get().partitionId() << 32
        kept = (pa.array([], ids_type), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

        def block(ids: pa.Array, before: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, last: bool):
            """before: tokens of the first documents that earlier blocks have packed; sizes: of whole documents."""
            nonlocal number, kept
            ends = np.cumsum(sizes - before)
            cuts = cut_block(len(tokens), ends, np.flatnonzero(stops[tokens]) + 1, width, inside, sentence)
            if last:
                cuts = without_padding(cuts, width, inside)
            else:
                rest, cuts = int(cuts[-2]), cuts[:-1]
                first = int(np.searchsorted(ends, rest, side="right"))
                begun = before[first:].copy()
                if first < len(ends):
                    begun[0] = sizes[first] - (ends[first] - rest)
                kept = (ids.slice(first), begun, sizes[first:], tokens[rest:])
            edges = np.union1d(cuts, ends[ends < cuts[-1]])
            begin, length = edges[:-1], np.diff(edges)
            doc, sequence = np.searchsorted(ends, begin, side="right"), np.searchsorted(cuts, begin, side="right") - 1
            data = pa.py_buffer(tokens[:edges[-1]].astype("<u4").tobytes())
            out = pa.RecordBatch.from_arrays([
                ids.take(pa.array(doc)), pa.array(sizes[doc] - (ends[doc] - begin)), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((edges * 4).astype(np.int32).tobytes()), data]),
                pa.array(sizes[doc]), pa.array(number + sequence), pa.array(begin - cuts[sequence])],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += len(cuts) - 1
            return out

        for batch in pieces(batches, most=4 << 20):
            ids, ends = encoder.encode(batch.column("text"))
            sizes = np.diff(ends) + 1
            tokens = np.insert(ids, ends[1:], end_id)
            yield block(pa.concat_arrays([kept[0], batch.column("id")]), np.concatenate([kept[1], np.zeros(len(sizes), np.int64)]),
                        np.concatenate([kept[2], sizes]), np.concatenate([kept[3], tokens]), last=False)
        if len(kept[3]):
            yield block(*kept, last=True)

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType
    ids_type = to_arrow_type(kind)
    return docs.mapInArrow(run, f"id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
                           ).withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of ``docs`` in sequences of 4096 tokens, with a checksum of their ids."""
    return pack(docs, vocabulary_text()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(spark, documents(spark, folder), folder)
